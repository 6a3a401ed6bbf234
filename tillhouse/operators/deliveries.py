"""Compute incremental changes to a stored star schema from deliveries and new exports, preserving existing keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.dates import calendar_columns, timestamp_ntz_literal
from tillhouse.functions.labels import customer_segment
from tillhouse.functions.money import round_money, totals_within_tolerance
from tillhouse.functions.text import strip_upper
from tillhouse.operators import dimensions
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.operators.facts import (
    conform_to_schema,
    build_key_lookup,
    normalize_join_keys,
    invalid_value_reason,
)
from tillhouse.operators.frames import null_safe_join, salted_join, union_by_name
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.sources.scratch import materialize
from tillhouse.star import CUSTOMER_DIM, DATE_DIM, PRODUCT_DIM, Dimension, Star


def is_replaceable() -> Column:
    """Return whether a stored fact is replaced when its invoice is resent. Resent invoices do not include returns."""
    return ~col("is_return").eqNullSafe(True)


def delivery_rejection_reason() -> Column:
    """Return the reason a delivered line cannot be loaded as a fact, or null if it is valid."""
    return when(isnull("invoice_date"), "missing_date").otherwise(
        invalid_value_reason()
    )


def get_latest_deliveries(delivered: DataFrame) -> DataFrame:
    """Return the lines of each invoice's latest delivery, excluding lines with a null invoice number."""
    invoiced_lines = delivered.filter(col("invoice_no").isNotNull())
    latest_deliveries = invoiced_lines.groupBy("invoice_no").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return _filter_by_invoices(invoiced_lines, latest_deliveries)


def filter_to_delivered_invoices(df: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keep rows whose invoice number appears in ``delivered``. The join is unsalted, so it assumes few rows per invoice."""
    return null_safe_join(
        df, delivered.select("invoice_no").distinct(), ["invoice_no"], "left_semi"
    )


def in_invoice_range(delivered: DataFrame) -> Column:
    """Return a predicate for invoice numbers between the minimum and maximum in ``delivered``.

    The bounds are literals, so the predicate is pushed down and the scan skips row groups outside the range.
    """
    return col("invoice_no").between(
        *delivered.agg(F.min("invoice_no"), F.max("invoice_no")).first()
    )


def get_previously_received_lines(
    received: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return the received lines whose invoice number appears in ``delivered``."""
    return _filter_by_invoices(received, delivered.select("invoice_no").distinct())


def get_new_lines(delivered: DataFrame, previous_lines: DataFrame) -> DataFrame:
    """Return the delivered lines that were not previously received."""
    join_keys = ["delivered_at", "source_order"]
    return null_safe_join(
        delivered, previous_lines.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def find_changed_invoices(new_lines: DataFrame, previous_lines: DataFrame) -> DataFrame:
    """Return the invoices whose latest delivery contains a new line, with the timestamp of that delivery."""
    latest_new_delivered_at = F.max(when(col("is_fresh"), col("delivered_at")))
    return (
        union_by_name([new_lines.withColumn("is_fresh", lit(True)), previous_lines])
        .filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            latest_new_delivered_at.alias("newest_fresh"),
        )
        .filter(col("newest_fresh") == col("delivered_at"))
        .drop("newest_fresh")
    )


def select_lines_to_load(
    new_lines: DataFrame, previous_lines: DataFrame, changed_invoices: DataFrame
) -> DataFrame:
    """Return the changed invoices' latest deliveries, plus new lines without an invoice, to be rejected downstream."""
    return _filter_by_invoices(
        new_lines.unionByName(previous_lines), changed_invoices
    ).unionByName(new_lines.filter(col("invoice_no").isNull()))


def find_affected_date_keys(facts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each ``date_key`` with stored facts that the delivered invoices replace."""
    # Deduplicate facts by invoice and date before the join. Spark joins first if the deliveries can be broadcast.
    invoice_dates = (
        facts.filter(is_replaceable()).select("invoice_no", "date_key").distinct()
    )
    return (
        filter_to_delivered_invoices(invoice_dates, delivered)
        .select("date_key")
        .distinct()
    )


def get_retained_facts(facts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the stored facts that the delivered invoices do not replace."""
    resent_invoices = (
        delivered.select("invoice_no").distinct().withColumn("resent", lit(True))
    )
    flagged_facts = salted_join(
        facts, resent_invoices, ["invoice_no"], "left", spread_by="sales_id"
    )
    return flagged_facts.filter(isnull("resent") | ~is_replaceable()).drop("resent")


def reconcile_resent_invoices(
    delivered: DataFrame, facts: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the row count and revenue of each resent invoice's latest delivery with its stored facts."""
    stored_totals = (
        facts.filter(is_replaceable())
        .groupBy("invoice_no")
        .agg(
            count("*").alias("stored_rows"),
            round_money(F.sum("total_amount")).alias("stored_revenue"),
        )
    )
    source_totals = (
        clean_transactions(get_latest_deliveries(delivered), rules)
        .groupBy("invoice_no")
        .agg(count("*").alias("lines"), F.sum("total_amount").alias("amount"))
    )
    source_rows = coalesce("lines", lit(0))
    source_revenue = round_money(coalesce("amount", lit(0)))
    return (
        filter_to_delivered_invoices(stored_totals, delivered)
        .join(source_totals, "invoice_no", "left")
        .select(
            "invoice_no",
            source_rows.alias("source_rows"),
            "stored_rows",
            source_revenue.alias("source_revenue"),
            "stored_revenue",
            (source_rows == col("stored_rows")).alias("rows_match"),
            totals_within_tolerance(source_revenue, col("stored_revenue")).alias(
                "revenue_matches"
            ),
        )
    )


def get_max_key(table: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 for an empty table."""
    return table.agg(coalesce(F.max(key), lit(0))).first()[0]


def build_new_members(
    cleaned: DataFrame,
    star: Star,
    dimension: Dimension,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the dimension members missing for these lines, with surrogate keys continuing from the current maximum."""
    natural_key = dimension.natural_key
    key_lookup = build_key_lookup(star, dimension, shuffled=True)
    unmatched = null_safe_join(
        normalize_join_keys(cleaned), key_lookup, [natural_key], "left_anti"
    )
    if dimension == DATE_DIM:
        return (
            unmatched.select(natural_key)
            .distinct()
            .select(*calendar_columns(col(natural_key)))
        )
    if dimension == CUSTOMER_DIM:
        members = dimensions.build_customer_profiles(
            dimensions.customer_tallies(unmatched), rules
        )
    elif dimension == PRODUCT_DIM:
        members = dimensions.with_category(
            dimensions.get_first_descriptions(unmatched), rules
        )
    else:
        members = dimensions.with_region(
            unmatched.select(natural_key).distinct(), rules
        )
    return _assign_next_keys(members, star, dimension)


def build_customer_upserts(
    cleaned: DataFrame,
    star: Star,
    loaded_at: datetime,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the customer dimension inserts and updates for an export, labeled by ``action``.

    An existing customer gets the export's country, the earlier first purchase date, and a segment based on the export's
    spend plus their stored sales. Spend is recomputed on each run, never accumulated, so the upsert is idempotent.
    """
    incoming = materialize(
        dimensions.get_customers_with_country(cleaned, rules), "incoming-customers"
    )
    stored_spend = (
        star.sales.groupBy("customer_key")
        .agg(F.sum("total_amount").alias("amount"))
        .join(star.customers, "customer_key")
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("stored_spend"))
    )
    update_candidates = incoming.join(stored_spend, "customer_id", "left").select(
        "customer_id",
        col("first_purchase_date").alias("first_day"),
        col("country").alias("new_country"),
        (col("total_spend") + coalesce("stored_spend", lit(0))).alias("spend"),
    )
    new_values = {
        "first_purchase_date": least("first_purchase_date", "first_day"),
        "country": col("new_country"),
        "customer_segment": customer_segment(col("spend"), rules),
    }
    has_changed = struct(*new_values) != struct(
        *[value.alias(name) for name, value in new_values.items()]
    )
    updates = (
        null_safe_join(star.customers, update_candidates, ["customer_id"])
        .filter(has_changed)
        .withColumns(new_values)
    )
    inserts = incoming.join(
        star.customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return _combine_upserts(inserts, updates, star, CUSTOMER_DIM, loaded_at)


def build_product_upserts(
    cleaned: DataFrame,
    star: Star,
    loaded_at: datetime,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the product dimension inserts and updates, labeled by ``action``, using the last non-empty description."""
    normalized_code = strip_upper("stock_code").alias("code")
    description_groups = cleaned.filter(col("stock_code").isNotNull()).groupBy(
        normalized_code, "description"
    )
    last_seen = F.max(when(col("description") != "", col("source_order"))).alias(
        "last_seen"
    )
    incoming = materialize(
        description_groups.agg(last_seen)
        .groupBy("code")
        .agg(max_by("description", "last_seen").alias("wording")),
        "incoming-products",
    )
    updates = (
        null_safe_join(
            star.products.select("*", normalized_code),
            incoming.filter(col("wording").isNotNull()),
            ["code"],
        )
        .filter(~col("wording").eqNullSafe(col("description")))
        .withColumn("description", col("wording"))
    )
    stored_codes = star.products.select(normalized_code).distinct()
    inserts = incoming.join(stored_codes, "code", "left_anti").toDF(
        "stock_code", "description"
    )
    categorized = [
        dimensions.with_category(members, rules) for members in (inserts, updates)
    ]
    return _combine_upserts(*categorized, star, PRODUCT_DIM, loaded_at)


def apply_upserts(
    members: DataFrame, upserts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge upserts into the dimension members, setting ``action`` to "unchanged" for unaffected rows."""
    unchanged = members.join(upserts, dimension.key, "left_anti")
    return unchanged.withColumn("action", lit("unchanged")).unionByName(upserts)


def _filter_by_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    return salted_join(
        lines, invoices, invoices.columns, "left_semi", spread_by="source_order"
    )


def _combine_upserts(
    inserts: DataFrame,
    updates: DataFrame,
    star: Star,
    dimension: Dimension,
    loaded_at: datetime,
) -> DataFrame:
    def to_upsert_rows(members: DataFrame, action: str) -> DataFrame:
        timestamped = members.withColumn("updated_at", timestamp_ntz_literal(loaded_at))
        return conform_to_schema(
            timestamped, STAR_SCHEMAS[dimension.table], loaded_at
        ).withColumn("action", lit(action))

    return to_upsert_rows(
        _assign_next_keys(inserts, star, dimension), "inserted"
    ).unionByName(to_upsert_rows(updates, "updated"))


def _assign_next_keys(
    members: DataFrame, star: Star, dimension: Dimension
) -> DataFrame:
    return dimensions.assign_surrogate_keys(
        members, dimension, get_max_key(star.table(dimension.table), dimension.key)
    )
