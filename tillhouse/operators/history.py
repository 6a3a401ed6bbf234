"""Rebuild history that a full refresh discards: past descriptions, past segments, and the purchases behind returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lead, struct, to_date, upper, when

from tillhouse.functions.dates import invoice_day
from tillhouse.functions.labels import (
    customer_segment,
    first_matching_label,
    is_cancellation,
)
from tillhouse.functions.money import line_amount
from tillhouse.operators.cleaning import (
    clean_transactions,
    drop_duplicate_rows,
    filter_valid_lines,
)
from tillhouse.operators.frames import explode_records, salted_join, union_by_name
from tillhouse.operators.ordering import running_maxima, collapse_runs
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.sources.scratch import materialize


def build_description_history(cleaned_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's descriptions, versioned in invoice order."""
    described_df = cleaned_df.dropna(subset=["stock_code", "invoice_date"]).filter(
        col("description") != ""
    )
    versions_df = collapse_runs(
        described_df, ["stock_code"], ["invoice_date", "source_order"], "description"
    )
    # Emit each run again as the previous version's valid_to, to avoid a window over a product's whole history.
    version_records = explode_records(
        [
            {"version": col("run"), "own": True},
            {"version": col("run") - 1, "own": False},
        ]
    )
    is_own_version = col("own")
    return (
        versions_df.select("*", version_records)
        .filter(col("version") > 0)
        .groupBy("stock_code", "version")
        .agg(
            F.max(when(is_own_version, col("description"))).alias("description"),
            F.max(when(is_own_version, col("run_start"))).alias("valid_from"),
            F.max(when(~is_own_version, col("run_start"))).alias("valid_to"),
            F.max(when(is_own_version, col("run_rows"))).alias("line_count"),
        )
    )


def build_segment_history(
    cleaned_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the date each customer entered each spend segment. Windows run over one row per customer and day."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    segment = col("customer_segment")
    return (
        cleaned_df.filter(col("invoice_date").isNotNull())
        .groupBy("customer_id", invoice_day().alias("valid_from"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn("spend_at_entry", F.sum("spend").over(customer_window))
        .withColumn("customer_segment", customer_segment(col("spend_at_entry"), rules))
        .withColumn("entered", ~segment.eqNullSafe(lag(segment).over(customer_window)))
        .filter("entered")
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select("customer_id", "valid_from", "valid_to", segment, "spend_at_entry")
    )


def match_returns_to_purchases(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each cancellation or return to the customer's latest purchase of the product at or before it."""
    join_keys = ["customer_id", "product"]
    product = upper("stock_code").alias("product")
    return_type = first_matching_label(
        {"cancellation": is_cancellation(rules), "return": col("quantity") < 0}
    )
    returns_df = materialize(
        drop_duplicate_rows(lines.filter(return_type.isNotNull())).select(
            "source_order",
            return_type.alias("kind"),
            "invoice_no",
            "customer_id",
            product,
            "quantity",
            line_amount().alias("amount"),
            "invoice_date",
        ),
        "returns",
    )

    return_keys_df = returns_df.select(*join_keys).distinct()
    candidates_df = (
        filter_valid_lines(lines, rules)
        .dropna(subset=["stock_code", "invoice_date"])
        .select("*", product)
    )
    candidates_df = salted_join(
        candidates_df, return_keys_df, join_keys, "left_semi", spread_by="source_order"
    )
    purchases_df = clean_transactions(candidates_df, rules).select(
        "customer_id",
        product,
        "invoice_date",
        "source_order",
        struct("invoice_date", "source_order", "invoice_no").alias("purchase"),
    )
    # Purchases have a null kind, so they sort before returns with the same timestamp. Undated returns sort first.
    sort_cols = ["invoice_date", "kind", "source_order"]
    timeline_df = running_maxima(
        union_by_name([returns_df, purchases_df]),
        join_keys,
        sort_cols,
        latest=col("purchase"),
    )
    return timeline_df.filter(col("kind").isNotNull()).select(
        "source_order",
        "kind",
        "invoice_no",
        "customer_id",
        col("product").alias("stock_code"),
        "quantity",
        "amount",
        col("latest.source_order").alias("purchase_source_order"),
        col("latest.invoice_no").alias("purchase_invoice_no"),
        datediff(invoice_day(), to_date("latest.invoice_date")).alias(
            "days_since_purchase"
        ),
    )
