"""Data quality checks for a star schema. Failures are reported as result rows, never raised.

Parquet does not enforce constraints, so those a SQL database would apply on insert are checked here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    rtrim,
    struct,
    when,
)

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import (
    difference_pct,
    line_amount,
    round_money,
    sum_or_zero,
    totals_within_tolerance,
)
from tillhouse.operators.facts import overflows_fact_column
from tillhouse.operators.frames import (
    aggregate_by_label,
    null_safe_join,
    combine_summaries,
    union_by_name,
)
from tillhouse.schemas import MAX_INVOICE_LENGTH, STAR_SCHEMAS
from tillhouse.sources.scratch import materialize
from tillhouse.star import COUNTRY_DIM, DATE_DIM, DIMENSIONS, PRODUCT_DIM, Star

ALL_DIMENSIONS = "all_dimensions"
ORPHAN_COUNT_COLUMNS = {
    "customer_key": "orphan_customers",
    "product_key": "orphan_products",
    "date_key": "orphan_dates",
    "country_key": "orphan_countries",
}


@dataclass(frozen=True)
class Constraint:
    """A single-column constraint. ``violations`` builds the aggregate expression that counts violating rows.

    ``offenders``, if set, filters the table to those rows.
    """

    table: str
    column: str
    check: str
    violations: Callable[[Column], Column]
    offenders: Callable[[DataFrame], DataFrame] | None = None


def not_null(table: str, column: str) -> Constraint:
    """Require the column to be non-null."""
    return Constraint(table, column, "not_null", lambda value: count_if(value.isNull()))


def max_length(table: str, column: str, limit: int) -> Constraint:
    """Require values to be at most ``limit`` characters long."""

    def filter_too_long(df: DataFrame) -> DataFrame:
        return df.filter(length(column) > limit)

    return Constraint(
        table,
        column,
        "max_length",
        lambda value: count_if(length(value) > limit),
        filter_too_long,
    )


def money_in_range(column: str) -> Constraint:
    """Require amounts to fit the fact column's decimal type after rounding."""
    return Constraint(
        "fact_sales",
        column,
        "in_range",
        lambda _: count_if(overflows_fact_column(column)),
    )


def primary_key(table: str, column: str) -> Constraint:
    """Require values to be unique and non-null."""
    return Constraint(
        table, column, "primary_key", lambda value: count("*") - count_distinct(value)
    )


def unique(
    table: str, column: str, normalize: Callable[[Column], Column] = lambda value: value
) -> Constraint:
    """Require non-null values to be unique after normalization. Among duplicates, only the lowest key is valid."""

    def count_duplicates(value: Column) -> Column:
        return count(value) - count_distinct(normalize(value))

    def find_duplicates(df: DataFrame) -> DataFrame:
        key = STAR_SCHEMAS[table].names[0]
        normalized_df = df.filter(col(column).isNotNull()).withColumn(
            "compared", normalize(col(column))
        )
        min_keys_df = normalized_df.groupBy("compared").agg(
            F.min(key).alias("first_key")
        )
        return null_safe_join(normalized_df, min_keys_df, ["compared"]).filter(
            col(key) > col("first_key")
        )

    return Constraint(table, column, "unique", count_duplicates, find_duplicates)


STAR_CONSTRAINTS = (
    not_null("fact_sales", "invoice_no"),
    max_length("fact_sales", "invoice_no", MAX_INVOICE_LENGTH),
    max_length("dim_product", "stock_code", 50),
    max_length("dim_product", "description", 500),
    max_length("dim_country", "country_name", 100),
    max_length("dim_customer", "country", 100),
    money_in_range("unit_price"),
    money_in_range("total_amount"),
    *[primary_key(dimension.table, dimension.key) for dimension in DIMENSIONS],
    unique("dim_date", "full_date"),
    # SQL databases commonly ignore case and trailing spaces in a unique index.
    unique("dim_country", "country_name", lambda name: lower(rtrim(name))),
)


def count_constraint_violations(
    star: Star, constraints: Iterable[Constraint] = STAR_CONSTRAINTS
) -> DataFrame:
    """Count the rows that violate each constraint, scanning each table once."""
    constraints_by_table: dict[str, list[Constraint]] = {}
    for constraint in constraints:
        constraints_by_table.setdefault(constraint.table, []).append(constraint)

    def check_table(table: str, table_constraints: list[Constraint]) -> DataFrame:
        aggregates = {
            f"{constraint.column} {constraint.check}": {
                "table_name": lit(table),
                "column_name": lit(constraint.column),
                "check_name": lit(constraint.check),
                "violations": constraint.violations(col(constraint.column)),
            }
            for constraint in table_constraints
        }
        return aggregate_by_label(star.table(table), "constraint", aggregates).drop(
            "constraint"
        )

    return union_by_name(
        check_table(*entry) for entry in constraints_by_table.items()
    ).withColumn("passed", col("violations") == 0)


def offending_rows(
    star: Star, constraints: Iterable[Constraint] = STAR_CONSTRAINTS
) -> DataFrame:
    """Return the table, column, check, ``row_key`` and ``value`` of each length or unique constraint violation."""
    return union_by_name(
        constraint.offenders(star.table(constraint.table)).select(
            lit(constraint.table).alias("table_name"),
            lit(constraint.column).alias("column_name"),
            lit(constraint.check).alias("check_name"),
            col(STAR_SCHEMAS[constraint.table].names[0]).alias("row_key"),
            col(constraint.column).cast("string").alias("value"),
        )
        for constraint in constraints
        if constraint.offenders
    )


def violation_count_exprs() -> list[Column]:
    """Return aggregate expressions over ``offending_rows`` that count distinct rows per constraint type."""
    row_id = struct("table_name", "row_key")
    checks = {"too_long_rows": "max_length", "repeated_rows": "unique"}
    return [
        count_distinct(when(col("check_name") == check, row_id)).alias(name)
        for name, check in checks.items()
    ]


def count_table_rows(
    star: Star, table_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Count rows per table and across all four dimensions. ``table_aliases`` renames tables in the result."""

    def count_rows(table: str) -> DataFrame:
        labels = [table_aliases[table] if table_aliases else table] + (
            [] if table == "fact_sales" else [ALL_DIMENSIONS]
        )
        return (
            star.table(table)
            .groupBy()
            .count()
            .select(explode(lit(labels)).alias("table_name"), "count")
        )

    return (
        union_by_name(map(count_rows, STAR_SCHEMAS))
        .groupBy("table_name")
        .agg(F.sum("count").alias("row_count"))
    )


def count_dimension_rows(star: Star) -> DataFrame:
    """Return a single row with the total row count of the four dimensions."""
    members_df = union_by_name(
        star.table(dimension.table).select() for dimension in DIMENSIONS
    )
    return members_df.agg(count("*").alias("dim_tbl_count"))


def compute_table_totals(star: Star) -> DataFrame:
    """Return each table's row count and, for the fact table, the sum of ``total_amount``."""
    return union_by_name(
        star.table(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            round_money(
                sum_or_zero("total_amount") if table == "fact_sales" else lit(None)
            ).alias("revenue"),
        )
        for table in STAR_SCHEMAS
    )


def compute_fact_sanity_metrics(facts_df: DataFrame) -> DataFrame:
    """Return a single row with the total revenue, distinct customer count and date key range of all fact rows."""
    return facts_df.agg(
        round_money(sum_or_zero("total_amount")).alias("total_revenue"),
        count_distinct("customer_key").alias("unique_customers"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
    )


def find_non_product_codes(
    products_df: DataFrame, codes: Sequence[str] = ("POST", "M")
) -> DataFrame:
    """Find postage and manual codes in the product dimension. These pass cleaning when exported in lowercase."""
    non_products_df = products_df.filter(col("stock_code").isin(*codes))
    return non_products_df.select(
        "product_key", "stock_code", "description", "product_category"
    )


def reconcile_load(built_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a single row comparing the row count and revenue of the built (unrounded) and stored fact rows."""
    source_revenue = col("source_revenue")
    stored_revenue = col("stored_revenue")
    revenue = round_money(sum_or_zero("total_amount"))
    return combine_summaries(
        built_df.agg(count("*").alias("built_rows"), revenue.alias("source_revenue")),
        stored_df.agg(count("*").alias("stored_rows"), revenue.alias("stored_revenue")),
    ).select(
        "built_rows",
        "stored_rows",
        (col("built_rows") == col("stored_rows")).alias("rows_match"),
        source_revenue,
        stored_revenue,
        difference_pct(source_revenue, stored_revenue).alias("diff_pct"),
        totals_within_tolerance(source_revenue, stored_revenue).alias(
            "revenue_matches"
        ),
    )


def reconcile_revenue(star: Star) -> DataFrame:
    """Compare stored amounts with quantity times price per month. Dates not in ``dim_date`` fall under a null month."""
    source_revenue = col("source_revenue")
    stored_revenue = col("stored_revenue")
    return (
        star.facts.groupBy("date_key")
        .agg(
            F.sum(line_amount()).alias("source_revenue"),
            F.sum("total_amount").alias("stored_revenue"),
        )
        .join(star.dates, "date_key", "left")
        .groupBy("year", "month")
        .agg(
            round_money(F.sum(source_revenue)).alias("source_revenue"),
            round_money(F.sum(stored_revenue)).alias("stored_revenue"),
        )
        .withColumns(
            {
                "diff_pct": difference_pct(source_revenue, stored_revenue),
                "passed": totals_within_tolerance(source_revenue, stored_revenue),
            }
        )
    )


def missing_members(star: Star) -> DataFrame:
    """Return foreign keys with no dimension match, including null, as ``key_name``, ``key`` and ``facts`` (row count).

    Fact rows are pre-aggregated by key, so only distinct keys are shuffled and joined.
    """
    return union_by_name(
        star.facts.groupBy(dimension.key)
        .count()
        .join(star.table(dimension.table), dimension.key, "left_anti")
        .select(lit(dimension.key), dimension.key, "count")
        .toDF("key_name", "key", "facts")
        for dimension in DIMENSIONS
    )


def count_orphan_keys(star: Star) -> DataFrame:
    """Return a single row with the number of orphan fact rows per dimension. Null keys count as orphans."""
    key_name = col("key_name")
    fact_count = col("facts")
    orphan_counts = [
        sum_or_zero(when(key_name == key, fact_count)).alias(name)
        for key, name in ORPHAN_COUNT_COLUMNS.items()
    ]
    return missing_members(star).agg(*orphan_counts, (count("*") == 0).alias("passed"))


def flag_orphans(star: Star) -> DataFrame:
    """Return the fact rows with a ``no_<dimension>`` flag per foreign key, true when the key is null or unmatched."""
    missing_df = materialize(missing_members(star), "missing-members")
    flagged_df = star.facts
    for dimension in DIMENSIONS:
        flag_column = f"no_{dimension.name}"
        orphan_keys_df = missing_df.filter(col("key_name") == dimension.key).select(
            col("key").alias(dimension.key), "facts"
        )
        flagged_df = (
            null_safe_join(flagged_df, orphan_keys_df, [dimension.key], "left")
            .withColumn(flag_column, isnotnull("facts"))
            .drop("facts")
        )
    return flagged_df


def find_orphan_facts(star: Star) -> DataFrame:
    """Return the fact rows with at least one null or unmatched foreign key."""
    return flag_orphans(star).filter(
        greatest(*[f"no_{dimension.name}" for dimension in DIMENSIONS])
    )


def repair_orphans(star: Star) -> DataFrame:
    """Apply the foreign key rules to each fact row, and add the ``action`` taken and its ``reason``.

    Rows with no matching product, date or country are quarantined. In other rows, an unmatched customer key is nulled.
    """
    reason = first_matching_label(
        {
            dimension.name: col(f"no_{dimension.name}")
            for dimension in (PRODUCT_DIM, DATE_DIM, COUNTRY_DIM)
        }
    )
    should_clear_customer = (
        reason.isNull() & col("no_customer") & col("customer_key").isNotNull()
    )
    repair_columns = {
        "customer_key": when(~should_clear_customer, col("customer_key")),
        "action": first_matching_label(
            {
                "quarantined": reason.isNotNull(),
                "customer_cleared": should_clear_customer,
            },
            "kept",
        ),
        "reason": reason,
    }
    return (
        flag_orphans(star)
        .withColumns(repair_columns)
        .select(*star.facts.columns, "action", "reason")
    )
