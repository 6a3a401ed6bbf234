"""Build fact rows from cleaned lines: resolve dimension keys and conform to the fact table schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.text import strip, strip_upper
from tillhouse.operators.frames import null_safe_join, union_by_name
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.schemas import FACT_SALES_SCHEMA, MAX_INVOICE_LENGTH
from tillhouse.star import (
    COUNTRY_DIM,
    CUSTOMER_DIM,
    DATE_DIM,
    DIMENSIONS,
    PRODUCT_DIM,
    Dimension,
    Star,
)

# Maps each dimension to its source column and the normalization applied to both sides of the join.
_JOIN_KEY_SPECS = {
    CUSTOMER_DIM: ("customer_id", col),
    PRODUCT_DIM: ("stock_code", strip_upper),
    DATE_DIM: ("invoice_date", to_date),
    COUNTRY_DIM: ("country", strip),
}


def normalize_join_keys(lines: DataFrame) -> DataFrame:
    """Add the four normalized natural keys, using the column names of the dimension tables."""
    return lines.withColumns(
        {
            dimension.natural_key: normalize(column)
            for dimension, (column, normalize) in _JOIN_KEY_SPECS.items()
        }
    )


def build_key_lookup(
    star: Star, dimension: Dimension, shuffled: bool = False
) -> DataFrame:
    """Map each normalized natural key to its lowest surrogate key, so duplicate dimension rows cannot fan out a join.

    If ``shuffled``, the customer and product lookups use a sort-merge join instead of a broadcast. This suits
    incremental loads, where shuffling a few lines is cheaper than sending a whole dimension through the driver.
    """
    _, normalize = _JOIN_KEY_SPECS[dimension]
    dimension_df = star.table(dimension.table)
    if dimension == CUSTOMER_DIM:
        dimension_df = dimension_df.filter(col("customer_id").isNotNull())
    natural_key = normalize(dimension.natural_key).alias(dimension.natural_key)
    lookup_df = dimension_df.groupBy(natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )
    return (
        lookup_df.hint("merge")
        if shuffled and dimension in (CUSTOMER_DIM, PRODUCT_DIM)
        else lookup_df
    )


def build_dimension_lookups(star: Star) -> DataFrame:
    """Return the surrogate key and the natural key (as a string) of every row in the four dimensions."""
    return union_by_name(
        star.table(dimension.table).select(
            lit(dimension.name).alias("dimension"),
            col(dimension.key).cast("bigint").alias("member_key"),
            col(dimension.natural_key).cast("string").alias("natural_key"),
        )
        for dimension in DIMENSIONS
    )


def resolve_keys(
    cleaned_df: DataFrame,
    star: Star,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    shuffled: bool = False,
) -> DataFrame:
    """Add surrogate keys to each line, or null if unmatched. Stock code and country are matched null-safely."""
    resolved_df = normalize_join_keys(cleaned_df)
    for dimension in dimensions:
        resolved_df = null_safe_join(
            resolved_df,
            build_key_lookup(star, dimension, shuffled),
            [dimension.natural_key],
            "left",
        )
    return resolved_df


def missing_key_reason() -> Column:
    """Return the rejection reason for a line's first missing surrogate key, or null if all four are resolved."""
    return first_matching_label(
        {
            f"missing_{dimension.name}": col(dimension.key).isNull()
            for dimension in DIMENSIONS
        }
    )


def invalid_value_reason() -> Column:
    """Return the first fact table constraint that a line violates, or null if the line is valid."""
    return first_matching_label(
        {
            "null_invoice_no": col("invoice_no").isNull(),
            "invoice_no_too_long": length("invoice_no") > MAX_INVOICE_LENGTH,
            "unit_price_overflow": overflows_fact_column("unit_price"),
            "total_amount_overflow": overflows_fact_column("total_amount"),
        }
    )


def overflows_fact_column(column: str) -> Column:
    """Check whether an amount, rounded to two decimal places, overflows the fact column of the same name."""
    return (
        col(column).isNotNull()
        & col(column).try_cast(FACT_SALES_SCHEMA[column].dataType).isNull()
    )


def audit_unresolved_keys(resolved_df: DataFrame) -> DataFrame:
    """Return one row with missing-key counts per dimension and the lines and revenue that a load would drop."""
    is_dropped = missing_key_reason().isNotNull()
    return resolved_df.agg(
        count("*").alias("cleaned_lines"),
        *[
            count_if(col(dimension.key).isNull()).alias(f"missing_{dimension.name}")
            for dimension in DIMENSIONS
        ],
        count_if(is_dropped).alias("dropped_lines"),
        count_if(~is_dropped).alias("kept_lines"),
        sum_or_zero(when(is_dropped, col("total_amount"))).alias("dropped_amount"),
    )


def select_fact_columns(resolved_df: DataFrame) -> DataFrame:
    """Select ``source_order`` and the available fact table columns. Amounts are not yet rounded."""
    return resolved_df.select(
        "source_order",
        *[name for name in FACT_SALES_SCHEMA.names if name in resolved_df.columns],
    )


def fact_sales(cleaned_df: DataFrame, star: Star) -> DataFrame:
    """Return one fact row per line with all four keys resolved, not yet conformed to the table schema."""
    return select_fact_columns(resolve_keys(cleaned_df, star)).dropna(
        subset=[dimension.key for dimension in DIMENSIONS]
    )


def assign_sales_ids(
    lines: DataFrame, rejection_reason: Column, offset: int = 0
) -> DataFrame:
    """Add the rejection ``reason``, if any, and number accepted lines in export order from ``offset + 1``."""
    return add_row_numbers(
        lines.withColumn("reason", rejection_reason),
        [isnotnull("reason"), "source_order"],
        "sales_id",
        offset,
    )


def get_accepted_lines(numbered_df: DataFrame) -> DataFrame:
    """Return the lines to load into the fact table, with their ``sales_id``."""
    return numbered_df.filter(col("reason").isNull()).drop("reason")


def get_rejected_lines(numbered_df: DataFrame) -> DataFrame:
    """Return the rejected lines, with their rejection reason."""
    return numbered_df.filter(col("reason").isNotNull()).drop("sales_id")


def conform_to_schema(
    df: DataFrame, schema: StructType, loaded_at: datetime
) -> DataFrame:
    """Select and cast columns to match ``schema``, which rounds amounts and truncates timestamps to dates.

    Missing flag columns default to false, and missing audit columns default to ``loaded_at``.
    """
    defaults = {
        "is_return": lit(False),
        "is_holiday": lit(False),
        "created_at": timestamp_ntz_literal(loaded_at),
        "updated_at": timestamp_ntz_literal(loaded_at),
    }
    filled_df = df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
    return filled_df.select(
        *[col(field.name).cast(field.dataType.simpleString()) for field in schema]
    )
