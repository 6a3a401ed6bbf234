"""Build the four dimensions from cleaned lines. Surrogate keys start at 1 and follow natural key order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    min_by,
    sequence,
    struct,
    when,
)

from tillhouse.functions import labels
from tillhouse.functions.dates import calendar_columns, invoice_day
from tillhouse.functions.text import empty_to_null, strip_upper
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.star import COUNTRY_DIM, CUSTOMER_DIM, DATE_DIM, PRODUCT_DIM, Dimension


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, offset: int = 0
) -> DataFrame:
    """Assign surrogate keys to distinct members in natural key order, nulls last, starting at ``offset + 1``."""
    return add_row_numbers(
        members, [asc_nulls_last(dimension.natural_key)], dimension.key, offset
    )


def dim_country(cleaned: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Build the country dimension: one row per exact spelling of a country name, with its region."""
    country_names = cleaned.select(col("country").alias("country_name")).distinct()
    return with_region(assign_surrogate_keys(country_names, COUNTRY_DIM), rules)


def with_region(
    countries: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``region``, derived from the country name."""
    return countries.withColumn("region", labels.region(col("country_name"), rules))


def dim_product(cleaned: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Build the product dimension: one row per stock code, with its first description and derived category."""
    return with_category(
        assign_surrogate_keys(get_first_descriptions(cleaned), PRODUCT_DIM), rules
    )


def get_first_descriptions(cleaned: DataFrame) -> DataFrame:
    """Return the description on each stock code's first line, or null if that line has none."""
    # min_by on strings forces a sort aggregate, so reduce the input with a hash aggregate first.
    descriptions = cleaned.groupBy("stock_code", "description").agg(
        F.min("source_order").alias("first_seen")
    )
    first_description = empty_to_null(min_by("description", "first_seen"))
    return descriptions.groupBy("stock_code").agg(
        first_description.alias("description")
    )


def with_category(
    products: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``product_category``, derived from the description."""
    return products.withColumn(
        "product_category", labels.product_category(col("description"), rules)
    )


def categorize_descriptions(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct normalized description with its category and line count."""
    description = empty_to_null(strip_upper("description")).alias("description")
    description_counts = lines.groupBy(description).agg(count("*").alias("line_count"))
    return with_category(description_counts, rules).select(
        "description", "product_category", "line_count"
    )


def dim_customer(cleaned: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Build the customer dimension: one row per customer with a non-null country."""
    return assign_surrogate_keys(
        get_customers_with_country(cleaned, rules).drop("total_spend"), CUSTOMER_DIM
    )


def get_customers_with_country(
    cleaned: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the customer profiles with a non-null country. A full load includes only these in the dimension."""
    return build_customer_profiles(customer_tallies(cleaned), rules).filter(
        col("country").isNotNull()
    )


def customer_tallies(cleaned: DataFrame) -> DataFrame:
    """Aggregate line count, first purchase date and spend by customer and country."""
    return cleaned.groupBy("customer_id", "country").agg(
        count("*").alias("line_count"),
        F.min(invoice_day()).alias("first_purchase_date"),
        F.sum("total_amount").alias("total_spend"),
    )


def merge_customer_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates from several batches of lines into one row per customer and country."""
    return aggregates.groupBy("customer_id", "country").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.sum("total_spend").alias("total_spend"),
    )


def build_customer_profiles(
    aggregates: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's first purchase date, unrounded spend, segment and most frequent country by line count.

    Ties between countries are broken by name in ascending order.
    """
    country_sort_key = when(
        col("country").isNotNull(), struct(-col("line_count"), "country")
    )
    return aggregates.groupBy("customer_id").agg(
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.min(country_sort_key)["country"].alias("country"),
        F.sum("total_spend").alias("total_spend"),
        labels.customer_segment(F.sum("total_spend"), rules).alias("customer_segment"),
    )


def dim_date(cleaned: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first invoice to the last, including days without sales."""
    date_range = cleaned.agg(
        F.min(invoice_day()).alias("first"), F.max(invoice_day()).alias("last")
    )
    return date_range.select(explode(sequence("first", "last")).alias("day")).select(
        *calendar_columns(col("day"))
    )


def get_dimension_builders(
    cleaned: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> dict[str, Callable[[], DataFrame]]:
    """Return the four builders by table name. Key assignment triggers Spark jobs, so callers run them concurrently."""
    return {
        CUSTOMER_DIM.table: lambda: dim_customer(cleaned, rules),
        PRODUCT_DIM.table: lambda: dim_product(cleaned, rules),
        DATE_DIM.table: lambda: dim_date(cleaned),
        COUNTRY_DIM.table: lambda: dim_country(cleaned, rules),
    }
