"""Queries that build the four dimension tables and their derived attributes from the typed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import dimensions
from tillhouse.operators.cleaning import clean_transactions, clean_without_dedup
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.tables import read_raw_lines


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, including each country's region."""
    return dimensions.dim_country(clean_without_dedup(read_raw_lines(spark, data_dir)))


DIM_COUNTRY_SQL = f"{sql.star_ctes()} SELECT * FROM dim_country"


def product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each distinct description in the raw lines using the keyword rules."""
    return dimensions.categorize_descriptions(read_raw_lines(spark, data_dir))


PRODUCT_CATEGORY_SQL = f"""
    SELECT description, {sql.category("description")} AS product_category, count(*) AS line_count
    FROM (SELECT nullif(description, '') AS description FROM {sql.normalized("invoice_lines")})
    GROUP BY description
"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with first-seen descriptions and their categories."""
    return dimensions.dim_product(clean_without_dedup(read_raw_lines(spark, data_dir)))


DIM_PRODUCT_SQL = f"{sql.star_ctes()} SELECT * FROM dim_product"


def customer_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase date."""
    return _build_customer_profiles(
        clean_without_dedup(read_raw_lines(spark, data_dir))
    ).select("customer_id", "first_purchase_date")


CUSTOMER_FIRST_PURCHASE_SQL = (
    f"SELECT customer_id, first_purchase_date FROM {sql.customers(sql.cleaned())}"
)


def customer_primary_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent country, excluding customers without a country."""
    cleaned_df = clean_transactions(read_raw_lines(spark, data_dir))
    return dimensions.get_customers_with_country(cleaned_df).select(
        "customer_id", "country"
    )


CUSTOMER_PRIMARY_COUNTRY_SQL = (
    f"{sql.star_ctes()} SELECT customer_id, country FROM dim_customer"
)


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unrounded total spend."""
    return _build_customer_profiles(
        clean_transactions(read_raw_lines(spark, data_dir))
    ).select("customer_id", "total_spend")


CUSTOMER_TOTAL_SPEND_SQL = (
    f"SELECT customer_id, total_spend FROM {sql.customers(sql.cleaned())}"
)


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend segment."""
    return _build_customer_profiles(
        clean_transactions(read_raw_lines(spark, data_dir))
    ).select("customer_id", "customer_segment")


CUSTOMER_SEGMENT_SQL = (
    f"SELECT customer_id, customer_segment FROM {sql.customers(sql.cleaned())}"
)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with first purchase date, primary country and spend segment."""
    return dimensions.dim_customer(clean_transactions(read_raw_lines(spark, data_dir)))


DIM_CUSTOMER_SQL = f"{sql.star_ctes()} SELECT * FROM dim_customer"


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row for every day in the date range of the cleaned lines."""
    return dimensions.dim_date(clean_without_dedup(read_raw_lines(spark, data_dir)))


DIM_DATE_SQL = f"{sql.star_ctes()} SELECT * FROM dim_date"


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys, starting at 1, to the cleaned lines in source order.

    This is the largest table that needs surrogate keys.
    """
    lines_df = clean_transactions(read_raw_lines(spark, data_dir)).select(
        "source_order", "invoice_no"
    )
    return add_row_numbers(lines_df, ["source_order"], "sales_id")


SURROGATE_KEYS_SQL = f"""
    SELECT row_number() OVER (ORDER BY source_order) AS sales_id, source_order, invoice_no FROM {sql.cleaned()}
"""


def _build_customer_profiles(cleaned_df: DataFrame) -> DataFrame:
    return dimensions.build_customer_profiles(dimensions.customer_tallies(cleaned_df))
