"""Queries that join delivered lines to the stored dimensions, which may be stale or contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.operators import facts
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.queries import sql_parts as sql
from tillhouse.schemas import FACT_SALES_SCHEMA
from tillhouse.sources.tables import read_delivered_lines, read_stored_star
from tillhouse.star import DIMENSIONS

_RESOLVED_LINES = sql.with_resolved_keys(sql.cleaned("delta_lines"), "wh_")
_KEY_COLUMNS = "customer_key, product_key, date_key, country_key"
_HAS_ALL_KEYS = "customer_key + product_key + date_key + country_key IS NOT NULL"


def dimension_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key and natural key of every stored dimension member."""
    return facts.build_dimension_lookups(read_stored_star(spark, data_dir))


DIMENSION_LOOKUPS_SQL = """
    SELECT 'customer' AS dimension, customer_key AS member_key, customer_id::VARCHAR AS natural_key FROM wh_customer
    UNION ALL SELECT 'product', product_key, stock_code FROM wh_product
    UNION ALL SELECT 'date', date_key, full_date::VARCHAR FROM wh_date
    UNION ALL SELECT 'country', country_key, country_name FROM wh_country
"""


def normalize_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned line's four natural keys, normalized for the dimension joins."""
    lines_df = facts.normalize_join_keys(_load_cleaned_deliveries(spark, data_dir))
    return lines_df.select(
        "source_order", *[dimension.natural_key for dimension in DIMENSIONS]
    )


NORMALIZE_JOIN_KEYS_SQL = f"""
    SELECT source_order, customer_id, {sql.strip("stock_code")} AS stock_code, invoice_date::DATE AS full_date,
           {sql.strip("country")} AS country_name
    FROM {sql.cleaned("delta_lines")}
"""


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cleaned line's four surrogate keys, returning null where no dimension member matches."""
    resolved_df = facts.resolve_keys(
        _load_cleaned_deliveries(spark, data_dir), read_stored_star(spark, data_dir)
    )
    return resolved_df.select(
        "source_order", "invoice_no", *[dimension.key for dimension in DIMENSIONS]
    )


RESOLVE_KEYS_SQL = (
    f"SELECT source_order, invoice_no, {_KEY_COLUMNS} FROM {_RESOLVED_LINES}"
)


def unresolved_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and revenue that a fact load would drop because of unresolved dimension keys."""
    return facts.audit_unresolved_keys(
        facts.resolve_keys(
            _load_cleaned_deliveries(spark, data_dir), read_stored_star(spark, data_dir)
        )
    )


UNRESOLVED_KEY_AUDIT_SQL = f"""
    SELECT count(*) AS cleaned_lines,
           count(*) - count(customer_key) AS missing_customer,
           count(*) - count(product_key) AS missing_product,
           count(*) - count(date_key) AS missing_date,
           count(*) - count(country_key) AS missing_country,
           count(*) FILTER (NOT kept) AS dropped_lines,
           count(*) FILTER (kept) AS kept_lines,
           coalesce(sum(total_amount) FILTER (NOT kept), 0) AS dropped_amount
    FROM (SELECT *, {_HAS_ALL_KEYS} AS kept FROM {_RESOLVED_LINES})
"""


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the lines with all four keys resolved, leaving monetary values unrounded."""
    return facts.fact_sales(
        _load_cleaned_deliveries(spark, data_dir), read_stored_star(spark, data_dir)
    )


FACT_SALES_SQL = f"""
    SELECT source_order, invoice_no, {_KEY_COLUMNS}, quantity, unit_price, total_amount, is_return
    FROM {_RESOLVED_LINES} WHERE {_HAS_ALL_KEYS}
"""


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sales IDs to valid fact rows, then round and cast to the table schema, omitting the load timestamp."""
    numbered_df = facts.assign_sales_ids(
        fact_sales(spark, data_dir), facts.invalid_value_reason()
    )
    return facts.conform_to_schema(
        facts.get_accepted_lines(numbered_df), FACT_SALES_SCHEMA, utc_now()
    ).drop("created_at")


CONFORM_TO_SCHEMA_SQL = f"""
    SELECT row_number() OVER (ORDER BY source_order) AS sales_id, invoice_no, {_KEY_COLUMNS}, quantity,
           round(unit_price, 2)::DECIMAL(10, 2) AS unit_price, round(total_amount, 2)::DECIMAL(12, 2) AS total_amount,
           is_return
    FROM ({FACT_SALES_SQL} AND {sql.FITS_FACT_SCHEMA})
"""


def _load_cleaned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(read_delivered_lines(spark, data_dir))
