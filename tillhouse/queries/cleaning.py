"""Cleaning queries for the typed export: individual steps, the full pipeline, and reports on rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning
from tillhouse.plans.clean_export import CLEANING_REPORT
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.tables import read_raw_lines
from tillhouse.sources.warehouse import Warehouse


def drop_null_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with a non-null customer ID."""
    return cleaning.drop_null_customers(read_raw_lines(spark, data_dir))


DROP_NULL_CUSTOMERS_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"


def drop_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines, excluding cancellations."""
    return cleaning.drop_cancelled(read_raw_lines(spark, data_dir))


DROP_CANCELLED_SQL = (
    "SELECT * FROM invoice_lines WHERE starts_with(invoice_no, 'C') IS NOT TRUE"
)


def drop_non_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines, excluding postage, fees and adjustments."""
    return cleaning.drop_non_products(read_raw_lines(spark, data_dir))


DROP_NON_PRODUCTS_SQL = """
    SELECT * FROM invoice_lines WHERE (stock_code IN ('POST', 'M', 'DOT', 'BANK CHARGES', 'AMAZONFEE')) IS NOT TRUE
"""


def drop_bad_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with a positive quantity."""
    return cleaning.drop_bad_quantity(read_raw_lines(spark, data_dir))


DROP_BAD_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def drop_bad_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with a positive unit price."""
    return cleaning.drop_bad_price(read_raw_lines(spark, data_dir))


DROP_BAD_PRICE_SQL = "SELECT * FROM invoice_lines WHERE unit_price > 0"


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw lines, keeping the first occurrence of each."""
    return cleaning.drop_duplicate_rows(read_raw_lines(spark, data_dir))


DROP_DUPLICATE_ROWS_SQL = f"SELECT source_order, {sql.EXPORT} FROM {sql.with_rejection_reason()} WHERE source_order = first_copy"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with descriptions trimmed and uppercased, and stock codes uppercased."""
    return cleaning.normalize_text(read_raw_lines(spark, data_dir))


NORMALIZE_TEXT_SQL = (
    f"SELECT source_order, {sql.EXPORT} FROM {sql.normalized('invoice_lines')}"
)


def derive_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with their unrounded line amounts."""
    return cleaning.derive_line_amount(read_raw_lines(spark, data_dir))


DERIVE_LINE_AMOUNT_SQL = f"""
    SELECT *, ({sql.LINE_AMOUNT})::DECIMAL(29, 6) AS total_amount, false AS is_return FROM invoice_lines
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines used to build the warehouse."""
    return cleaning.clean_transactions(read_raw_lines(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = f"SELECT * FROM {sql.cleaned()}"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the cleaning report: the number of lines removed by each rule and the number remaining."""
    return Warehouse.in_scratch(spark).store(
        CLEANING_REPORT, cleaning.cleaning_funnel(read_raw_lines(spark, data_dir))
    )


CLEANING_FUNNEL_SQL = f"""
    WITH lines AS {sql.with_rejection_reason()}, steps (metric, step, row_count) AS (
        SELECT 'initial_rows', 1, count(*) FROM lines
        UNION ALL SELECT 'null_customer_id', 2, count(*) FROM lines WHERE reason = 'null_customer_id'
        UNION ALL SELECT 'cancelled_orders', 3, count(*) FROM lines WHERE reason = 'cancelled_orders'
        UNION ALL SELECT 'non_product_codes', 4, count(*) FROM lines WHERE reason = 'non_product_codes'
        UNION ALL SELECT 'invalid_quantity', 5, count(*) FROM lines WHERE reason = 'invalid_quantity'
        UNION ALL SELECT 'invalid_price', 6, count(*) FROM lines WHERE reason = 'invalid_price'
        UNION ALL SELECT 'duplicates', 7, count(*) FROM lines WHERE reason = 'duplicates'
        UNION ALL SELECT 'total_removed', 8, count(*) FROM lines WHERE reason IS NOT NULL
        UNION ALL SELECT 'final_rows', 9, count(*) FROM lines WHERE reason IS NULL
    )
    SELECT *, coalesce({sql.ratio("100 * row_count", "max(row_count) OVER ()", 5)}, 0.00) AS pct FROM steps
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every line rejected during cleaning, with its rejection reason."""
    return Warehouse.in_scratch(spark).store(
        "rejected_lines", cleaning.rejected_lines(read_raw_lines(spark, data_dir))
    )


REJECTED_LINES_SQL = f"""
    SELECT source_order, {sql.EXPORT}, reason, CASE WHEN reason = 'duplicates' THEN first_copy END AS duplicate_of
    FROM {sql.with_rejection_reason()} WHERE reason IS NOT NULL
"""
