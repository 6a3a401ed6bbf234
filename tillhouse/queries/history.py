"""History and returns tables that preserve data discarded by cleaning and the first-seen rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import history
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.scratch import job_scratch
from tillhouse.sources.tables import read_raw_lines
from tillhouse.sources.warehouse import Warehouse


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each product's description history with validity periods (SCD Type 2)."""
    cleaned_df = clean_transactions(read_raw_lines(spark, data_dir))
    warehouse = Warehouse.in_scratch(spark)
    with job_scratch(spark):
        return warehouse.store(
            "product_description_history", history.build_description_history(cleaned_df)
        )


PRODUCT_DESCRIPTION_HISTORY_SQL = f"""
    WITH lines AS (
        SELECT *, description IS DISTINCT FROM lag(description) OVER in_order AS starts,
               row_number() OVER in_order AS line_number, count(*) OVER (PARTITION BY stock_code) AS all_lines
        FROM {sql.cleaned()} WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND description <> ''
        WINDOW in_order AS (PARTITION BY stock_code ORDER BY invoice_date, source_order)
    )
    SELECT stock_code, row_number() OVER runs AS version, description, invoice_date AS valid_from,
           lead(invoice_date) OVER runs AS valid_to,
           coalesce(lead(line_number) OVER runs, all_lines + 1) - line_number AS line_count
    FROM lines WHERE starts
    WINDOW runs AS (PARTITION BY stock_code ORDER BY line_number)
"""


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's spend segment history with validity periods (SCD Type 2)."""
    cleaned_df = clean_transactions(read_raw_lines(spark, data_dir))
    return Warehouse.in_scratch(spark).store(
        "customer_segment_history", history.build_segment_history(cleaned_df)
    )


CUSTOMER_SEGMENT_HISTORY_SQL = f"""
    WITH days AS (
        SELECT customer_id, invoice_date::DATE AS d,
               sum(sum(total_amount)) OVER (PARTITION BY customer_id ORDER BY d) AS spend
        FROM {sql.cleaned()} WHERE invoice_date IS NOT NULL GROUP BY customer_id, d
    )
    SELECT customer_id, min(d) AS valid_from, lead(min(d)) OVER (PARTITION BY customer_id ORDER BY min(d)) AS valid_to,
           {sql.segment("spend")} AS customer_segment, min(spend) AS spend_at_entry
    FROM days GROUP BY customer_id, customer_segment
"""


def returns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the cancellations and returns, each matched to its most likely original purchase."""
    lines_df = read_raw_lines(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    with job_scratch(spark):
        return warehouse.store("returns", history.match_returns_to_purchases(lines_df))


RETURNS_TABLE_SQL = f"""
    SELECT undo.source_order, if(starts_with(undo.invoice_no, 'C'), 'cancellation', 'return') AS kind, undo.invoice_no,
           undo.customer_id, undo.stock_code, undo.quantity, undo.total_amount AS amount,
           purchase.source_order AS purchase_source_order, purchase.invoice_no AS purchase_invoice_no,
           (undo.invoice_date::DATE - purchase.invoice_date::DATE)::INT AS days_since_purchase
    FROM {sql.normalized(f"(FROM {sql.with_rejection_reason()} WHERE source_order = first_copy)")} AS undo
    LEFT JOIN {sql.cleaned()} AS purchase
           ON purchase.customer_id = undo.customer_id AND purchase.stock_code = undo.stock_code
          AND purchase.invoice_date <= undo.invoice_date
    WHERE starts_with(undo.invoice_no, 'C') OR undo.quantity < 0
    QUALIFY row_number() OVER (
        PARTITION BY undo.source_order ORDER BY purchase.invoice_date DESC, purchase.source_order DESC
    ) = 1
"""
