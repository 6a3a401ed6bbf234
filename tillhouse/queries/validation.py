"""Data quality checks and reconciliation queries for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import deliveries, validation
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.plans.incremental import repair_facts
from tillhouse.plans.load import build_dry_run_star
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.tables import (
    STORED_TABLE_NAMES,
    read_delivered_lines,
    read_raw_lines,
    read_stored_star,
)
from tillhouse.sources.warehouse import Warehouse


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five stored tables, plus the total across the four dimensions."""
    return validation.count_table_rows(
        read_stored_star(spark, data_dir), STORED_TABLE_NAMES
    )


def dimension_row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count across the four stored dimension tables."""
    return validation.count_dimension_rows(read_stored_star(spark, data_dir))


DIMENSION_ROW_TOTAL_SQL = """
    SELECT (SELECT count(*) FROM wh_customer) + (SELECT count(*) FROM wh_product)
         + (SELECT count(*) FROM wh_date) + (SELECT count(*) FROM wh_country) AS dim_tbl_count
"""
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
        for table in STORED_TABLE_NAMES.values()
    ]
    + [f"SELECT 'all_dimensions', ({DIMENSION_ROW_TOTAL_SQL})"]
)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored revenue against quantity times unit price for each month."""
    return validation.reconcile_revenue(read_stored_star(spark, data_dir))


RECONCILE_REVENUE_SQL = """
    SELECT year, month, sum(quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS source_revenue,
           sum(total_amount)::DECIMAL(22, 2) AS stored_revenue,
           100 * abs(source_revenue - stored_revenue) / nullif(abs(source_revenue), 0) AS diff_pct,
           source_revenue = stored_revenue OR coalesce(diff_pct < 0.01, false) AS passed
    FROM wh_sales LEFT JOIN wh_date USING (date_key) GROUP BY year, month
"""


def reconcile_resent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts and revenue of resent invoices against the warehouse."""
    return deliveries.reconcile_resent_invoices(
        read_delivered_lines(spark, data_dir), read_stored_star(spark, data_dir).facts
    )


RECONCILE_RESENT_INVOICES_SQL = f"""
    SELECT invoice_no, coalesce(lines, 0) AS source_rows, stored_rows,
           round(coalesce(amount, 0), 2)::DECIMAL(22, 2) AS source_revenue, stored_revenue,
           source_rows = stored_rows AS rows_match,
           source_revenue = stored_revenue OR abs(source_revenue - stored_revenue) * 10000 < source_revenue
               AS revenue_matches
    FROM (
        SELECT invoice_no, count(*) AS stored_rows, sum(total_amount)::DECIMAL(22, 2) AS stored_revenue
        FROM wh_sales WHERE is_return IS NOT TRUE AND invoice_no IN (SELECT invoice_no FROM delta_lines) GROUP BY ALL
    )
    LEFT JOIN (
        SELECT invoice_no, count(*) AS lines, sum(total_amount) AS amount FROM {sql.LATEST_DELIVERIES} GROUP BY ALL
    ) USING (invoice_no)
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored fact rows whose foreign key has no matching dimension row, per dimension."""
    return validation.count_orphan_keys(read_stored_star(spark, data_dir))


_FLAGGED_FACTS = """(
    SELECT *,
           customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM wh_customer) AS no_customer,
           product_key NOT IN (SELECT product_key FROM wh_product) AS no_product,
           date_key NOT IN (SELECT date_key FROM wh_date) AS no_date,
           country_key NOT IN (SELECT country_key FROM wh_country) AS no_country
    FROM wh_sales
)"""
ORPHAN_KEYS_SQL = f"""
    SELECT count(*) FILTER (no_customer) AS orphan_customers, count(*) FILTER (no_product) AS orphan_products,
           count(*) FILTER (no_date) AS orphan_dates, count(*) FILTER (no_country) AS orphan_countries,
           orphan_customers + orphan_products + orphan_dates + orphan_countries = 0 AS passed
    FROM {_FLAGGED_FACTS}
"""


def repair_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired fact table and its quarantined rows, and return the action taken for each row."""
    repairs = repair_facts(
        read_stored_star(spark, data_dir), Warehouse.in_scratch(spark)
    )
    return repairs.select("sales_id", "customer_key", "action", "reason")


REPAIR_ORPHANS_SQL = f"""
    SELECT sales_id, CASE WHEN action <> 'customer_cleared' THEN customer_key END AS customer_key, action, reason
    FROM (
        SELECT *,
               CASE WHEN no_product THEN 'product' WHEN no_date THEN 'date' WHEN no_country THEN 'country' END
                   AS reason,
               CASE WHEN reason IS NOT NULL THEN 'quarantined'
                    WHEN no_customer AND customer_key IS NOT NULL THEN 'customer_cleared' ELSE 'kept' END AS action
        FROM {_FLAGGED_FACTS}
    )
"""


def fact_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-load sanity metrics: total revenue, distinct customer count and date range."""
    return validation.compute_fact_sanity_metrics(
        read_stored_star(spark, data_dir).facts
    )


FACT_SANITY_SQL = """
    SELECT coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue,
           count(DISTINCT customer_key) AS unique_customers,
           min(date_key) AS min_date_key, max(date_key) AS max_date_key
    FROM wh_sales
"""


def non_product_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postage and manual adjustment codes in the product dimension that cleaning should have removed."""
    return validation.find_non_product_codes(read_stored_star(spark, data_dir).products)


NON_PRODUCT_LEAK_SQL = """
    SELECT product_key, stock_code, description, product_category FROM wh_product WHERE stock_code IN ('POST', 'M')
"""


def find_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the typed export and count schema constraint violations before anything is stored."""
    return validation.count_constraint_violations(
        build_dry_run_star(clean_transactions(read_raw_lines(spark, data_dir)))
    )


CONSTRAINT_VIOLATIONS_SQL = sql.star_ctes() + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, {count_expr} AS violations,
           violations = 0 AS passed
    FROM (SELECT {column} AS x FROM {"keyed" if table == "fact_sales" else table})
    """
    for table, column, check, count_expr in (
        ("fact_sales", "invoice_no", "not_null", "count(*) - count(x)"),
        ("fact_sales", "invoice_no", "max_length", "count(*) FILTER (length(x) > 50)"),
        ("dim_product", "stock_code", "max_length", "count(*) FILTER (length(x) > 50)"),
        (
            "dim_product",
            "description",
            "max_length",
            "count(*) FILTER (length(x) > 500)",
        ),
        (
            "dim_country",
            "country_name",
            "max_length",
            "count(*) FILTER (length(x) > 100)",
        ),
        ("dim_customer", "country", "max_length", "count(*) FILTER (length(x) > 100)"),
        (
            "fact_sales",
            "unit_price",
            "in_range",
            "count(*) FILTER (round(x, 2) >= 100000000)",
        ),
        (
            "fact_sales",
            "total_amount",
            "in_range",
            "count(*) FILTER (round(x, 2) >= 10000000000)",
        ),
        ("dim_customer", "customer_key", "primary_key", "count(*) - count(DISTINCT x)"),
        ("dim_product", "product_key", "primary_key", "count(*) - count(DISTINCT x)"),
        ("dim_date", "date_key", "primary_key", "count(*) - count(DISTINCT x)"),
        ("dim_country", "country_key", "primary_key", "count(*) - count(DISTINCT x)"),
        ("dim_date", "full_date", "unique", "count(x) - count(DISTINCT x)"),
        (
            "dim_country",
            "country_name",
            "unique",
            "count(x) - count(DISTINCT lower(rtrim(x, ' ')))",
        ),
    )
)
