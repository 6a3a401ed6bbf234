"""Data profiling queries for the typed export before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import line_checks, profiling
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.queries import sql_parts as sql
from tillhouse.schemas import EXPORT_SCHEMA
from tillhouse.sources.tables import read_raw_lines


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines in export order."""
    return profiling.preview(read_raw_lines(spark, data_dir))


PROFILE_PREVIEW_SQL = "SELECT * FROM invoice_lines ORDER BY source_order LIMIT 10"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and maximum string length of each column."""
    return profiling.column_profile(read_raw_lines(spark, data_dir))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, {ordinal} AS ordinal, '{column.dataType.simpleString()}' AS data_type,
           count(*) AS total_rows, count({column.name}) AS non_null_rows, total_rows - non_null_rows AS null_rows,
           coalesce(100 * null_rows / nullif(total_rows, 0), 0) AS null_pct,
           CASE WHEN data_type = 'string' THEN max(length({column.name}::VARCHAR))::INT END AS max_length
    FROM invoice_lines
    """ for ordinal, column in enumerate(EXPORT_SCHEMA, 1))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the numeric columns."""
    return profiling.numeric_profile(read_raw_lines(spark, data_dir))


PROFILE_NUMERIC_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM invoice_lines)
    """ for column in profiling.NUMERIC_COLUMNS)


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of customers, products, invoices and countries."""
    return profiling.cardinality(read_raw_lines(spark, data_dir))


PROFILE_CARDINALITY_SQL = """
    SELECT count(DISTINCT customer_id) AS unique_customers, count(DISTINCT stock_code) AS unique_products,
           count(DISTINCT invoice_no) AS unique_invoices, count(DISTINCT country) AS unique_countries
    FROM invoice_lines
"""


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by line count, with each country's percentage share."""
    return profiling.top_values(read_raw_lines(spark, data_dir))


PROFILE_TOP_VALUES_SQL = """
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country))::INT AS place, count(*) AS line_count,
           100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM invoice_lines WHERE country IS NOT NULL GROUP BY country ORDER BY place LIMIT 10
"""


def profile_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent country and its share of the lines with a non-null country."""
    return profiling.top_values(read_raw_lines(spark, data_dir), count=1).select(
        "country", "share_pct"
    )


PROFILE_TOP_SHARE_SQL = (
    f"SELECT country, share_pct FROM ({PROFILE_TOP_VALUES_SQL}) WHERE place = 1"
)


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages of negative quantities, cancellations and invalid prices."""
    return profiling.anomalies(read_raw_lines(spark, data_dir))


PROFILE_ANOMALIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{anomaly}' AS anomaly, count(*) FILTER ({condition}) AS line_count,
           coalesce({sql.ratio("100 * line_count", "count(*)", 5)}, 0.00) AS pct
    FROM invoice_lines
    """
    for anomaly, condition in (
        ("negative_quantity", "quantity < 0"),
        ("cancelled", "starts_with(invoice_no, 'C')"),
        ("invalid_price", "unit_price <= 0"),
    )
)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate lines, excluding the first occurrence of each."""
    return profiling.duplicates(read_raw_lines(spark, data_dir))


PROFILE_DUPLICATES_SQL = f"SELECT count(*) AS duplicate_rows FROM {sql.with_rejection_reason()} WHERE source_order > first_copy"


def profile_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest invoice timestamps and the number of full days between them."""
    return profiling.date_span(read_raw_lines(spark, data_dir))


PROFILE_DATE_SPAN_SQL = """
    SELECT min(invoice_date) AS first_time, max(invoice_date) AS last_time,
           date_sub('day', first_time, last_time)::INT AS span_days
    FROM invoice_lines
"""


def profile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line counts for an activity chart."""
    return profiling.count_lines_per_day(read_raw_lines(spark, data_dir))


PROFILE_DAILY_COUNTS_SQL = """
    SELECT invoice_date::DATE AS invoice_day, count(*) AS line_count
    FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY ALL
"""


def profile_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum description length."""
    return profiling.max_length(read_raw_lines(spark, data_dir))


PROFILE_MAX_LENGTH_SQL = (
    "SELECT max(length(description))::INT AS max_length FROM invoice_lines"
)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row data quality summary: size, nulls, anomalies, duplicates, distinct counts and date range."""
    return profiling.summary(read_raw_lines(spark, data_dir))


PROFILE_SUMMARY_SQL = f"""
    SELECT * FROM (
        SELECT count(*) AS total_rows, 8 AS total_columns,
               count(*) - count(customer_id) AS null_customers,
               coalesce({sql.ratio("100 * null_customers", "total_rows", 4, 1)}, 0.0) AS null_customers_pct,
               count(*) - count(description) AS null_descriptions,
               coalesce({sql.ratio("100 * null_descriptions", "total_rows", 4, 1)}, 0.0) AS null_descriptions_pct,
               count(*) FILTER (quantity < 0) AS negative_quantities,
               count(*) FILTER (unit_price <= 0) AS invalid_prices,
               count(*) FILTER (starts_with(invoice_no, 'C')) AS cancelled_lines
        FROM invoice_lines
    )
    POSITIONAL JOIN ({PROFILE_DUPLICATES_SQL})
    POSITIONAL JOIN ({PROFILE_CARDINALITY_SQL})
    POSITIONAL JOIN ({PROFILE_DATE_SPAN_SQL})
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, for sizing the lookback window of an incremental load."""
    return profiling.profile_late_arrivals(read_raw_lines(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = """
    SELECT days_late, count(*) AS line_count,
           100 * sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_pct
    FROM (
        SELECT (max(invoice_date::DATE) OVER (ORDER BY source_order) - invoice_date::DATE)::INT AS days_late
        FROM invoice_lines WHERE invoice_date IS NOT NULL
    )
    GROUP BY days_late ORDER BY days_late
"""


def invoice_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose cleaned lines have more than one customer, country or date."""
    return line_checks.find_inconsistent_invoices(
        clean_transactions(read_raw_lines(spark, data_dir))
    )


INVOICE_CONSISTENCY_SQL = f"""
    SELECT invoice_no, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
           count(DISTINCT {sql.strip("country")}) AS countries, count(DISTINCT invoice_date::DATE) AS days
    FROM {sql.cleaned()} WHERE invoice_no IS NOT NULL
    GROUP BY invoice_no HAVING customers > 1 OR countries > 1 OR days > 1
"""


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Return lines priced far from their product's median, to catch data entry errors that pass cleaning."""
    return line_checks.price_outliers(read_raw_lines(spark, data_dir), factor)


PRICE_OUTLIERS_SQL = f"""
    SELECT source_order, invoice_no, stock_code, unit_price,
           quantile_disc(unit_price, 0.5) OVER (PARTITION BY stock_code) AS median_price
    FROM {sql.cleaned()} WHERE stock_code IS NOT NULL
    QUALIFY unit_price >= 10 * median_price::DECIMAL(28, 6) OR 10 * unit_price::DECIMAL(28, 6) <= median_price
"""
