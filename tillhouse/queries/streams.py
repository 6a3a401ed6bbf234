"""Streaming queries that replay a stored table in several batches and run until all input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import round_money
from tillhouse.plans.load import import_star
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.tables import (
    read_archived_csv,
    read_delivered_lines,
    read_raw_lines,
    read_stored_star,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import cancellations, cleaning, totals
from tillhouse.streaming.deliveries import merge_arriving_deliveries
from tillhouse.streaming.replay import (
    build_replay_options,
    replay,
    replay_csv,
    replay_deliveries,
)

NUM_BATCHES = 3


def stream_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV exports as the files arrive, deduplicating lines across files."""
    warehouse = _run_stream_to_completion(
        cleaning.clean_exports, read_archived_csv(spark, data_dir), replay_csv
    )
    return warehouse.current().read(cleaning.CLEANED_LINES_TABLE)


STREAM_CLEAN_EXPORT_SQL = (
    f"SELECT * EXCLUDE (source_order) FROM {sql.cleaned(sql.CSV_LINES)}"
)


def stream_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each cleaning rule removes from the stream, per invoice day."""
    warehouse = _run_stream_to_completion(
        cleaning.monitor_funnel, read_raw_lines(spark, data_dir)
    )
    return warehouse.current().read(cleaning.DAILY_FUNNEL_TABLE)


STREAM_CLEANING_FUNNEL_SQL = f"""
    SELECT invoice_date::DATE AS invoice_day, count(*) AS initial_rows,
           count(*) FILTER (reason = 'null_customer_id') AS null_customer_id,
           count(*) FILTER (reason = 'cancelled_orders') AS cancelled_orders,
           count(*) FILTER (reason = 'non_product_codes') AS non_product_codes,
           count(*) FILTER (reason = 'invalid_quantity') AS invalid_quantity,
           count(*) FILTER (reason = 'invalid_price') AS invalid_price,
           count(*) FILTER (reason = 'duplicates') AS duplicates,
           count(*) FILTER (reason IS NULL) AS final_rows
    FROM {sql.with_rejection_reason()} GROUP BY invoice_day
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed raw lines into revenue and orders per day and country. Late data updates its day's totals."""
    warehouse = _run_stream_to_completion(
        totals.track_daily_revenue, read_raw_lines(spark, data_dir)
    )
    return warehouse.current().read(totals.DAILY_REVENUE)


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT invoice_date::DATE AS invoice_day, {sql.strip("country")} AS country, count(*) AS line_count,
           sum(round(total_amount, 2))::DECIMAL(22, 2) AS revenue, count(DISTINCT invoice_no) AS orders
    FROM {sql.cleaned()} WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's spend, segment, first purchase and main country from the stream."""
    warehouse = _run_stream_to_completion(
        totals.track_customer_segments, read_raw_lines(spark, data_dir)
    )
    return totals.read_customer_segments(warehouse.current())


STREAM_CUSTOMER_SEGMENTS_SQL = f"SELECT * FROM {sql.customers(sql.cleaned())}"


def stream_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed deliveries into a copy of the stored star schema, then aggregate the fact table by invoice."""
    warehouse = import_star(
        read_stored_star(spark, data_dir), Warehouse.in_scratch(spark)
    )
    for stream in replay_deliveries(read_delivered_lines(spark, data_dir), NUM_BATCHES):
        merge_arriving_deliveries(stream, warehouse).awaitTermination()
    facts = warehouse.current().star().facts
    return facts.groupBy("invoice_no").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        round_money(F.sum("total_amount")).alias("revenue"),
    )


STREAM_MERGE_DELIVERIES_SQL = f"""
    SELECT invoice_no, count(*) AS line_count, sum(quantity)::BIGINT AS units,
           sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM (
        SELECT invoice_no, quantity, total_amount FROM {sql.RETAINED_FACTS}
        UNION ALL SELECT invoice_no, quantity, round(total_amount, 2) FROM {sql.INCOMING_LINES}
    )
    GROUP BY invoice_no
"""


def stream_cancellation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases in the stream that are cancelled within 24 hours."""
    warehouse = _run_stream_to_completion(
        cancellations.flag_cancellations, read_raw_lines(spark, data_dir)
    )
    return cancellations.read_alerts(warehouse)


STREAM_CANCELLATION_PAIRS_SQL = """
    SELECT undo.source_order AS cancel_source_order, purchase.source_order AS purchase_source_order, undo.customer_id,
           upper(undo.stock_code) AS stock_code,
           date_sub('minute', purchase.invoice_date, undo.invoice_date)::INT AS minutes_between
    FROM invoice_lines AS undo
    JOIN invoice_lines AS purchase
      ON purchase.customer_id = undo.customer_id AND upper(purchase.stock_code) = upper(undo.stock_code)
     AND undo.invoice_date BETWEEN purchase.invoice_date AND purchase.invoice_date + INTERVAL 24 HOUR
    WHERE starts_with(undo.invoice_no, 'C')
      AND starts_with(purchase.invoice_no, 'C') IS NOT TRUE AND purchase.quantity > 0
"""


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    source_df: DataFrame,
    replay_fn: Callable[[DataFrame, int], DataFrame] = replay,
) -> Warehouse:
    warehouse = Warehouse.in_scratch(source_df.sparkSession)
    start_query(
        replay_fn(source_df, NUM_BATCHES), warehouse, build_replay_options(source_df)
    ).awaitTermination()
    return warehouse
