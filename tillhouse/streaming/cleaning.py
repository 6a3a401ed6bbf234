"""Clean streaming invoice lines and count the rows rejected by each rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import invoice_day
from tillhouse.operators.cleaning import (
    DUPLICATES,
    derive_line_amount,
    first_rejection_reason,
    rejection_conditions,
    normalize_text,
    dedup_key,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_export import DEFAULT_FORMAT, ExportFormat, parse_records
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.arrivals import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_batch_writer,
    count_arrivals_by_key,
)

CLEANED_LINES_TABLE = "cleaned_lines"
INVALID_RECORDS_TABLE = "unreadable_arrivals"
DAILY_FUNNEL_TABLE = "daily_funnel"


def clean_exports(
    csv_lines_df: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    export_format: ExportFormat = DEFAULT_FORMAT,
    rules: BusinessRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append deduplicated valid lines to ``cleaned_lines`` and malformed records to ``unreadable_arrivals``."""
    is_parsed = col("reason").isNull()
    records_df = (
        parse_records(csv_lines_df, export_format)
        .filter(~col("skipped") & (~is_parsed | first_rejection_reason(rules).isNull()))
        .select(
            when(is_parsed, dedup_key()).alias("line"),
            when(~is_parsed, struct("file_name", "line_text", "reason")).alias(
                "unreadable"
            ),
        )
    )

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_lines_df = batch_df.filter(col("is_new") & col("line").isNotNull()).select(
            "line.*"
        )
        malformed_df = batch_df.filter(col("line").isNull()).select(
            "unreadable.*", col("arrivals").alias("copies")
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.append(
                CLEANED_LINES_TABLE, derive_line_amount(normalize_text(new_lines_df))
            ),
            lambda: txn.append(INVALID_RECORDS_TABLE, malformed_df.hint("rebalance")),
        )

    return start_batch_writer(
        count_arrivals_by_key(records_df, records_df.columns),
        warehouse,
        CLEANED_LINES_TABLE,
        append_batch,
        options,
    )


def monitor_funnel(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: BusinessRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain ``daily_funnel``: counts of lines received, rejected by each rule, and retained per invoice day."""
    # Every line is counted by day and rejection reason. Valid lines emit a second row for deduplication.
    keyed_df = (
        lines.withColumn("fault", first_rejection_reason(rules))
        .select("*", explode(lit([True, False])).alias("is_counter"))
        .filter(col("is_counter") | col("fault").isNull())
        .select(
            invoice_day().alias("invoice_day"),
            "fault",
            when(~col("is_counter"), dedup_key()).alias("line"),
        )
    )
    is_counter = col("line").isNull()
    updates_df = count_arrivals_by_key(keyed_df, keyed_df.columns).filter(
        is_counter | col("is_new")
    )
    updates_df = updates_df.select(
        "invoice_day", "fault", when(is_counter, col("arrivals")).alias("lines_so_far")
    )

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        existing_df = (
            txn.read(DAILY_FUNNEL_TABLE) if DAILY_FUNNEL_TABLE in txn.tables else None
        )
        txn.replace(
            DAILY_FUNNEL_TABLE,
            _update_daily_funnel(
                existing_df, batch_df, list(rejection_conditions(rules))
            ),
        )

    return start_batch_writer(
        updates_df, warehouse, DAILY_FUNNEL_TABLE, merge_batch, options
    )


def _update_daily_funnel(
    existing_df: DataFrame | None,
    updates_df: DataFrame,
    rejection_reasons: Sequence[str],
) -> DataFrame:
    """Merge a batch into the daily counts. An update with null ``lines_so_far`` represents one new retained line."""
    rejection_reason = col("fault")
    running_count = col("lines_so_far")
    counts_df = updates_df.select(
        "invoice_day",
        *[
            when(rejection_reason == name, running_count).alias(name)
            for name in rejection_reasons
        ],
        when(rejection_reason.isNull(), running_count).alias("sound"),
        running_count.isNull().cast("bigint").alias("final_rows"),
    )
    if existing_df is not None:
        counts_df = union_by_name(
            [
                counts_df,
                existing_df.withColumn("sound", col(DUPLICATES) + col("final_rows")),
            ]
        )
    # Counters increase monotonically, so the maximum of the stored and new values is the latest.
    latest_counts = {
        name: coalesce(F.max(name), lit(0)) for name in (*rejection_reasons, "sound")
    }
    return counts_df.groupBy("invoice_day").agg(
        sum(latest_counts.values()).alias("initial_rows"),
        *[latest_counts[name].alias(name) for name in rejection_reasons],
        (latest_counts["sound"] - F.sum("final_rows")).alias(DUPLICATES),
        F.sum("final_rows").alias("final_rows"),
    )
