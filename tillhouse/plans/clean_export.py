"""Clean CSV exports into a snapshot, a data quality report and a table of malformed records."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import utc_now
from tillhouse.operators.cleaning import clean_transactions, cleaning_funnel
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_export import (
    DEFAULT_FORMAT,
    ExportFormat,
    read_records,
    filter_valid_records,
    unreadable,
)
from tillhouse.sources.scratch import job_scratch
from tillhouse.sources.snapshots import (
    FileFormat,
    Snapshot,
    snapshot_name,
    write_snapshot,
    write_snapshots,
)
from tillhouse.sources.warehouse import Warehouse

CLEANING_REPORT = "cleaning_report"
UNREADABLE_RECORDS = "unreadable_records"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanExportResult:
    """The result of a cleaning run: its snapshot and the report's row counts by metric."""

    snapshot: Snapshot
    counts: dict[str, int]


def clean_export(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    *,
    run_time: datetime | None = None,
    snapshot_format: FileFormat = "csv",
    export_format: ExportFormat = DEFAULT_FORMAT,
    rules: BusinessRules = DEFAULT_RULES,
) -> CleanExportResult:
    """Clean all files of an export as one batch and write a new snapshot to ``output_dir``.

    Existing snapshots are retained. The ``cleaning_report`` and ``unreadable_records`` tables in
    ``Warehouse(spark, output_dir)`` are overwritten.
    """
    txn = Warehouse(spark, output_dir).draft()
    with job_scratch(spark):
        records_df = read_records(spark, export_path, export_format)
        valid_df = filter_valid_records(records_df)
        cleaned_df = clean_transactions(valid_df, rules)
        snapshot, *_ = run_concurrently(
            spark,
            lambda: write_snapshot(
                cleaned_df, output_dir, run_time or utc_now(), snapshot_format
            ),
            lambda: txn.replace(CLEANING_REPORT, cleaning_funnel(valid_df, rules)),
            lambda: txn.replace(
                UNREADABLE_RECORDS, unreadable(records_df).hint("rebalance")
            ),
        )
    counts = dict(
        txn.publish().read(CLEANING_REPORT).select("metric", "row_count").collect()
    )
    logger.info("Cleaned %s into %s: %s", export_path, snapshot.path, counts)
    return CleanExportResult(snapshot, counts)


def snapshot_deliveries(
    deliveries_df: DataFrame, output_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> list[Snapshot]:
    """Clean each delivery independently and write it to a snapshot named after its delivery timestamp."""
    batches_df = deliveries_df.withColumn(
        "snapshot_name", snapshot_name(col("delivered_at"))
    )
    # Collects only one row per snapshot, including deliveries that are empty after cleaning.
    snapshot_names = [
        name for (name,) in batches_df.select("snapshot_name").distinct().collect()
    ]
    return write_snapshots(
        clean_transactions(batches_df, rules, within=["snapshot_name"]),
        snapshot_names,
        output_dir,
    )
