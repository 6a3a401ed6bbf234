"""Ingestion queries that parse CSV exports into typed lines and publish snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_now
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.plans.clean_export import UNREADABLE_RECORDS, clean_export
from tillhouse.queries import sql_parts as sql
from tillhouse.schemas import EXPORT_COLUMNS
from tillhouse.sources import csv_export
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.snapshots import write_snapshot
from tillhouse.sources.tables import (
    read_archived_csv,
    extract_csv_archive,
    read_raw_lines,
)
from tillhouse.sources.warehouse import Warehouse


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into typed lines, quarantining malformed records."""
    records_df = csv_export.read_records(spark, extract_csv_archive(spark, data_dir))
    Warehouse.in_scratch(spark).store(
        UNREADABLE_RECORDS, csv_export.unreadable(records_df)
    )
    return csv_export.filter_valid_records(records_df).select(*EXPORT_COLUMNS)


CSV_INGEST_SQL = f"SELECT {sql.EXPORT} FROM {sql.CSV_LINES}"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return malformed archived CSV records with their location and reason, so the sender can fix them."""
    records_df = csv_export.parse_records(read_archived_csv(spark, data_dir))
    return Warehouse.in_scratch(spark).store(
        UNREADABLE_RECORDS, csv_export.unreadable(records_df)
    )


CSV_QUARANTINE_SQL = f"""
    SELECT source_order, file_name, line_text, reason FROM {sql.CSV_RECORDS} WHERE reason IS NOT NULL
"""


def clean_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the CSV exports and read back the published snapshot."""
    result = clean_export(
        spark,
        extract_csv_archive(spark, data_dir),
        new_scratch_path(spark, "snapshots"),
    )
    return result.snapshot.read(spark).drop("source_order")


CLEAN_EXPORT_JOB_SQL = f"""
    SELECT * EXCLUDE (source_order) REPLACE (nullif(description, '') AS description) FROM {sql.cleaned(sql.CSV_LINES)}
"""


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned lines of the typed export as a snapshot and read it back."""
    cleaned_df = clean_transactions(read_raw_lines(spark, data_dir))
    return write_snapshot(
        cleaned_df, new_scratch_path(spark, "snapshots"), utc_now()
    ).read(spark)


SNAPSHOT_WRITE_SQL = (
    f"SELECT * REPLACE (nullif(description, '') AS description) FROM {sql.cleaned()}"
)
