"""Readers for a data directory with three invoice line feeds and a star schema, stored as ``<table>.parquet``.

- ``invoice_lines``: a typed but uncleaned export.
- ``invoice_csv``: CSV exports archived as one binary row per line.
- ``delta_lines``: daily deliveries of new, late-arriving and corrected invoices.
- ``wh_sales``, ``wh_customer``, ``wh_product``, ``wh_date``, ``wh_country``: the star schema from a previous load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    ARCHIVED_CSV_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    RAW_LINES_SCHEMA,
    STAR_SCHEMAS,
)
from tillhouse.sources.catalog import quoted
from tillhouse.sources.csv_export import restore_files
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.star import Star

STORED_TABLE_NAMES = {
    "fact_sales": "wh_sales",
    "dim_customer": "wh_customer",
    "dim_product": "wh_product",
    "dim_date": "wh_date",
    "dim_country": "wh_country",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned invoice lines."""
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(
        get_table_path(data_dir, "invoice_lines")
    )


def read_archived_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, one binary row per line."""
    return spark.read.schema(ARCHIVED_CSV_SCHEMA).parquet(
        get_table_path(data_dir, "invoice_csv")
    )


def extract_csv_archive(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived CSV exports to a scratch directory and return its path."""
    return restore_files(
        read_archived_csv(spark, data_dir), new_scratch_path(spark, "exports")
    )


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines from all deliveries."""
    return spark.read.schema(DELIVERED_LINES_SCHEMA).parquet(
        get_table_path(data_dir, "delta_lines")
    )


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the previous load's star schema. It may contain orphaned facts and duplicate dimension members."""
    return Star(
        lambda name: spark.read.schema(STAR_SCHEMAS[name]).parquet(
            get_table_path(data_dir, STORED_TABLE_NAMES[name])
        )
    )


def get_stored_star_sql_refs(data_dir: str) -> dict[str, str]:
    """Return a path-based Spark SQL reference for each star schema table, so every read refreshes the file listing."""
    return {
        table: f"parquet.{quoted(get_table_path(data_dir, stored_name))}"
        for table, stored_name in STORED_TABLE_NAMES.items()
    }
