"""Replay stored tables as file streams for backfills or test runs. Rows are not modified."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tillhouse.functions.dates import seconds_between
from tillhouse.sources.csv_export import restore_files
from tillhouse.sources.files import FileSystemPath, ManagedDirectory
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.arrivals import (
    StreamOptions,
    read_csv_line_stream,
    read_parquet_stream,
)

_MIN_ROWS_PER_FILE = 25_000
_MAX_ROWS_PER_CORE = 500_000
_ROWS_PER_STATE_PARTITION = 5_000_000


def replay(rows: DataFrame, batches: int) -> DataFrame:
    """Stream a table in roughly ``batches`` micro-batches, or more if they would be too large for the cluster."""
    spark = rows.sparkSession
    source_dir = new_scratch_path(rows.sparkSession, "arrivals")
    rows_per_file = _compute_rows_per_file(rows, batches)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
    files = spark.read.schema(rows.schema).parquet(source_dir).inputFiles()
    return read_parquet_stream(
        spark,
        source_dir,
        rows.schema,
        _compute_files_per_batch(spark, len(files), rows_per_file, batches),
    )


def replay_csv(archive_df: DataFrame, batches: int) -> DataFrame:
    """Stream archived CSV lines as files, using the same batch sizing as ``replay``."""
    spark = archive_df.sparkSession
    rows_per_file = _compute_rows_per_file(archive_df, batches)
    source_dir = restore_files(
        archive_df, new_scratch_path(spark, "arrivals"), rows_per_file
    )
    files = spark.read.text(source_dir).inputFiles()
    return read_csv_line_stream(
        spark,
        source_dir,
        _compute_files_per_batch(spark, len(files), rows_per_file, batches),
    )


def replay_deliveries(
    deliveries_df: DataFrame, num_windows: int
) -> Iterator[DataFrame]:
    """Replay whole deliveries chronologically in up to ``num_windows`` time windows, yielding the stream after each."""
    spark = deliveries_df.sparkSession
    replay_dir = new_scratch_path(deliveries_df.sparkSession, "deliveries")
    start_time, end_time = (
        deliveries_df.agg(agg_func("delivered_at")).scalar()
        for agg_func in (F.min, F.max)
    )
    window_col = floor(
        seconds_between(start_time, col("delivered_at"))
        * num_windows
        / (seconds_between(start_time, end_time) + 1)
    )
    staging_dir = FileSystemPath(spark, f"{replay_dir}/waiting")
    source_dir = ManagedDirectory(spark, replay_dir, "arrived")
    deliveries_df.withColumn("wave", window_col).write.parquet(
        staging_dir.path, partitionBy="wave"
    )

    for window_index in range(num_windows):
        partition_dir = staging_dir / f"wave={window_index}"
        if partition_dir.exists():
            partition_dir.move_to(source_dir / str(window_index))
            yield read_parquet_stream(spark, source_dir.path, deliveries_df.schema)


def build_replay_options(rows: DataFrame) -> StreamOptions:
    """Size state partitions by row count. Spark cannot coalesce them, and each adds overhead to every batch."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return StreamOptions(
        state_partitions=max(num_cores, ceil(rows.count() / _ROWS_PER_STATE_PARTITION))
    )


def _compute_rows_per_file(rows: DataFrame, batches: int) -> int:
    """Choose a row count per file that gives each core a file in every batch, while avoiding small files."""
    rows_per_batch = ceil(rows.count() / batches)
    files_per_batch = min(
        max(rows_per_batch // _MIN_ROWS_PER_FILE, 1),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return min(ceil(rows_per_batch / files_per_batch), _MAX_ROWS_PER_CORE)


def _compute_files_per_batch(
    spark: SparkSession, num_files: int, rows_per_file: int, batches: int
) -> int:
    """Return the number of files per batch, capped because each task holds its share of a batch in memory."""
    max_rows_per_batch = spark.sparkContext.defaultParallelism * _MAX_ROWS_PER_CORE
    return min(ceil(num_files / batches), max_rows_per_batch // max(rows_per_file, 1))
