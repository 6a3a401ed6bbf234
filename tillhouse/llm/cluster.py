"""Distribute package code and broadcast small tables to executors."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

import tillhouse
from tillhouse.sources.files import ManagedDirectory
from tillhouse.sources.scratch import get_shared_dir

MAX_BROADCAST_ROWS = 1_000_000
_PACKAGE_ARCHIVE_NAME = "tillhouse-tasks.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers and cap the Arrow batch size.

    Spark's default of 10,000 rows per batch is too large for full documents, so a byte limit is set unless the
    session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_package(spark)


def broadcast_if_small(df: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise joins shuffle it.

    This triggers a count, so ``df`` should be materialized, and its rows should be narrow. Each row counts as
    ``row_weight`` rows, which lets callers account for array columns.
    """
    weighted_count = df.agg(F.sum(lit(row_weight))).first()[0] or 0
    return broadcast(df) if weighted_count <= MAX_BROADCAST_ROWS else df


def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(tillhouse.__file__).parent
    submitted_as_archive = not package_dir.is_dir()
    if submitted_as_archive or any(
        name.endswith(_PACKAGE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    staging_dir = ManagedDirectory(spark, get_shared_dir(spark), "tillhouse-code")
    staging_dir.remove_at_exit()
    (staging_dir / _PACKAGE_ARCHIVE_NAME).create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile((staging_dir / _PACKAGE_ARCHIVE_NAME).uri)
