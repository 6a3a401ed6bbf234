"""Intermediate tables on shared storage that survive executor failures."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedDirectory

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_application_dirs: dict[str, ManagedDirectory] = {}
_job_dir: ContextVar[ManagedDirectory | None] = ContextVar("job_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``job_scratch`` exits, or otherwise at application exit."""
    scratch_dir = _job_dir.get() or _get_application_dir(spark)
    return f"{scratch_dir.path}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream,
    and lets Spark choose broadcast joins based on the table's actual size.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Results must be written elsewhere before then."""
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), "tillhouse-job")
    token = _job_dir.set(scratch_dir)
    try:
        yield
    finally:
        _job_dir.reset(token)
        scratch_dir.remove()


def _get_application_dir(spark: SparkSession) -> ManagedDirectory:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        scratch_dir = ManagedDirectory(spark, shared_dir, "tillhouse")
        scratch_dir.remove_at_exit()
        _application_dirs.setdefault(shared_dir, scratch_dir)
    return _application_dirs[shared_dir]
