"""Read incoming files as a stream and apply each micro-batch to a warehouse exactly once.

Lines can arrive months late and none may be dropped, so these streams have no watermark and their
state grows with the number of distinct lines. State is stored on disk in RocksDB, distributed across executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.csv_export import LINE_SEPARATOR, extract_raw_lines
from tillhouse.sources.scratch import job_scratch, new_scratch_path
from tillhouse.sources.warehouse import Transaction, Warehouse

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Defaults, applied unless the session overrides them.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, state and retention options for a streaming job.

    With an ``interval`` such as "1 minute" the job polls for files; otherwise it processes those available and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed when a stream first starts.
    With ``retain``, each batch expires all but that many releases and deletes this run's unreferenced data.
    """

    interval: str | None = None
    state_partitions: int | None = None
    retain: int | None = None

    def partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a directory."""
    return spark.readStream.load(
        source_dir, "parquet", schema, **_build_source_options(files_per_batch)
    )


def read_csv_line_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw, undecoded lines from the CSV files that arrive in a directory."""
    return extract_raw_lines(
        spark.readStream.load(
            source_dir,
            "text",
            lineSep=LINE_SEPARATOR,
            **_build_source_options(files_per_batch),
        )
    )


def count_arrivals_by_key(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's running count (``arrivals``) and whether it first appeared in this batch (``is_new``).

    Intended for update output mode. Unlike ``dropDuplicates``, an aggregation combines duplicates before the
    shuffle, so a line repeated millions of times shuffles only one row per task. The batch timestamp is stored
    in the offset log, so it stays the same when a batch is retried.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            count("*").alias("arrivals"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


def start_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` with each micro-batch and a transaction, then commits it.

    The batch ID is committed atomically with the tables, so a batch replayed after a restart is not applied twice.
    """
    last_batch_key = f"last_batch_of_{name}"

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.draft()
        last_batch_id = txn.notes.get(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {name} is older than its tables, which hold batch {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with job_scratch(warehouse.spark):
            # Materialize the batch so it can be read repeatedly, in a session with adaptive query execution enabled.
            path = new_scratch_path(warehouse.spark, "batch")
            batch_df.write.parquet(path)
            process_batch(
                warehouse.spark.read.schema(batch_df.schema).parquet(path), txn
            )
        txn.notes[last_batch_key] = batch_id
        txn.publish()
        if options.retain is not None:
            warehouse.expire(options.retain)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(apply_batch_once),
        warehouse,
        name,
        options,
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, options: StreamOptions
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the warehouse."""
    spark = warehouse.spark
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_SETTINGS.items()
    }
    with _override_settings(
        spark, {**settings, _SHUFFLE_PARTITIONS_SETTING: str(options.partitions(spark))}
    ):
        return (
            writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored afterward."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _build_source_options(files_per_batch: int | None) -> dict[str, str]:
    options = {
        # Recursive lookup lets a producer deliver many files atomically by renaming their parent directory.
        "recursiveFileLookup": "true",
        # By default Spark silently skips files that are more than a week older than the newest file.
        "maxFileAge": "36500d",
    }
    return (
        {**options, "maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else options
    )
