"""Streaming recovery tests: a job interrupted at its commit point and restarted on new files must match the batch result."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_awkward_tables
from tests.builders import make_delivered_df, make_fact, line, make_star, table, values
from tests.comparison import assert_same_rows, run_duckdb_query
from tillhouse.operators.validation import count_orphan_keys
from tillhouse.plans.load import import_star
from tillhouse.queries import ingest, streams
from tillhouse.schemas import DELIVERED_LINES_SCHEMA, RAW_LINES_SCHEMA
from tillhouse.sources.tables import get_table_path
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming import cancellations, cleaning, totals
from tillhouse.streaming.arrivals import (
    STATE_STORE_SETTINGS,
    StreamOptions,
    read_csv_line_stream,
    read_parquet_stream,
)
from tillhouse.streaming.deliveries import merge_arriving_deliveries
from tillhouse.streaming.replay import replay, replay_deliveries


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_awkward_tables(tmp_path_factory.mktemp("stream data"), seed=12)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def crash_at_first_publish(start_query, published: bool) -> None:
    """Run a stream and fail it just before or just after its first publish, before Spark commits the micro-batch."""
    original_publish = Transaction.publish

    def failing_publish(txn):
        if published:
            original_publish(txn)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Transaction, "publish", failing_publish)
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("job", "result", "statement", "published"),
    [
        (
            cleaning.monitor_funnel,
            cleaning.DAILY_FUNNEL_TABLE,
            streams.STREAM_CLEANING_FUNNEL_SQL,
            True,
        ),
        (
            totals.track_daily_revenue,
            totals.DAILY_REVENUE,
            streams.STREAM_DAILY_REVENUE_SQL,
            False,
        ),
        (
            totals.track_customer_segments,
            totals.CUSTOMER_SEGMENTS,
            streams.STREAM_CUSTOMER_SEGMENTS_SQL,
            True,
        ),
    ],
    ids=["funnel", "daily revenue", "customer segments"],
)
def test_aggregates_recover_after_failure(
    spark, data_dir, inbox, warehouse, job, result, statement, published
):
    lines = pq.read_table(get_table_path(data_dir, "invoice_lines"))

    def start_query():
        return job(read_parquet_stream(spark, str(inbox), RAW_LINES_SCHEMA), warehouse)

    pq.write_table(lines[:700], inbox / "first.parquet")
    crash_at_first_publish(start_query, published)
    pq.write_table(lines[700:], inbox / "second.parquet")
    start_query().awaitTermination()
    release = warehouse.current()
    actual_df = (
        totals.read_customer_segments(release)
        if result == totals.CUSTOMER_SEGMENTS
        else release.read(result)
    )
    assert_same_rows(actual_df.collect(), run_duckdb_query(statement, data_dir).rows)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_batch_writes_only_updated_customers_until_compaction(
    spark, inbox, warehouse, monkeypatch
):
    monkeypatch.setattr(totals, "_BATCHES_PER_COMPACTION", 2)
    batches = [
        [line(customer_id=customer_id) for customer_id in range(50)],
        [line(quantity=100)],
        [line(quantity=400)],
    ]
    for batch_id, (lines, expected_count, expected_spend) in enumerate(
        zip(batches, (50, 51, 50), (2, 202, 1002))
    ):
        pq.write_table(table(lines, RAW_LINES_SCHEMA), inbox / f"{batch_id}.parquet")
        stream_df = read_parquet_stream(spark, str(inbox), RAW_LINES_SCHEMA)
        totals.track_customer_segments(
            stream_df, warehouse, StreamOptions(state_partitions=1)
        ).awaitTermination()
        release = warehouse.current()
        assert {release.read(name).count() for name in release.tables} == {
            expected_count
        }
        assert values(totals.read_customer_segments(release), "total_spend") == [
            2
        ] * 49 + [expected_spend]


def test_cleaned_lines_are_written_exactly_once_across_files_and_restarts(
    spark, data_dir, inbox, warehouse
):
    records = pq.read_table(get_table_path(data_dir, "invoice_csv"))[
        "raw_line"
    ].to_pylist()

    def start_query():
        return cleaning.clean_exports(
            read_csv_line_stream(spark, str(inbox)), warehouse
        )

    (inbox / "first.csv").write_bytes(b"\n".join(records[:150]))
    crash_at_first_publish(start_query, published=True)
    (inbox / "second.csv").write_bytes(b"\n".join(records[150:]))
    start_query().awaitTermination()

    release = warehouse.current()
    expected = run_duckdb_query(streams.STREAM_CLEAN_EXPORT_SQL, data_dir)
    assert_same_rows(
        release.read(cleaning.CLEANED_LINES_TABLE).collect(), expected.rows
    )
    expected_invalid = run_duckdb_query(ingest.CSV_QUARANTINE_SQL, data_dir)
    assert sum(values(release.read(cleaning.INVALID_RECORDS_TABLE), "copies")) == len(
        expected_invalid.rows
    )


def test_cancellations_are_matched_across_restart(spark, data_dir, inbox, warehouse):
    lines = pq.read_table(get_table_path(data_dir, "invoice_lines"))
    for name, chunk in (("first", lines[:700]), ("second", lines[700:])):
        pq.write_table(chunk, inbox / f"{name}.parquet")
        cancellations.flag_cancellations(
            read_parquet_stream(spark, str(inbox), RAW_LINES_SCHEMA), warehouse
        ).awaitTermination()
    expected = run_duckdb_query(streams.STREAM_CANCELLATION_PAIRS_SQL, data_dir).rows
    assert expected
    assert_same_rows(cancellations.read_alerts(warehouse).collect(), expected)


def test_merge_handles_partial_late_and_duplicate_deliveries(spark, inbox, warehouse):
    import_star(make_star(spark, [make_fact(quantity=1)]), warehouse)
    older = datetime(2024, 4, 1)
    newer = datetime(2024, 4, 2)
    first_line = line(source_order=2, delivered_at=newer, quantity=20)
    other_invoice = line(
        source_order=5, delivered_at=newer, invoice_no="1002", quantity=50
    )

    def start_query():
        return merge_arriving_deliveries(
            read_parquet_stream(spark, str(inbox), DELIVERED_LINES_SCHEMA), warehouse
        )

    pq.write_table(
        table([first_line, other_invoice], DELIVERED_LINES_SCHEMA),
        inbox / "first.parquet",
    )
    crash_at_first_publish(start_query, published=True)
    late_lines = [
        first_line,
        line(source_order=3, delivered_at=newer, quantity=30, stock_code="new"),
        line(source_order=1, delivered_at=older, quantity=10),
        line(source_order=4, delivered_at=older, invoice_no="1002", quantity=40),
    ]
    pq.write_table(table(late_lines, DELIVERED_LINES_SCHEMA), inbox / "second.parquet")
    start_query().awaitTermination()

    star = warehouse.current().star()
    assert values(star.facts, "invoice_no", "quantity") == [
        ("1001", 20),
        ("1001", 30),
        ("1002", 50),
    ]
    assert count_orphan_keys(star).first().passed


def test_running_stream_ingests_file_with_old_modification_time(
    spark, inbox, warehouse
):
    pq.write_table(table([line()], RAW_LINES_SCHEMA), inbox / "today.parquet")
    options = StreamOptions(interval="100 milliseconds", state_partitions=2)
    query = totals.track_daily_revenue(
        read_parquet_stream(spark, str(inbox), RAW_LINES_SCHEMA), warehouse, options
    )
    try:
        query.processAllAvailable()
        backdated_file = inbox.parent / "forgotten.parquet"
        pq.write_table(
            table([line(), line(quantity=5)], RAW_LINES_SCHEMA), backdated_file
        )
        os.utime(backdated_file, (datetime(2020, 1, 1).timestamp(),) * 2)
        backdated_file.rename(inbox / backdated_file.name)
        # Wait twice: the first call may return on a file listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        warehouse.current().read(totals.DAILY_REVENUE),
        "line_count",
        "revenue",
        "orders",
    ) == [(2, 12, 1)]


def test_stale_checkpoint_raises(spark, inbox, warehouse):
    txn = warehouse.draft()
    txn.notes["last_batch_of_deliveries"] = 5
    txn.publish()
    pq.write_table(
        table([line(delivered_at=datetime(2024, 4, 1))], DELIVERED_LINES_SCHEMA),
        inbox / "first.parquet",
    )
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        merge_arriving_deliveries(
            read_parquet_stream(spark, str(inbox), DELIVERED_LINES_SCHEMA), warehouse
        ).awaitTermination()


def test_replay_emits_complete_deliveries_in_time_order(spark, tmp_path):
    timestamps = [datetime(2024, 4, day) for day in (9, 1, 5, 1, 9, 2)]
    batches = []
    for stream_df in replay_deliveries(
        make_delivered_df(spark, *[line(delivered_at=ts) for ts in timestamps]), 3
    ):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df, "delivered_at"))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path)
        ).awaitTermination()
    assert [[ts.day for ts in batch] for batch in batches] == [[1, 1, 2], [5], [9, 9]]


def test_replay_caps_batch_size_for_large_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.replay._MAX_ROWS_PER_CORE", 10)
    max_batch_size = 10 * spark.sparkContext.defaultParallelism
    batches = []
    stream_df = replay(spark.range(5 * max_batch_size), batches=2)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "id"))
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert max(map(len, batches)) <= max_batch_size
    assert sorted(row_id for batch in batches for row_id in batch) == list(
        range(5 * max_batch_size)
    )
