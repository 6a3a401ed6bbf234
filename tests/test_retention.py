"""Test which folders release expiry deletes and that retained releases remain fully readable."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import line, make_star, table, values
from tests.comparison import connect_duckdb
from tillhouse.plans.load import import_star
from tillhouse.queries.retention import expire_releases
from tillhouse.queries.sql_parts import MERGED_STAR_CTES
from tillhouse.schemas import DELIVERED_LINES_SCHEMA
from tillhouse.sources.files import ManagedPath
from tillhouse.sources.warehouse import PartitionSpec, Warehouse
from tillhouse.star import DIMENSIONS
from tillhouse.streaming.arrivals import StreamOptions, read_parquet_stream
from tillhouse.streaming.deliveries import merge_arriving_deliveries

TENS_LAYOUT = PartitionSpec("tens", "id DIV 10")


def test_expiry_deletes_unused_folders_but_keeps_shared_partitions_and_open_drafts(
    spark, warehouse
):
    for df, partitions in (
        (spark.range(0, 20, 10), ()),
        (spark.range(11, 12), {1}),
        (spark.range(12, 13), {1}),
    ):
        draft = warehouse.draft()
        draft.replace_parts("a", df, TENS_LAYOUT, partitions)
        draft.publish()
    first_release = warehouse.release(1)
    open_draft = warehouse.draft()
    open_draft.replace("a", spark.range(3))

    unused_folders = warehouse.current().unused_folders(retain=2)
    assert warehouse.expire(retain=2) == unused_folders and [
        first_release.uses(folder) for folder in unused_folders
    ] == [True]
    assert not Path(unused_folders[0]).exists() and not warehouse.release(2).uses(
        unused_folders[0]
    )
    assert [values(warehouse.release(number).read("a"), "id") for number in (2, 3)] == [
        [0, 11],
        [0, 12],
    ]
    assert warehouse.expire(retain=2) == warehouse.expire(retain=9) == []
    with pytest.raises(LookupError, match="expired"):
        warehouse.release(1)
    with pytest.raises(ValueError, match="At least one"):
        warehouse.expire(retain=0)
    assert open_draft.publish().read("a").count() == 3


def test_folders_from_another_run_are_listed_but_not_deleted(spark, warehouse):
    for row_count in (1, 2):
        warehouse.store("a", spark.range(row_count))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert reopened_warehouse.expire(retain=1) == []
    assert (
        spark.read.parquet(*reopened_warehouse.current().unused_folders()).count() == 1
    )


def test_interrupted_expiry_marks_releases_expired_and_completes_on_retry(
    spark, warehouse
):
    def fail_remove(folder):
        raise OSError("stopped by the test")

    for row_count in (1, 2, 3):
        warehouse.store("a", spark.range(row_count))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(ManagedPath, "remove", fail_remove)
        warehouse.expire(retain=1)
    assert warehouse.oldest_number() == 3
    assert (
        len(warehouse.expire(retain=1)) == 2
        and warehouse.current().unused_folders() == []
    )


def test_streaming_merge_expires_old_releases(spark, warehouse, tmp_path):
    import_star(make_star(spark, []), warehouse)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        table([line(delivered_at=datetime(2024, 4, 1))], DELIVERED_LINES_SCHEMA),
        tmp_path / "inbox/a.parquet",
    )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), DELIVERED_LINES_SCHEMA
    )
    merge_arriving_deliveries(
        stream_df, warehouse, StreamOptions(retain=1)
    ).awaitTermination()
    assert warehouse.oldest_number() == warehouse.current().number > 1
    assert warehouse.current().star().facts.count() == 1


@pytest.fixture
def four_deliveries(data_root, tmp_path) -> str:
    """Return a directory containing the sample data as of the fourth delivery."""
    for source in Path(data_root, "sf0.001").glob("*.parquet"):
        if source.stem == "delta_lines":
            cutoff = sorted(pq.read_table(source)["delivered_at"].unique().to_pylist())[
                3
            ]
            pq.write_table(
                pq.read_table(source, filters=[("delivered_at", "<=", cutoff)]),
                tmp_path / source.name,
            )
        else:
            (tmp_path / source.name).symlink_to(source.resolve())
    return str(tmp_path)


def test_retained_releases_match_point_in_time_totals(spark, four_deliveries):
    rows = sorted(expire_releases(spark, four_deliveries).collect())
    dimension_joins = " ".join(
        f"SEMI JOIN merged_{dimension.name} USING ({dimension.key})"
        for dimension in DIMENSIONS
    )
    totals_sql = f"SELECT count(*), sum(total_amount), count(*) - (SELECT count(*) FROM merged_sales {dimension_joins})"
    with connect_duckdb(four_deliveries) as connection:
        delivery_times = [
            time
            for (time,) in connection.sql(
                "SELECT DISTINCT delivered_at FROM delta_lines"
            ).fetchall()
        ]
        assert [row[:2] for row in rows] == list(
            enumerate([None, *sorted(delivery_times)])
        )
        assert {row[2:6] for row in rows[:-3]} == {(False, None, None, None)}
        for row in rows[-3:]:
            connection.sql(
                f"CREATE OR REPLACE VIEW so_far AS FROM delta_lines WHERE delivered_at <= '{row[1]}'"
            )
            expected = connection.sql(
                f"{MERGED_STAR_CTES.replace('delta_lines', 'so_far')} {totals_sql} FROM merged_sales"
            )
            assert row[2:] == (True, *expected.fetchall()[0], 0)
