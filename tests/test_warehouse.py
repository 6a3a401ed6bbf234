"""Tests for publishing warehouse releases and for job scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import values
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import (
    job_scratch,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from tillhouse.sources.warehouse import PartitionSpec

TENS_LAYOUT = PartitionSpec("tens", "id DIV 10")


def test_writes_become_visible_atomically_on_publish(spark, warehouse):
    warehouse.store("a", spark.range(1))
    previous_release = warehouse.current()
    txn = warehouse.draft()
    txn.replace("a", spark.range(2))
    txn.replace("b", spark.range(3))
    assert (txn.read("a").count(), warehouse.current().read("a").count()) == (2, 1)
    with pytest.raises(LookupError):
        warehouse.current().read("b")

    txn.publish()
    assert [warehouse.current().read(name).count() for name in "ab"] == [2, 3]
    assert previous_release.read("a").count() == 1


def test_publish_fails_after_concurrent_commit(spark, warehouse):
    stale_txn = warehouse.draft()
    stale_txn.replace("a", spark.range(1))
    warehouse.store("a", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_txn.publish()
    assert warehouse.current().read("a").count() == 2


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    txn = warehouse.draft()
    txn.replace("a", spark.range(5))
    txn.replace("a", spark.range(-10, 30, 10), TENS_LAYOUT)
    txn.replace_parts("a", spark.range(11, 22, 10), TENS_LAYOUT, parts={0, 1})
    release = txn.publish()
    assert values(release.read("a"), "id") == [-10, 11, 20, 21]
    assert values(release.read("a", parts={2}), "id") == [20, 21]

    unused_dirs = release.unused_folders()
    assert values(
        spark.read.option("recursiveFileLookup", True).parquet(*unused_dirs), "id"
    ) == [0, 0, 1, 2, 3, 4, 10]


def test_replaced_rows_stay_deleted_after_appends_are_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse._MAX_ADDITIONS", 2)
    partition_spec = PartitionSpec("tens", "id DIV 10", sorted_by=("id",))
    txn = warehouse.draft()
    txn.replace("a", spark.range(3), partition_spec)
    for deleted_id, inserted_id in ((0, 4), (4, 5), (1, 0), (9, 6)):
        txn.replace_values(
            "a", spark.range(inserted_id, inserted_id + 1), partition_spec, [deleted_id]
        )
    result_df = txn.publish().read("a")
    assert (values(result_df, "id"), len(result_df.inputFiles())) == ([0, 2, 5, 6], 3)


def test_unused_folders_exclude_retained_releases_and_open_transactions(
    spark, warehouse
):
    for row_id in (1, 2, 3):
        warehouse.store("a", spark.range(row_id, row_id + 1))
    warehouse.draft().replace("a", spark.range(9))
    assert values(
        spark.read.parquet(*warehouse.current().unused_folders(retain=2)), "id"
    ) == [1]


def test_reading_partitions_of_unpartitioned_table_raises(spark, warehouse):
    warehouse.store("a", spark.range(5))
    with pytest.raises(ValueError, match="not stored in parts"):
        warehouse.current().read("a", parts={0})


def test_compaction_preserves_rows_and_partitions(spark, warehouse):
    txn = warehouse.draft()
    for start in (0, 1):
        txn.append("plain", spark.range(start, 20, 10))
        txn.replace_parts("parted", spark.range(start, 20, 10), TENS_LAYOUT, parts=())
    txn.publish()

    for name, expected_file_count in (("plain", 1), ("parted", 2)):
        warehouse.compact(name)
        compacted_df = warehouse.current().read(name)
        assert (values(compacted_df, "id"), len(compacted_df.inputFiles())) == (
            [0, 1, 10, 11],
            expected_file_count,
        )
    assert values(warehouse.current().read("parted", parts={1}), "id") == [10, 11]


def test_job_cleans_up_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with job_scratch(spark):
        (path,) = run_concurrently(spark, lambda: new_scratch_path(spark, "freed"))
        spark.range(3).write.parquet(path)
        assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(path).exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
