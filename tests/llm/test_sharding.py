from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tillhouse.llm.sharding import (
    SlotMapStore,
    rebalance,
    shard_documents,
    write_shards,
)


@pytest.fixture
def store(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(spark, str(tmp_path / "map"))


def compute_shard_loads(shards: list[int], sizes: list[int]) -> list[int]:
    return [
        sum(size for shard, size in zip(shards, sizes) if shard == shard_id)
        for shard_id in sorted(set(shards))
    ]


def test_edge_case_documents_are_written_once_at_contiguous_positions(
    scattered, store, tmp_path
):
    sharded_df = shard_documents(
        make_documents_df(scattered, EDGE_CASE_DOCUMENTS), store, shards=3, slots=5
    )
    rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.text, row.size) for row in rows) == expected
    assert all(
        row.shard == store.latest().shard_of_slot[row.virtual_slot]
        and row.score == "extra"
        for row in rows
    )
    for shard in range(3):
        positions = sorted(row.position for row in rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_shards_are_balanced_despite_duplicates_and_adding_a_shard_updates_slot_map(
    spark, store
):
    rows = [(i, "copy " * 100 if i % 3 else "x" * (i % 900)) for i in range(6000)]
    documents_df = make_documents_df(spark, rows)
    sharded_rows = shard_documents(documents_df, store, 8).collect()
    shard_sizes = compute_shard_loads(
        [row.shard for row in sharded_rows], [row.size for row in sharded_rows]
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.01 * min(shard_sizes)

    shard_documents(documents_df, store, 8)
    assert store.latest().version == 1
    shard_documents(documents_df, store, 9)
    updated_map = store.latest()
    moved_slots = updated_map.slots_moved_since(store.version(1))
    assert (
        updated_map.version == 2
        and {updated_map.shard_of_slot[slot] for slot in moved_slots} == {8}
        and len(moved_slots) < 4096 / 9
    )


def test_hot_key_is_spread_across_slots_without_reassigning_other_documents(
    scattered, store
):
    unique_rows = [(i, "x" * (i % 900)) for i in range(4000)]
    rows = unique_rows + [(-1, "again " * 100)] * 2000
    sharded_rows = shard_documents(
        make_documents_df(scattered, rows), store, 8
    ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    shard_sizes = compute_shard_loads(
        [row.shard for row in sharded_rows], [row.size for row in sharded_rows]
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.01 * min(shard_sizes)
    assert max(Counter(row.virtual_slot for row in sharded_rows).values()) < 20
    for shard, count in Counter(row.shard for row in sharded_rows).items():
        assert sorted(
            row.position for row in sharded_rows if row.shard == shard
        ) == list(range(count))

    baseline_slots = (
        shard_documents(make_documents_df(scattered, unique_rows), store, 8)
        .select("doc_id", "virtual_slot")
        .collect()
    )
    assert dict(baseline_slots) == {
        row.doc_id: row.virtual_slot for row in sharded_rows if row.doc_id >= 0
    }


def test_removing_a_shard_moves_only_its_own_slots():
    slot_sizes = Random(1).choices(range(1000), k=2048)
    before = rebalance([None] * 2048, slot_sizes, 8, 0.01)
    after = rebalance(before, slot_sizes, 7, 0.01)
    assert all(old in (new, 7) for old, new in zip(before, after))
    assert max(compute_shard_loads(after, slot_sizes)) < 1.02 * min(
        compute_shard_loads(after, slot_sizes)
    )


def test_oversized_slot_does_not_prevent_balancing_other_shards():
    slot_sizes = [1000] + [1] * 90
    assert sorted(
        compute_shard_loads(rebalance([0] * 91, slot_sizes, 4, 0), slot_sizes)
    ) == [30, 30, 30, 1000]


def test_empty_input_yields_empty_shards_and_complete_slot_map(spark, store, tmp_path):
    assert (
        write_shards(
            shard_documents(make_documents_df(spark, []), store, 8),
            str(tmp_path / "shards"),
        ).collect()
        == []
    )
    assert Counter(store.latest().shard_of_slot) == dict.fromkeys(range(8), 512)
