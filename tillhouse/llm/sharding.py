"""Assign documents to shards of roughly equal byte size using fixed virtual slots.

Each record is hashed permanently to one of thousands of slots, and a small map assigns slots to shards. Rebalancing
for new data or a different shard count changes that map as little as possible and saves it as a new version, so only
the records in reassigned slots have to move.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import cycle
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tillhouse.functions.arrays import constant_array
from tillhouse.llm.skew import hot_key_threshold, find_hot_keys
from tillhouse.sources.files import FileSystemPath
from tillhouse.sources.scratch import materialize

DEFAULT_SLOTS = 4096
# Rows are numbered within cells (subdivisions of a slot) so that no task has to sort a whole slot.
_CELLS_PER_PARTITION = 8
# Store the record hash temporarily in an output column, which is overwritten later, to avoid clobbering input columns.
_HASH_COLUMN = "virtual_slot"


@dataclass(frozen=True)
class SlotMap:
    version: int
    shards: int
    shard_of_slot: list[int]

    def slots_moved_since(self, previous: SlotMap) -> list[int]:
        return [
            slot
            for slot, shard in enumerate(self.shard_of_slot)
            if shard != previous.shard_of_slot[slot]
        ]


class SlotMapStore:
    """A directory with one JSON file per slot map version. Versions are immutable and never deleted."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._folder = FileSystemPath(spark, store_dir)

    def latest(self) -> SlotMap | None:
        file_name = self._folder.last_name("slots-*.json")
        return self._read(self._folder / file_name) if file_name else None

    def version(self, version: int) -> SlotMap:
        return self._read(self._file(version))

    def save(self, slot_map: SlotMap) -> None:
        self._file(slot_map.version).create_text(json.dumps(asdict(slot_map)))

    def _file(self, version: int) -> FileSystemPath:
        return self._folder / f"slots-{version:08d}.json"

    @staticmethod
    def _read(path: FileSystemPath) -> SlotMap:
        return SlotMap(**json.loads(path.read_text()))


def shard_documents(
    documents: DataFrame,
    store: SlotMapStore,
    shards: int,
    slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Rebalance the stored slot map for ``documents`` and use it to assign each row to a shard.

    Adds or replaces ``size`` (the text's UTF-8 byte length, 0 if null, plus one separator byte), ``virtual_slot``,
    ``shard`` and ``position`` (the zero-based row number within the shard). The slot is a hash of the id and text, so
    null or duplicate ids are spread out and only rows that match on both are co-located. Hot records, whose duplicates
    exceed 0.1% of all rows and number at least 32, are instead salted across all slots, with new salts on each run.

    ``slots`` applies only to a new store and should be much larger than the shard count. A new version is saved only
    if the map changes. Empty input produces a complete map and no rows.
    """
    current_map = store.latest()
    slots = len(current_map.shard_of_slot) if current_map else slots
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_cells = slots * ceil(_CELLS_PER_PARTITION * num_partitions / slots)
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    hashed_df = documents.withColumns(
        {"size": size, _HASH_COLUMN: xxhash64(col("doc_id").cast("long"), "text")}
    )

    cell_counts, slot_sizes = _collect_cell_and_slot_sizes(hashed_df, num_cells, slots)
    if max(cell_counts) >= hot_key_threshold(sum(cell_counts)):
        hashed_df = _salt_hot_records(hashed_df, sum(cell_counts))
        cell_counts, slot_sizes = _collect_cell_and_slot_sizes(
            hashed_df, num_cells, slots
        )
    slot_to_shard = rebalance(
        current_map.shard_of_slot if current_map else [None] * slots,
        slot_sizes,
        shards,
        tolerance,
    )
    if not current_map or (current_map.shards, current_map.shard_of_slot) != (
        shards,
        slot_to_shard,
    ):
        store.save(
            SlotMap(
                current_map.version + 1 if current_map else 1, shards, slot_to_shard
            )
        )
    return _assign_shard_positions(hashed_df, slot_to_shard, cell_counts)


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by shard, with each file sorted by ``position``, and read the result back."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def rebalance(
    slot_to_shard: Sequence[int | None],
    slot_sizes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Reassign slots until shard loads differ by at most ``tolerance`` times the mean, or no move improves balance.

    Slots that are unassigned or belong to a removed shard go to the least-loaded shard, largest first. The
    least-loaded shard then repeatedly takes a slot from the most-loaded shard that can spare one, choosing the slot
    that minimizes the gap between the two.
    """
    if not 0 < shards <= len(slot_sizes):
        raise ValueError(
            "There must be at least one shard, and at least one slot per shard"
        )
    shard_slots: list[set[int]] = [set() for _ in range(shards)]
    shard_loads = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_slots[shard].add(slot)
        shard_loads[shard] += slot_sizes[slot]

    unassigned_slots = []
    for slot, shard in enumerate(slot_to_shard):
        if shard is not None and shard < shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assign_slot(
            slot,
            shard_loads.index(min(shard_loads)) if slot_sizes[slot] else slot % shards,
        )

    while move := _find_best_move(
        shard_slots, shard_loads, slot_sizes, tolerance * sum(slot_sizes) / shards
    ):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_loads[source] -= slot_sizes[slot]
        assign_slot(slot, target)
    return [
        shard
        for _, shard in sorted(
            (slot, shard) for shard in range(shards) for slot in shard_slots[shard]
        )
    ]


def _find_best_move(
    shard_slots: list[set[int]],
    shard_loads: list[int],
    slot_sizes: Sequence[int],
    allowed_gap: float,
) -> tuple[int, int, int] | None:
    target = shard_loads.index(min(shard_loads))
    for source in sorted(
        range(len(shard_loads)), key=lambda shard: -shard_loads[shard]
    ):
        gap = shard_loads[source] - shard_loads[target]
        if gap <= allowed_gap:
            break
        if candidates := [
            (abs(gap - 2 * slot_sizes[slot]), slot)
            for slot in shard_slots[source]
            if 0 < slot_sizes[slot] < gap
        ]:
            return min(candidates)[1], source, target
    return None


def _cell_id(num_cells: int) -> Column:
    return pmod(_HASH_COLUMN, lit(num_cells)).cast("int")


def _collect_cell_and_slot_sizes(
    hashed_df: DataFrame, num_cells: int, slots: int
) -> tuple[list[int], list[int]]:
    """Return the row count of each cell and the byte size of each slot."""
    cell_counts = [0] * num_cells
    slot_sizes = [0] * slots
    for cell, row_count, size in (
        hashed_df.groupBy(_cell_id(num_cells)).agg(count("*"), F.sum("size")).collect()
    ):
        cell_counts[cell] = row_count
        slot_sizes[cell % slots] += size
    return cell_counts, slot_sizes


def _salt_hot_records(hashed_df: DataFrame, total_rows: int) -> DataFrame:
    """Give each duplicate of a hot record its own hash, materialized so that task retries see the same values."""
    is_hot = col(_HASH_COLUMN).isin(
        find_hot_keys(hashed_df, col(_HASH_COLUMN), total_rows)
    )
    salted_df = hashed_df.filter(is_hot).withColumn(
        _HASH_COLUMN, xxhash64(monotonically_increasing_id())
    )
    return hashed_df.filter(~is_hot).union(materialize(salted_df, "hot-records"))


def _assign_shard_positions(
    hashed_df: DataFrame, slot_to_shard: list[int], cell_counts: list[int]
) -> DataFrame:
    shard_counts = [0] * (max(slot_to_shard) + 1)
    cell_offsets = []
    for shard, row_count in zip(cycle(slot_to_shard), cell_counts):
        cell_offsets.append(shard_counts[shard])
        shard_counts[shard] += row_count
    cell = _cell_id(len(cell_counts))
    slot = cell % len(slot_to_shard)
    position_in_cell = (
        row_number().over(Window.partitionBy(cell).orderBy("doc_id", "text")) - 1
    )
    return hashed_df.withColumns(
        {
            "virtual_slot": slot,
            "shard": constant_array(slot_to_shard)[slot].cast("int"),
            "position": constant_array(cell_offsets)[cell] + position_in_cell,
        }
    )
