"""Task-local operations on the sparse document-shingle incidence matrix: hashing, partitioning and multiplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    RaggedArray,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)

CREDITS_SCHEMA = "block long, owners binary, counts binary"
COLUMN_BLOCK_SCHEMA = f"{CREDITS_SCHEMA}, columns binary"
COLUMN_BLOCK_ENTRIES = 2_000_000
# Sentinel owner for a column that occurs in multiple rows. Real owner ids are always odd.
_SEVERAL = 0
_PRODUCT_CELLS = 1 << 21
# Dense multiplication is faster for columns that contribute to more than this fraction of a tile's cells.
_DENSE_SHARE = 1 / 256


def hash_shingles(texts: pa.StringArray, width: int) -> RaggedArray:
    """Return the distinct shingles of each text as 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    vocabulary, word_ids = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64
    )
    padded = np.insert(
        word_hashes[word_ids.values], np.repeat(word_ids.offsets[1:], width), 0
    )
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)

    counts = np.where(
        word_ids.lengths > 0, np.maximum(word_ids.lengths - width + 1, 1), 0
    )
    shingles = RaggedArray.of_lengths(
        hashes[
            concat_ranges(word_ids.offsets[:-1] + width * np.arange(len(texts)), counts)
        ],
        counts,
    )
    for row in np.split(shingles.values, shingles.offsets[1:-1]):
        row.sort()
    is_first = run_start_mask(shingles.values, shingles.row_numbers)
    return RaggedArray(
        shingles.values[is_first].view(np.int64),
        lengths_to_offsets(is_first)[shingles.offsets],
    )


def partition_columns(
    rows: RaggedArray, owners: np.ndarray, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the distinct columns of ``rows`` into blocks, tagging those unique to one row with its owner.

    The remaining columns are already known to be shared. An extra record with null ``columns`` carries their
    per-owner counts. Within a block, column hashes are truncated to 32 bits. A collision only makes a column look
    shared, so it cannot cause a false negative.
    """
    order = np.argsort(rows.values)
    columns = rows.values[order]
    row_indices = rows.row_numbers[order]
    is_first = run_start_mask(columns)
    is_unique = is_first & np.roll(is_first, -1)
    local_shared_counts = np.bincount(row_indices[~is_unique], minlength=len(owners))
    count_batch, _ = _group_by_block(
        np.full(len(owners), (owners[0] >> 1) % num_blocks), owners, local_shared_counts
    )
    yield count_batch.append_column("columns", pa.nulls(1, pa.binary()))

    columns = columns[is_first]
    row_indices = np.where(is_unique, row_indices, len(owners))[is_first]
    sort_keys = (columns >> 32) % num_blocks * (len(owners) + 1) + row_indices
    order = np.argsort(sort_keys)
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(sort_keys[order])), len(sort_keys)
    )
    block, row_indices = np.divmod(sort_keys[order[run_offsets[:-1]]], len(owners) + 1)
    column_batch, offsets = _group_by_block(
        block, np.append(owners, _SEVERAL)[row_indices], np.diff(run_offsets)
    )
    yield column_batch.append_column(
        "columns",
        RaggedArray(columns[order].astype(np.uint32), run_offsets[offsets]).to_binary(),
    )


def count_shared_columns(
    block: Iterable[pa.RecordBatch], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Count each owner's columns in one block that also occur in another row, and partition the counts by owner.

    Columns are deduplicated incrementally. A duplicate row that arrives after a deduplication pass may be counted
    again, but overcounting cannot cause a false negative.
    """
    columns = [np.empty(0, np.uint32)]
    owners = [np.empty(0, np.int64)]
    num_buffered = 0
    for batch in chain(block, [None]):
        if batch is not None:
            yield _build_count_batch(
                *_decode_owner_counts(batch.filter(batch["columns"].is_null())),
                num_blocks,
            )
            columns.append(
                RaggedArray.of_binary(batch["columns"].drop_null(), np.uint32).values
            )
            owners.append(np.repeat(*_decode_owner_counts(batch.drop_null())))
            num_buffered += len(columns[-1])
        if batch is None or num_buffered > COLUMN_BLOCK_ENTRIES:
            distinct_columns, sole_owners, shared_owners = _deduplicate_columns(
                np.concatenate(columns), np.concatenate(owners)
            )
            columns = [distinct_columns]
            owners = [sole_owners]
            num_buffered = 0
            yield _build_count_batch(
                shared_owners, np.ones(len(shared_owners)), num_blocks
            )


def total_credits(partial_counts: pa.Table) -> pa.Table:
    """Sum the partial counts per ``owner`` into ``shared``, an upper bound on its number of shared columns."""
    return pa.table(
        list(
            _sum_by_owner(
                *_decode_owner_counts(pa.concat_batches(partial_counts.to_batches()))
            )
        ),
        ["owner", "shared"],
    )


def overlap_counts(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows."""
    shape = len(left.lengths), len(right.lengths)
    columns, column_indices = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_rows = _transpose(left, column_indices[: len(left.values)], len(columns))
    right_rows = _transpose(right, column_indices[len(left.values) :], len(columns))
    cell_counts = left_rows.lengths * right_rows.lengths
    is_dense = cell_counts > _DENSE_SHARE * shape[0] * shape[1]
    overlap = np.zeros(shape, np.int64)

    sparse_columns = np.flatnonzero((cell_counts > 0) & ~is_dense)
    for chunk in chunks(cell_counts[sparse_columns], _PRODUCT_CELLS):
        left_chunk = left_rows.take(sparse_columns[chunk])
        right_chunk = right_rows.take(sparse_columns[chunk][left_chunk.row_numbers])
        np.add.at(
            overlap.ravel(),
            np.repeat(left_chunk.values * shape[1], right_chunk.lengths)
            + right_chunk.values,
            1,
        )

    dense_columns = np.flatnonzero(is_dense)
    for chunk in chunks(np.full(len(dense_columns), max(shape)), _PRODUCT_CELLS):
        panels = _to_dense_panel(
            left_rows.take(dense_columns[chunk]), shape[0]
        ), _to_dense_panel(right_rows.take(dense_columns[chunk]), shape[1])
        overlap += (panels[0].T @ panels[1]).astype(np.int64)
    return overlap


def lowest_reachable(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node id in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _deduplicate_columns(
    columns: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct columns, their sole owners (or ``_SEVERAL``), and the owner of each shared-column entry."""
    order = np.argsort(columns)
    columns, owners = columns[order], owners[order]
    is_first = run_start_mask(columns)
    column_indices = np.cumsum(is_first, dtype=np.int32) - 1
    sole_owners = owners[is_first]
    sole_owners[column_indices[run_start_mask(owners) & ~is_first]] = _SEVERAL
    return (
        columns[is_first],
        sole_owners,
        owners[(sole_owners == _SEVERAL)[column_indices] & (owners != _SEVERAL)],
    )


def _build_count_batch(
    owners: np.ndarray, counts: np.ndarray, num_blocks: int
) -> pa.RecordBatch:
    owners, counts = _sum_by_owner(owners[counts > 0], counts[counts > 0])
    block = (owners >> 1) % num_blocks
    order = np.argsort(block)
    return _group_by_block(block[order], owners[order], counts[order])[0]


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_owners, owner_indices = np.unique(owners, return_inverse=True)
    return distinct_owners, np.bincount(owner_indices, counts).astype(np.int64)


def _group_by_block(
    block: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a batch with one record per run of equal block ids, along with the run offsets."""
    offsets = np.append(np.flatnonzero(run_start_mask(block)), len(block))
    packed = {
        "owners": RaggedArray(owners, offsets),
        "counts": RaggedArray(counts.clip(0, 2**31).astype(np.uint32), offsets),
    }
    fields = {"block": block[offsets[:-1]]} | {
        name: rows.to_binary() for name, rows in packed.items()
    }
    return pa.record_batch(fields), offsets


def _decode_owner_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        RaggedArray.of_binary(batch["owners"], np.int64).values,
        RaggedArray.of_binary(batch["counts"], np.uint32).values,
    )


def _transpose(
    rows: RaggedArray, column_indices: np.ndarray, num_columns: int
) -> RaggedArray:
    return RaggedArray.of_lengths(
        rows.row_numbers[np.argsort(column_indices)],
        np.bincount(column_indices, minlength=num_columns),
    )


def _to_dense_panel(columns: RaggedArray, rows: int) -> np.ndarray:
    panel = np.zeros((len(columns.lengths), rows), np.float32)
    panel[columns.row_numbers, columns.values] = 1
    return panel
