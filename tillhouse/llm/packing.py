"""Pack documents into training sequences using best-fit decreasing bin packing on a length histogram.

Pieces of equal length are interchangeable, so planning needs only the count per length. The plan size depends on the
sequence length rather than the corpus size. Pieces are then assigned to slots by their rank within each length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.arrays import constant_array
from tillhouse.llm.batches import RaggedArray, iter_document_chunks, concat_ranges
from tillhouse.llm.expressions import integer_divide
from tillhouse.llm.skew import find_hot_keys
from tillhouse.llm.tokenizing import (
    TOKENIZER_CHUNK_BYTES,
    broadcast_tokenizer,
    text_encoder,
)
from tillhouse.sources.scratch import materialize

_PIECES_PER_BUCKET = 256


class SlotRange(NamedTuple):
    """Slots reserved for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences starting at ``first_sequence`` each hold ``per_sequence`` of these pieces, beginning at
    token offset ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    number: int


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Returns one row per
    piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``, ``token_ids`` (little-endian
    uint32), ``sequence_id`` and ``offset`` within that sequence.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Empty input gives empty output. The result is independent of row order unless an id (or null) is a hot key. Those
    rows are salted by storage position, which can change their placement but not how full the sequences are.
    """
    pieces = _pieces(documents, tokenizer_path, end_id, capacity).withColumn(
        "number", monotonically_increasing_id()
    )
    return place_pieces(materialize(pieces, "pieces", "zstd"), capacity).drop("number")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized pieces.

    The input must have ``doc_id``, ``piece``, ``length`` and a unique ``number`` to distinguish duplicate rows.
    """
    # Safe to collect: there is at most one row per possible length.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, slots.T)))
    )
    plan = plan.withColumnRenamed("length", "slot_length")

    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_index >= 0)
        & (col("rank") < col("end_rank"))
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(plan), join_condition)
        .select(
            "row.*",
            (
                col("first_sequence") + integer_divide(slot_index, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + slot_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assign_rank_buckets(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each materialized piece as a ``row`` struct with its ``length`` and ranking ``bucket``.

    Each bucket is ranked by one task. Frequent lengths get more buckets, and hot keys are salted across all of them.
    """
    length = col("length")
    key = xxhash64("doc_id", "piece")
    is_hot = key.isin(find_hot_keys(pieces, key, sum(histogram.values())))
    salted_key = when(is_hot, xxhash64("number")).otherwise(key)
    num_buckets = constant_array(_buckets_per_length(histogram))[length.cast("int")]
    return pieces.select(
        struct("*").alias("row"), length, pmod(salted_key, num_buckets).alias("bucket")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, assigning each piece to the fullest sequence it fits in.

    Each length splits at most one run of sequences, into at most three runs, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. The plan size is therefore bounded regardless of the counts.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    plan: list[SlotRange] = []
    sorted_runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_tokens, first_sequence, num_sequences = sorted_runs.pop(
                bisect_left(sorted_runs, (length,))
            )
            per_sequence = min(free_tokens // length, count - num_placed)
            num_used = min(num_sequences, (count - num_placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    num_placed,
                    num_placed + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            num_placed += num_used * per_sequence
            insort(
                sorted_runs,
                _SequenceRun(
                    free_tokens - per_sequence * length, first_sequence, num_used
                ),
            )
            if num_used < num_sequences:
                insort(
                    sorted_runs,
                    _SequenceRun(
                        free_tokens, first_sequence + num_used, num_sequences - num_used
                    ),
                )
    return plan


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    tokenizer_definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_document_chunks(batches, TOKENIZER_CHUNK_BYTES):
            token_ids = text_encoder(tokenizer_definition.value).encode(texts, end_id)
            piece_counts = -(-token_ids.lengths // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                token_ids.lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "token_ids": RaggedArray.of_lengths(
                        token_ids.values, piece_lengths
                    ).to_binary(),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return ``row``, ``length`` and a consecutive, zero-based ``rank`` within each length."""
    bucketed = assign_rank_buckets(pieces, histogram)
    cumulative_window = Window.partitionBy("length").orderBy("bucket")
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = bucket_sizes.select(
        "length",
        "bucket",
        (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy("row")
    return (
        bucketed.withColumn("place", row_number().over(bucket_window))
        .join(bucket_offsets, ["length", "bucket"])
        .select("row", "length", (col("before") + col("place") - 1).alias("rank"))
    )


def _buckets_per_length(histogram: Mapping[int, int]) -> list[int]:
    """Return the number of buckets per length. Bucket size and bucket count are both O(sqrt(n)) for n pieces."""
    counts = (
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    return [
        1 + min(count // _PIECES_PER_BUCKET, int(4 * count**0.5)) for count in counts
    ]
