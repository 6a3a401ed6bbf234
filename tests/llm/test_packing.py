from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_best_fit,
    assign_rank_buckets,
)
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tokenizing import get_tokenizer_path


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_reference_best_fit_decreasing(histogram):
    sequence_lengths: dict[int, int] = defaultdict(int)
    for slots in plan_best_fit(histogram, 24):
        for rank_offset in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(rank_offset, slots.per_sequence)
            assert (
                sequence_lengths[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            sequence_lengths[slots.first_sequence + sequence_index] += slots.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        list(Counter(histogram).elements()), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 20_000
    )


def test_packs_edge_case_documents_and_skewed_lengths_without_loss_or_gaps(scattered):
    rows = [(doc_id, text and text[:3000]) for doc_id, text in EDGE_CASE_DOCUMENTS]
    rows += [(100 + i, generate_text(i, i)) for i in range(40)]
    rows += [(1000 + i, "the same length") for i in range(900)] + [
        (1, "a " * 63),
        (2, "a " * 64),
    ]
    rows += [(None, "the same length")] * 400 + [
        (8, f"one id, {i}") for i in range(300)
    ]
    packed_df = pack_documents(
        make_documents_df(scattered, rows),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=0,
        capacity=64,
    )
    pieces = packed_df.collect()

    assert Counter(
        (*row[:4], *unpack_token_ids(row.token_ids)) for row in pieces
    ) == Counter(
        (doc_id, piece_index, 64 * piece_index, len(token_ids), *token_ids)
        for doc_id, text in rows
        for piece_index, token_ids in enumerate(
            batched(reference_token_ids(WORD_TOKENIZER, text) + [0], 64)
        )
    )
    sequences = assemble_sequences(packed_df).collect()
    sequence_lengths = sorted(len(sequence.token_ids) // 4 for sequence in sequences)
    assert sequence_lengths == reference_best_fit([row.length for row in pieces], 64)
    for sequence in sequences:
        sequence_pieces = sorted(
            (row for row in pieces if row.sequence_id == sequence.sequence_id),
            key=lambda row: row.offset,
        )
        assert sequence.offsets == list(
            accumulate((row.length for row in sequence_pieces[:-1]), initial=0)
        )
        assert sequence.token_ids == b"".join(row.token_ids for row in sequence_pieces)


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_doc_id_does_not_skew_buckets(spark, hot_id):
    columns = [
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "0 AS piece",
        "5 AS length",
        "id AS number",
    ]
    bucketed_df = assign_rank_buckets(
        spark.range(30_000).selectExpr(*columns), {5: 30_000}
    )
    assert (
        max(count for _, count in bucketed_df.groupBy("bucket").count().collect()) < 400
    )


def test_packs_very_long_text_without_truncation(spark):
    text = generate_text(1, 60_000)
    pieces = pack_documents(
        make_documents_df(spark, [(1, text)]),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=0,
    ).collect()
    assert unpack_token_ids(
        b"".join(row.token_ids for row in sorted(pieces))
    ) == reference_token_ids(WORD_TOKENIZER, text) + [0]


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER), end_id=0
        ).collect()
        == []
    )
