from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    make_documents_df,
    generate_text,
)
from tillhouse.llm import incidence, jaccard_join
from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def reference_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows: list[Document]) -> list[tuple]:
    shingle_sets = [reference_shingles(text) for _, text in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        return (
            100 * len(left & right)
            >= 80 * (len(left) + len(right) - len(left & right))
            > 0
        )

    neighbors = [
        [
            index
            for index, right in enumerate(shingle_sets)
            if is_near_duplicate(left, right)
        ]
        for left in shingle_sets
    ]
    result = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        member_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[index]),
                min(member_ids, default=None),
                max(len(neighbors[index]) - 1, 0),
            )
        )
    return result


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[Document]:
    """Edge cases, a large cluster with outliers, a long transitive chain, a pair at the threshold and shared boilerplate."""
    rng = Random(7)
    texts = [
        apply_random_edits(generate_text(10, 150), rng.randrange(5), rng)
        for _ in range(90)
    ]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 100, 5)]
    texts += [
        make_numbered_words(1000, 1044),
        make_numbered_words(1000, 1054),
        make_numbered_words(2000, 2043),
    ]
    texts += [
        make_numbered_words(2000, 2054),
        "One TWO",
        "one\ttwo",
        "one two three",
        "ÉTÉ",
        "été",
        "",
        generate_text(3, 40),
    ]
    texts += [
        generate_text(11, 60) + " " + generate_text(100 + i, i) for i in range(25)
    ]
    rng.shuffle(texts)
    return EDGE_CASE_DOCUMENTS + list(enumerate(texts, start=100))


def test_groups_and_link_counts_match_brute_force(spark, rows):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), JoinSettings(block_rows=7), count_links=True
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(brute_force_groups(rows))


def test_pruning_tiles_within_large_groups_does_not_change_groups(scattered, rows):
    groups_df = find_near_duplicate_groups(
        make_documents_df(scattered, rows), JoinSettings(block_rows=7)
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        row[:3] for row in brute_force_groups(rows)
    )


def test_tile_row_count_is_linear_in_size_of_large_near_duplicate_group(
    spark, monkeypatch
):
    original_tile_rows = jaccard_join._tile_rows
    row_counts = []

    def spy_tile_rows(*args):
        row_counts.append(original_tile_rows(*args).count())
        return original_tile_rows(*args)

    monkeypatch.setattr(jaccard_join, "_tile_rows", spy_tile_rows)
    duplicates_df = make_documents_df(
        spark, [(i, f"{generate_text(1, 80)} page{i}") for i in range(2000)]
    )
    assert {
        row.component_id
        for row in find_near_duplicate_groups(
            duplicates_df, JoinSettings(block_rows=20)
        ).collect()
    } == {0}
    assert sum(row_counts) < 3 * 2000


def test_keeps_exactly_one_row_per_group(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (20, generate_text(1, 60) + " more"),
        (21, generate_text(3, 40)),
        (22, "X"),
        (22, "x "),
        (3, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [9, 9, -4, 3, 3, 4, None, 5, 6, 7, 21, 22]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_documents_without_words_are_not_linked(spark, rows):
    assert sorted(
        find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    ) == [(doc_id, 0, doc_id) for doc_id, _ in rows]


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    left, right = (
        rng.random((num_rows, 400)) < np.geomspace(0.002, 0.9, 400)
        for num_rows in (70, 90)
    )
    blocks = (
        RaggedArray.of_lengths(np.nonzero(matrix)[1], matrix.sum(axis=1))
        for matrix in (left, right)
    )
    assert (incidence.overlap_counts(*blocks) == left.astype(int) @ right.T).all()


def test_exact_duplicates_share_no_columns_when_block_is_compacted_incrementally(
    monkeypatch,
):
    monkeypatch.setattr(incidence, "COLUMN_BLOCK_ENTRIES", 3)
    texts = {11: "a b c", 13: "c d e f", 15: "f g", 17: "x y"}
    batches = []
    for owners in ([11, 13], [17], [15, 17]):
        shingle_hashes = incidence.hash_shingles(pa.array(map(texts.get, owners)), 1)
        batches += incidence.partition_columns(shingle_hashes, np.array(owners), 1)
    partial_counts = pa.Table.from_batches(incidence.count_shared_columns(batches, 1))
    assert incidence.total_credits(partial_counts).to_pydict() == {
        "owner": [11, 13, 15],
        "shared": [1, 2, 1],
    }
