from __future__ import annotations

from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tillhouse.llm.vector_search import (
    QuantizationGrid,
    build_approximation_file,
    quantize_embeddings,
    refine_top_k,
    compute_score_bounds,
    search,
)


def make_vectors_df(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    return quantize_embeddings(
        embeddings_df.withColumns(
            {"vector": lit("extra"), "cells": lit(1), "score": lit(2)}
        )
    )


def test_multi_block_search_with_ties_and_edge_cases_matches_brute_force(scattered):
    rng = np.random.default_rng(3)
    valid_rows = [(i, rng.normal(0, 0.2, 6).tolist()) for i in range(120)]
    valid_rows += [(i, [0.3] * 6) for i in range(120, 180)]
    valid_rows += [
        (200, [0.0] * 6),
        (210, []),
        (220, [-0.5, 0.01]),
        (230, [1e6] * 6),
        valid_rows[10],
        valid_rows[11],
    ]
    invalid_rows = [
        (300, None),
        (310, [0.1, None]),
        (320, [nan] * 6),
        (330, [-inf] * 6),
        (340, [1e30]),
        (None, [9.0] * 6),
    ]
    vectors_df = make_vectors_df(scattered, valid_rows + invalid_rows)
    result_df = search(
        build_approximation_file(vectors_df, bits=3),
        vectors_df.filter("vec_id % 10 = 0"),
        k=7,
        block_values=300,
    )

    quantized_rows = [
        (vec_id, [floor(64 * component) for component in vector])
        for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in quantized_rows if vec_id % 10 == 0
    }.items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:7], start=1)
        ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [-0.01])])
    result_df = search(build_approximation_file(vectors_df), vectors_df, k=20)
    assert sorted(result_df.collect()) == [(1, 1, 2, -64), (2, 1, 1, -64)]


@pytest.mark.parametrize(
    ("highest", "stored_as"), [(127, "tinyint"), (128, "smallint")]
)
def test_narrow_integer_storage_does_not_overflow_scores(spark, highest, stored_as):
    index = build_approximation_file(
        make_vectors_df(spark, [(1, [-2.0] * 4), (2, [highest / 64] * 4)])
    )
    assert dict(index.rows.dtypes)["vector"] == f"array<{stored_as}>"
    for component in (-128, -64_000):
        result_df = search(
            index, make_vectors_df(spark, [(3, [component / 64] * 4)]), k=2
        )
        assert sorted(result_df.collect()) == [
            (3, 1, 1, -512 * component),
            (3, 2, 2, 4 * highest * component),
        ]


def test_empty_input_returns_no_results(spark):
    vectors_df = make_vectors_df(spark, [])
    assert (
        search(build_approximation_file(vectors_df), vectors_df, k=20).collect() == []
    )


def test_score_bounds_hold_and_prune_most_exact_vector_reads():
    vectors = np.random.default_rng(5).integers(-64, 64, (5000, 16))
    grid = QuantizationGrid(np.tile(np.arange(-64, 65, 4), (16, 1)), bits=5)
    lower_bounds, upper_bounds = compute_score_bounds(
        vectors[:1], *grid.corners(grid.approximate(vectors))
    )
    scores = vectors @ vectors[0]
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()

    accessed_indices = []

    class VectorAccessSpy:
        def __getitem__(self, indices):
            accessed_indices.extend(indices)
            return vectors[indices]

    top_indices, _ = refine_top_k(
        vectors[0], lower_bounds[0], upper_bounds[0], VectorAccessSpy(), k=10
    )
    assert top_indices.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
    assert len(accessed_indices) < 100
