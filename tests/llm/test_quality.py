from __future__ import annotations

from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tillhouse.llm import quality
from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tillhouse.llm.queries import (
    read_corpus_table,
    train_model_with_holdout,
    quality_scores,
)

# Synthetic spam text.
SPAM_TEXT = "BUY!! NOW!! CHEAP!! " * 12


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_model_with_holdout(
        read_corpus_table(spark, f"{data_root}/sf0.01", "documents"),
        f"{data_root}/sf0.01",
    )


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(2)
    sequences = RaggedArray(rng.normal(size=(8, 3)), np.array([0, 0, 1, 5, 5, 8]))
    parameters = rng.normal(size=4)
    labels = rng.integers(0, 2, 8)
    labellings = np.array(list(product([0, 1], repeat=8)))

    def sufficient_statistics(labelling):
        agreements = (
            (labelling[..., 1:] == labelling[..., :-1])
            & (np.diff(sequences.row_numbers) == 0)
        ).sum(axis=-1)
        return np.concatenate(
            [labelling @ sequences.values, agreements[..., None]], axis=-1
        )

    weights = np.exp(sufficient_statistics(labellings) @ parameters)
    crf = LinearChainCRF(parameters[:-1], parameters[-1])
    loss, gradient = crf.loss(sequences, labels)
    assert crf.marginals(sequences) == pytest.approx(
        weights @ labellings / weights.sum()
    )
    assert loss == pytest.approx(
        np.log(weights.sum()) - sufficient_statistics(labels) @ parameters
    )
    assert gradient == pytest.approx(
        weights @ sufficient_statistics(labellings) / weights.sum()
        - sufficient_statistics(labels)
    )


def test_holdout_recall_exceeds_95_percent_per_class(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        quality_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.95
        )


def test_spam_line_is_detected_and_weighted_by_length(model):
    lines = [
        *generate_text(1, 120).split("\n"),
        SPAM_TEXT,
        *generate_text(2, 120).split("\n"),
    ]
    (score,), line_scores = model.assess(pa.array(["\n\n".join(lines)]))
    assert (
        line_scores.values[lines.index(SPAM_TEXT)]
        < 0.5
        < min(line_scores.values[[0, 1, -2, -1]])
    )
    assert score == pytest.approx(
        np.average(line_scores.values, weights=list(map(len, lines)))
    )


def test_edge_case_documents_are_scored_by_text_only(spark, model):
    rows = EDGE_CASE_DOCUMENTS + [
        (30, SPAM_TEXT),
        (31, generate_text(1, 60)),
        (32, generate_text(5, 100) + "\n" + SPAM_TEXT * 400),
    ]
    documents_df = make_documents_df(spark, rows)
    scores = [row.score for row in score_quality(documents_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[-2]
    )
    assert [
        score for score, (_, text) in zip(scores, rows) if not (text or "").strip()
    ] == [0] * 4
    filtered_df = filter_by_quality_score(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert [row[:2] for row in filtered_df.collect()] == [
        row for row, score in zip(rows, scores) if score >= 0.3
    ]
    assert scores[0] > 0.9 and scores[-3] < 0.1 and scores[-1] < 0.1


def test_training_respects_sample_limits_and_handles_dirty_labels(spark, monkeypatch):
    monkeypatch.setattr(
        quality.QualityModel,
        "fit",
        lambda lines, is_good: (len(lines.values), sorted(is_good)),
    )
    documents_df = make_documents_df(
        spark, [(i % 6, "one\ntwo") for i in range(12)] + [(None, "one"), (6, None)]
    )
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 1),
        (6, 0),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    assert train_quality_model(documents_df, labels_df) == (
        6,
        [False, False, True, True],
    )
    assert train_quality_model(documents_df, labels_df, max_lines=5)[0] == 4
    assert len(train_quality_model(documents_df, labels_df, max_documents=2)[1]) <= 2


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert model.assess(pa.array([SPAM_TEXT]))[0].tolist() == [0.5]
    assert model.assess(pa.array([""]))[0].tolist() == [0]
    assert score_quality(empty_df, model).collect() == []
