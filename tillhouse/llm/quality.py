"""Score document quality from line-level quality predictions.

A linear-chain conditional random field (CRF) labels each line good or bad using its own features and those of its
neighbours. A document's score is the length-weighted mean probability of "good" over its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, size, xxhash64

from tillhouse.llm.batches import RaggedArray, iter_text_chunks
from tillhouse.llm.cluster import prepare_workers
from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.line_features import (
    FEATURE_NAMES,
    extract_line_features,
    add_neighbour_features,
)
from tillhouse.sources.scratch import job_scratch, materialize

MIN_QUALITY_SCORE = 0.3
# Every line inherits its training document's label. Every Nth document is appended to the previous sequence so that
# the model also sees transitions between good and bad lines.
_SPLICE_INTERVAL = 4
# The features for a chunk of single-character lines take about 300 times the chunk's size in memory.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, standardized by their mean (``centre``) and standard deviation (``spread``)."""

    centre: np.ndarray
    spread: np.ndarray
    chain: LinearChainCRF

    @classmethod
    def fit(cls, doc_features: RaggedArray, is_good: np.ndarray) -> QualityModel:
        """Fit the model to the line features of shuffled documents, given one label per document."""
        features = (
            doc_features.values
            if len(doc_features.values)
            else np.zeros((1, len(FEATURE_NAMES)))
        )
        mean = features.mean(axis=0, dtype=np.float64)
        std = np.maximum(features.std(axis=0, dtype=np.float64), 0.1)
        spliced_offsets = np.append(
            np.delete(doc_features.offsets[:-1], np.s_[1::_SPLICE_INTERVAL]),
            doc_features.offsets[-1],
        )
        sequences = add_neighbour_features(
            RaggedArray((doc_features.values - mean) / std, spliced_offsets)
        )
        return cls(
            mean,
            std,
            fit_crf(
                sequences, np.repeat(is_good, doc_features.lengths).astype(np.float64)
            ),
        )

    def assess(self, texts: pa.StringArray) -> tuple[np.ndarray, RaggedArray]:
        """Return each text's score and the probability of "good" for each of its lines that contains a word."""
        features, char_counts = extract_line_features(texts)
        probs = self.chain.marginals(
            add_neighbour_features(
                RaggedArray(
                    (features.values - self.centre) / self.spread, features.offsets
                )
            )
        )
        good_chars, total_chars = (
            np.bincount(features.row_numbers, weights, len(texts))
            for weights in (probs * char_counts, char_counts)
        )
        return np.minimum(good_chars / np.maximum(total_chars, 1), 1.0), RaggedArray(
            probs, features.offsets
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
) -> QualityModel:
    """Train a model on a hash-based sample of at most ``max_documents`` labelled ids and ``max_lines`` lines.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels and ids are ignored, conflicting
    labels are resolved by majority vote with ties counted as good, and documents are deduplicated. Documents longer
    than half of ``max_lines`` are skipped. If there are no labelled lines, the model scores every line 0.5.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((avg("quality") >= 0.5).alias("is_good"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            features, _ = extract_line_features(texts)
            yield RaggedArray(
                features.values.ravel(), features.offsets * len(FEATURE_NAMES)
            ).to_lists()

    with job_scratch(spark):
        examples = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        doc_hash = xxhash64("doc_id", "text").alias("lot")
        examples = examples.select(
            doc_hash, "is_good", extract_features("text").alias("lines")
        )
        examples = materialize(examples.dropDuplicates(["lot"]), "quality-examples")
        line_counts = examples.select(
            "lot", (size("lines") / len(FEATURE_NAMES)).alias("size")
        )
        line_counts = (
            line_counts.filter(col("size") <= max_lines / 2)
            .orderBy("lot")
            .limit(max_documents)
        )
        running_totals = line_counts.select(
            "lot", F.sum("size").over(Window.orderBy("lot")).alias("filled")
        )
        sample_keys = broadcast(running_totals.filter(col("filled") <= max_lines))
        sample = examples.join(sample_keys, "lot", "left_semi").toArrow().sort_by("lot")

    values, offsets = RaggedArray.of_lists(sample["lines"].combine_chunks())
    doc_features = RaggedArray(
        values.reshape(-1, len(FEATURE_NAMES)), offsets // len(FEATURE_NAMES)
    )
    return QualityModel.fit(doc_features, sample["is_good"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``line_scores`` for the lines that contain a word.

    Scores depend only on the text. A text that is null or has no words scores 0.
    """
    prepare_workers(documents.sparkSession)
    return documents.select(
        "doc_id", _quality_score_column(model).alias("quality")
    ).select("doc_id", "quality.*")


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    prepare_workers(documents.sparkSession)
    return documents.filter(_quality_score_column(model)["score"] >= min_score)


def _quality_score_column(model: QualityModel) -> Column:
    @arrow_udf("score double, line_scores array<double>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            scores, line_scores = model.assess(texts)
            yield pa.record_batch(
                {"score": scores, "line_scores": line_scores.to_lists()}
            ).to_struct_array()

    return score_texts("text")
