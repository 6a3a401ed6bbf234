"""Turn raw documents into packed training sequences: quality filtering, near-deduplication, PII redaction and packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables.
Each stage's output is materialized as Parquet and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.personal_data import find_personal_data, redact
from tillhouse.llm.quality import filter_by_quality_score
from tillhouse.llm.queries import (
    read_corpus_table,
    pack_corpus,
    train_model_with_holdout,
)
from tillhouse.sources.scratch import job_scratch, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Documents with no words are always dropped. If there are no labels, all other documents are kept.
    """
    return filter_by_quality_score(docs, train_model_with_holdout(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact(docs, find_personal_data(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a sequence of at most 2,048 tokens."""
    return pack_corpus(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty corpus produces an empty DataFrame."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with job_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
