"""Corpus operators wrapped as ``(spark, data_dir)`` queries with production settings.

``data_dir`` holds the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Large outputs are reported as
digests so that runs can be compared row by row. Files are written to a scratch directory that exists for the lifetime
of the Spark application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import PII_KINDS, find_personal_data, personal_spans
from tillhouse.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityModel,
    score_quality,
    train_quality_model,
)
from tillhouse.llm.sharding import SlotMapStore, shard_documents, write_shards
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.llm.vector_search import (
    build_approximation_file,
    quantize_embeddings,
    search,
)
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        documents, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 4], ' ') FOR place IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), entries AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, stored.vec_id, list_inner_product(asked.vector, stored.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors stored ON asked.vec_id <> stored.vec_id WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each embedding whose id is a multiple of 20."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return search(
        build_approximation_file(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed count per PII kind, a digest of its seed spans, and all seed and discovered spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    seed_spans = F.filter("spans", lambda span: span["is_seed"])

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_spans(documents, find_personal_data(documents)).select(
        "doc_id",
        *map(count_seeds, PII_KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        documents, train_model_with_holdout(documents, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def train_model_with_holdout(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model for ``documents`` on 80% of the labels in ``data_dir``, holding out the rest for testing."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~_is_held_out()))


def shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as eight shards balanced by byte size, then read back each document's shard assignment.

    ``slot`` is the document's position within its shard. ``grown_shard`` is null because, with size-based balancing,
    the assignment after adding a shard depends on the whole corpus rather than on the key.
    """
    output_dir = new_scratch_path(spark, "shards")
    sharded_df = shard_documents(
        read_corpus_table(spark, data_dir, "documents"),
        SlotMapStore(spark, f"{output_dir}/map"),
        shards=8,
    )
    return write_shards(sharded_df, f"{output_dir}/documents").select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens, and return each piece's position and checksum."""
    return pack_corpus(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def pack_corpus(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences, and return the pieces with their token ids and a checksum of those ids."""
    pieces = pack_documents(
        documents, get_tokenizer_path(WORD_TOKENIZER), end_id=0, capacity=2048
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
