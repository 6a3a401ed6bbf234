"""Read and write a corpus as compact binary files of token ids.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so most fit in one byte. A dataset
directory contains:

- ``ranks/``: a Parquet table of ``rank``, ``token_id`` and ``occurrences``.
- ``tokens/``: files of records in ascending ``doc_id`` order. Each record has a little-endian header (a 1-byte flag
  for a non-null id, an 8-byte id, a 4-byte token count and a 4-byte data length), followed by the ``varbyte`` control
  bytes and data bytes, and a 0x0A terminator.
- ``manifest/``: a Parquet table of each file's id range, size and starting token offset. It is written last.

All three use Spark's built-in writers, so they work on any file system and commit each task exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    desc,
    regexp_extract,
    row_number,
    substring_index,
    xxhash64,
)

from tillhouse.llm import varbyte
from tillhouse.llm.batches import RaggedArray, chunks, iter_text_chunks
from tillhouse.llm.cluster import broadcast_if_small, prepare_workers
from tillhouse.llm.tokenizing import (
    TOKEN_ID,
    TOKENIZER_CHUNK_BYTES,
    get_vocab_size,
    broadcast_tokenizer,
    text_encoder,
)
from tillhouse.operators.ordering import running_sums
from tillhouse.sources.scratch import job_scratch, materialize

_HEADER = Struct("<?qII")
_RECORD_TERMINATOR = "\n"
_RECORDS_PER_BATCH = 512
_TOKENS_PER_CHUNK = 1 << 17


class TokenRecord(NamedTuple):
    """One document in a token file. ``start`` is its token offset within that file."""

    doc_id: int | None
    start: int
    n_tokens: int
    control: bytes
    data: bytes

    def token_ids(self, rank_to_id: np.ndarray) -> np.ndarray:
        return rank_to_id.take(varbyte.decode(self.control, self.data, self.n_tokens))


def write_token_files(
    documents: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    documents_per_file: int = 16_384,
) -> None:
    """Tokenize every document once, append ``end_id``, and write a new token dataset to ``dataset_dir``.

    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates; rows with the same
    id are ordered by hash, and null ids sort last. Empty input produces a dataset that reads back empty. Tasks load
    one whole file at a time, so lower ``documents_per_file`` for long documents such as books.
    """
    spark = documents.sparkSession
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = get_vocab_size(tokenizer_json.value, end_id)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, TOKENIZER_CHUNK_BYTES):
            values, offsets = text_encoder(tokenizer_json.value).encode(texts, end_id)
            yield RaggedArray(values.astype(id_dtype), offsets).to_binary()

    with job_scratch(spark):
        tokenized_df = documents.select(
            col("doc_id").cast("long"), tokenize("text").alias("ids")
        )
        tokenized_df = materialize(tokenized_df, "token-ids", "zstd")
        _rank_tokens_by_frequency(tokenized_df, vocab_size, id_dtype).write.parquet(
            f"{dataset_dir}/ranks"
        )

        rank_to_id = _load_rank_to_id(spark, dataset_dir)
        id_to_rank = np.zeros(vocab_size, TOKEN_ID)
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
        (
            tokenized_df.select(
                "doc_id", _encode_record(id_to_rank, id_dtype).alias("record")
            )
            .orderBy(asc_nulls_last("doc_id"), xxhash64("record"))
            .select(col("record").cast("string"))
            .write.option("maxRecordsPerFile", documents_per_file)
            .text(
                f"{dataset_dir}/tokens", compression="none", lineSep=_RECORD_TERMINATOR
            )
        )
        _read_manifest(spark, dataset_dir).write.parquet(f"{dataset_dir}/manifest")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and
    ``token_ids`` (the original tokenizer ids as little-endian unsigned 32-bit integers).
    """
    prepare_workers(spark)
    file_offsets = spark.read.parquet(f"{dataset_dir}/manifest").select(
        "file", col("start").alias("file_start")
    )
    rank_to_id = _load_rank_to_id(spark, dataset_dir)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in _iter_file_contents(batches):
            for records in batched(read_records(content), _RECORDS_PER_BATCH):
                yield pa.record_batch(
                    {
                        "file": [file_name] * len(records),
                        "doc_id": pa.array(
                            [record.doc_id for record in records], pa.int64()
                        ),
                        "start": [record.start for record in records],
                        "n_tokens": [record.n_tokens for record in records],
                        "token_ids": [
                            record.token_ids(rank_to_id).tobytes() for record in records
                        ],
                    }
                )

    return (
        _read_binary_files(spark, dataset_dir)
        .mapInArrow(
            decode_files,
            "file string, doc_id long, start long, n_tokens long, token_ids binary",
        )
        .join(broadcast_if_small(file_offsets), "file")
        .select(
            "doc_id",
            (col("file_start") + col("start")).alias("start"),
            "n_tokens",
            "token_ids",
        )
    )


def read_records(content: bytes) -> Iterator[TokenRecord]:
    """Yield the records in a token file. Raises ``ValueError`` if the file is truncated."""
    byte_offset = token_offset = 0
    while byte_offset + _HEADER.size <= len(content):
        has_id, doc_id, n_tokens, data_size = _HEADER.unpack_from(content, byte_offset)
        control_start = byte_offset + _HEADER.size
        data_start = control_start + varbyte.control_size(n_tokens)
        data_end = data_start + data_size
        yield TokenRecord(
            doc_id if has_id else None,
            token_offset,
            n_tokens,
            content[control_start:data_start],
            content[data_start:data_end],
        )
        byte_offset = data_end + len(_RECORD_TERMINATOR)
        token_offset = token_offset + n_tokens
    if byte_offset != len(content):
        raise ValueError("The token file ends inside a record")


def _rank_tokens_by_frequency(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(
                occurrences, RaggedArray.of_binary(batch["ids"], id_dtype).values, 1
            )
        seen_ids = np.flatnonzero(occurrences)
        yield pa.record_batch(
            {"token_id": seen_ids, "occurrences": occurrences[seen_ids]}
        )

    # An unpartitioned window is safe here because there is at most one row per vocabulary entry.
    frequency_window = Window.orderBy(desc("occurrences"), "token_id")
    return (
        tokenized_df.select("ids")
        .mapInArrow(count_tokens, "token_id long, occurrences long")
        .groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .select(
            (row_number().over(frequency_window) - 1).alias("rank"),
            "token_id",
            "occurrences",
        )
    )


def _load_rank_to_id(spark: SparkSession, dataset_dir: str) -> np.ndarray:
    ranks_df = spark.read.schema("rank int, token_id long").parquet(
        f"{dataset_dir}/ranks"
    )
    return ranks_df.toArrow().sort_by("rank")["token_id"].to_numpy().astype(TOKEN_ID)


def _encode_record(id_to_rank: np.ndarray, id_dtype: np.dtype) -> Column:
    @arrow_udf("binary")
    def serialize_records(doc_ids: pa.Array, token_ids: pa.Array) -> pa.Array:
        records = []
        for chunk in chunks(
            RaggedArray.of_binary(token_ids, id_dtype).lengths, _TOKENS_PER_CHUNK
        ):
            values, offsets = RaggedArray.of_binary(token_ids[chunk], id_dtype)
            records.extend(
                _packed(
                    doc_ids[chunk].to_pylist(),
                    RaggedArray(id_to_rank.take(values), offsets),
                )
            )
        return pa.array(records, pa.binary())

    return serialize_records("doc_id", "ids")


def _packed(doc_ids: list[int | None], ranks: RaggedArray) -> Iterator[bytes]:
    for doc_id, n_tokens, (control, data) in zip(
        doc_ids, ranks.lengths.tolist(), varbyte.encode_rows(ranks)
    ):
        yield _HEADER.pack(
            doc_id is not None, doc_id or 0, n_tokens, len(data)
        ) + control + data


def _read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "doc_id": pa.int64(), "n_tokens": pa.int64()}
        )
        for file_name, content in _iter_file_contents(batches):
            rows = [
                {
                    "file": file_name,
                    "doc_id": record.doc_id,
                    "n_tokens": record.n_tokens,
                }
                for record in read_records(content)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    file_stats = (
        _read_binary_files(spark, dataset_dir)
        .mapInArrow(read_headers, "file string, doc_id long, n_tokens long")
        .groupBy("file")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # Spark's output file names contain the partition id and the file's sequence number within that partition.
    sort_keys = [
        regexp_extract("file", r"^part-(\d+)-.*-c(\d+)\.", group).cast("int")
        for group in (1, 2)
    ]
    running_totals = running_sums(
        materialize(file_stats, "token-files"), [], sort_keys, end=col("n_tokens")
    )
    return running_totals.select(
        *file_stats.columns, (col("end") - col("n_tokens")).alias("start")
    )


def _read_binary_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(f"{dataset_dir}/tokens")
    return files_df.select(substring_index("path", "/", -1).alias("file"), "content")


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    for batch in batches:
        for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
            yield file_name, memoryview(content.as_buffer())
