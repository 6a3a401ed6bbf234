"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillhouse.llm.tokenizing import get_tokenizer_path

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "digest",
    "owner",
    "count",
    "score",
    "spans",
    "ids",
    "start",
    "length",
    "rank",
    "size",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, three sentences per line."""
    rng = Random(seed)

    def generate_word() -> str:
        syllables = rng.choices(
            ["ka", "lo", "mi", "ne", "ru", "sha", "té", "vo", "ing", "the", "a"], k=4
        )
        return "".join(syllables[: rng.randint(1, 4)])

    sentences = [
        " ".join(
            generate_word() for _ in range(min(8, num_words - offset))
        ).capitalize()
        for offset in range(0, num_words, 8)
    ]
    return "".join(
        sentence + (".\n" if i % 3 == 2 else ". ")
        for i, sentence in enumerate(sentences)
    ).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9, generate_text(1, 60)),
    (9, generate_text(1, 60)),
    (9, generate_text(2, 30)),
    (-4, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (None, generate_text(3, 40)),
    (None, None),
    (2**62, "x"),
    (5, "It's <|endoftext|>l'été,  ΟΔΟΣ é İ 日本語 🙂　 \x00 they'll\r\n\n 12,50 "),
    (6, generate_text(4, 40_000)),
    (7, "a" * 20_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    return (
        library_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()
