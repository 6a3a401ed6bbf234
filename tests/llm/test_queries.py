from __future__ import annotations

import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_spark_result
from tests.llm.corpus import reference_token_ids
from tests.llm.test_personal_data import reference_seed_spans
from tillhouse.llm import queries
from tillhouse.llm.chat import format_conversations, messages_to_turns
from tillhouse.llm.fingerprints import fingerprint_documents
from tillhouse.llm.sharding import SlotMapStore, shard_documents


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["near_duplicate_components", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_token_file_index_matches_reference_tokenizer(spark, folder, texts):
    token_ids = [
        np.array(reference_token_ids(queries.WORD_TOKENIZER, text) + [2], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(crc32, token_ids),
    )
    assert_same_rows(queries.token_file_index(spark, folder).collect(), expected)


def test_personal_data_report_includes_all_seed_spans_and_ignores_plain_prose(
    spark, folder, texts
):
    rows = queries.personal_data_report(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        seed_spans = reference_seed_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in seed_spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in seed_spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans


def test_shard_listing_covers_every_document(spark, folder, texts):
    rows = queries.shard_listing(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(8))


def test_shard_fingerprint_and_chat_plans_have_no_python_udfs_and_at_most_one_shuffle(
    spark, data_root, tmp_path
):
    documents_df = queries.read_corpus_table(spark, f"{data_root}/sf0.001", "documents")
    messages_df = queries.read_corpus_table(
        spark, f"{data_root}/sf0.001", "conversations"
    )
    for df in (
        shard_documents(documents_df, SlotMapStore(spark, str(tmp_path)), 8),
        fingerprint_documents(documents_df),
        format_conversations(messages_to_turns(messages_df)),
    ):
        plan = collect_spark_result(df).plan.partition("Initial Plan")[0]
        assert (
            not re.search("Python|Arrow|Pandas|RDD", plan)
            and plan.count("Exchange") <= 1
        )
