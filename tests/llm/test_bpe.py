from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_token_ids,
    library_tokenizer,
)
from tillhouse.llm.batches import RaggedArray
from tillhouse.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tillhouse.llm.tokenizing import get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85  'sdtmlrev1²!é🙂\0",
    "  ",
    "'re",
    "'ll",
    "aaa",
    "....",
    "<|endoftext|>",
    "<|endoftext",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(
        json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(codec, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_lists().to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == texts


def test_splits_words_at_byte_pairs_that_no_token_contains(codec):
    assert np.flatnonzero(
        codec.fragment_starts(RaggedArray.of_binary(pa.array(["iraqjet"])))
    ).tolist() == [0, 4, 7]


def test_encodes_and_decodes_edge_case_documents(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), tokenizer_path
    )
    assert encoded_df.collect() == [
        (doc_id, reference_token_ids(BYTE_TOKENIZER, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert decode_documents(encoded_df, tokenizer_path).collect() == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert (
        encode_documents(make_documents_df(spark, []), tokenizer_path).collect() == []
    )


def test_decoding_invalid_token_ids_matches_reference_tokenizer(spark):
    # Synthetic input: a truncated emoji, out-of-vocabulary IDs and nulls.
    truncated_ids = reference_token_ids(BYTE_TOKENIZER, "a🙂")[:-1]
    df = spark.createDataFrame(
        [(1, [*truncated_ids, None, 99_999, -1]), (2, None)],
        "doc_id long, token_ids array<int>",
    )
    expected = [(1, library_tokenizer(BYTE_TOKENIZER).decode(truncated_ids)), (2, "")]
    assert (
        decode_documents(df, get_tokenizer_path(BYTE_TOKENIZER)).collect() == expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            make_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        )


def test_round_trip_digests_match_reference_tokenizer(spark, data_root):
    expected = []
    for row in pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist():
        token_ids = reference_token_ids(BYTE_TOKENIZER, row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(bpe_round_trip(spark, f"{data_root}/sf0.001").collect()) == sorted(
        expected
    )
