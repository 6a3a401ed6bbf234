from __future__ import annotations

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tillhouse.llm import varbyte
from tillhouse.llm.batches import RaggedArray, split_words
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.token_files import read_records, read_token_files, write_token_files
from tillhouse.llm.tokenizing import PieceCache, TextEncoder, get_tokenizer_path


def test_varbyte_uses_one_to_four_bytes_and_two_control_bits_per_integer():
    control, data = varbyte.encode(np.array([255, 256, 65_536, 2**24, 0]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 0])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(numbers):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_batch_encoding_matches_per_row_encoding(rows):
    encoded_rows = varbyte.encode_rows(
        RaggedArray.of_lists(pa.array(rows, pa.list_(pa.uint32())))
    )
    assert list(encoded_rows) == [
        varbyte.encode(np.array(row, np.uint32)) for row in rows
    ]


def test_decode_rejects_truncated_data():
    control, data = varbyte.encode(np.array([1, 1000]))
    with pytest.raises(ValueError):
        varbyte.decode(control, data[:-1], 2)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_cached_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    fragments = st.sampled_from(
        [" ", "\n", "\x1c", " ", "́", "'s", "Σ", "a", "1", ".", "<|endoftext|>"]
    )

    @settings(database=None, deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts), end_id=2).to_lists().to_pylist()
        assert encoded == [reference_token_ids(name, text) + [2] for text in texts]

    assert_matches_reference()


def test_full_cache_returns_correct_token_ids():
    cache = PieceCache(
        lambda words: [list(word.encode()) for word in words], max_bytes=3000
    )
    for seed in range(20):
        text = generate_text(seed % 7, 30)
        assert bytes(
            cache.encode(*split_words(pa.array([text]))).values.tolist()
        ).decode() == "".join(text.split())


def test_edge_case_documents_round_trip_through_sorted_rank_encoded_files(
    scattered, tmp_path
):
    rows = EDGE_CASE_DOCUMENTS + [(100 - i, generate_text(i, 20)) for i in range(30)]
    output_dir = tmp_path / "corpus"
    documents_df = make_documents_df(scattered, rows)
    write_token_files(
        documents_df,
        str(output_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        documents_per_file=4,
    )

    stored_rows = sorted(
        read_token_files(scattered, str(output_dir)).collect(),
        key=lambda row: row.start,
    )
    expected = [
        (doc_id, (*reference_token_ids(WORD_TOKENIZER, text), 2))
        for doc_id, text in rows
    ]
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.token_ids))) for row in stored_rows
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    file_contents = [
        file.read_bytes() for file in sorted(output_dir.glob("tokens/part-*"))
    ]
    assert len(file_contents) > 10
    assert [
        record.doc_id for content in file_contents for record in read_records(content)
    ] == sorted_doc_ids
    assert sum(map(len, file_contents)) < 1.3 * sum(row.n_tokens for row in stored_rows)
    token_counts = Counter(token for _, ids in expected for token in ids)
    ranked_token_ids = [
        row.token_id
        for row in sorted(scattered.read.parquet(f"{output_dir}/ranks").collect())
    ]
    assert ranked_token_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    with pytest.raises(ValueError):
        list(read_records(file_contents[0][:-2]))


def test_empty_corpus_round_trip(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "corpus"),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []
