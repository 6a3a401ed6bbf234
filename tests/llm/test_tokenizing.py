"""Compare the ``TextEncoder`` fast paths with full-text encoding by ``tokenizers``. All texts are synthetic."""

from __future__ import annotations

import json
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tokenizing import TextEncoder, get_tokenizer_path

EDGE_CASE_TEXTS = [
    "plain Words, and more words... (really?) it's the end",
    ".begins with a mark after a text that ends in a letter",
    "",
    "été, Größe. ΟΔΟΣ 日本語 ǅ K",
    "İstanbul and क़ are no longer all letters once normalized",
    "a.'s b,̸ J̌. x y. 3.5e.7",
    "a<|endoftext|>. b.<|ENDOFTEXT|>",
]


@pytest.fixture
def definition() -> dict:
    return json.loads(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )


@pytest.fixture
def sent_texts(monkeypatch) -> list[str]:
    """Capture every text passed to ``Tokenizer.encode_batch_fast``."""
    encode_batch_fast = Tokenizer.encode_batch_fast
    captured_texts = []

    def encode_batch_spy(self, texts, **kwargs):
        captured_texts.extend(texts)
        return encode_batch_fast(self, texts, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_batch_spy)
    return captured_texts


def assert_matches_reference_tokenizer(definition: dict, *batches: list[str]) -> None:
    encoder = TextEncoder(json.dumps(definition))
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    for texts in batches:
        encoded = (
            encoder.encode(pa.array(["sliced off", *texts])[1:], end_id=2)
            .to_lists()
            .to_pylist()
        )
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]


def test_uncached_words_are_batched_into_few_tokenizer_inputs(definition, sent_texts):
    words = ["".join(letters) for letters in product("abcdéFGñж語", repeat=3)]
    assert_matches_reference_tokenizer(definition, [" 7 ".join(words)])
    assert len(sent_texts) < len(words) / 50


def test_word_is_encoded_once_regardless_of_trailing_punctuation(
    definition, sent_texts
):
    assert_matches_reference_tokenizer(
        definition, ["kalo kalo, kalo."], ["kalo?! kalo;"]
    )
    assert " ".join(sent_texts).count("kalo") == 1


def test_edge_case_texts_match_reference_batched_and_individually(definition):
    assert_matches_reference_tokenizer(definition, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(
        definition, *[[text] for text in EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("content", ["ords", "s,", "été"])
def test_added_tokens_are_matched_inside_words(definition, content):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    tokenizer.add_tokens([content])
    assert_matches_reference_tokenizer(
        json.loads(tokenizer.to_str()), ["words words, étés"]
    )


@pytest.mark.parametrize("unknown", [None, "a</w>"])
def test_out_of_vocabulary_characters_do_not_misalign_token_ids(definition, unknown):
    definition["added_tokens"] = []
    definition["model"].update(vocab={"a": 0, "a</w>": 1}, merges=[], unk_token=unknown)
    assert_matches_reference_tokenizer(definition, ["ab", "ba", "aa", "b"])


def test_tokenizer_without_normalizer_preserves_case(definition):
    assert_matches_reference_tokenizer(
        definition | {"normalizer": None}, EDGE_CASE_TEXTS
    )
