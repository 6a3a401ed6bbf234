"""Tokenize text on executors, with caching so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, filterfalse, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.batches import RaggedArray, split_words
from tillhouse.llm.cluster import prepare_workers
from tillhouse.llm.word_boundaries import is_letter

TOKEN_ID = np.dtype("<u4")
# Each chunk requires a full cache scan, so chunks are larger here than in other modules.
TOKENIZER_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_TEXTS_PER_CALL = 2048
_WORDS_PER_TEXT = 128
_WORD_END = "</w>"
_PUNCTUATION = '.,;:!?)"'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_IS_ASCII_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])

# Tokenizer pipeline steps that process each whitespace-delimited word independently of its context.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _LETTER_SPLITTER,
]
_PLAIN_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer JSON file. The directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the tokenizer JSON so that executors do not need access to the file."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class PieceCache:
    """Caches the token ids of text pieces that can be encoded independently.

    When full, it evicts the newer half, since frequent pieces tend to be cached first.
    """

    def __init__(
        self,
        encode_fn: Callable[[list], Iterable[Sequence[int]]],
        max_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._batches: list[pa.RecordBatch] = []

    def encode(self, pieces: pa.Array, piece_indices: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, given as a row of indices into the distinct ``pieces``."""
        cached = pa.Table.from_batches(
            self._batches, pa.schema({"piece": pieces.type, "ids": pa.binary()})
        )
        positions = pc.index_in(cached["piece"], value_set=pieces)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_ids = self._learn(pieces.take(misses))

        piece_ids = pa.concat_arrays(
            [*cached["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        piece_to_row = np.argsort(np.concatenate([hits, misses]))
        ids = RaggedArray.of_binary(
            piece_ids.take(piece_to_row[piece_indices.values]), TOKEN_ID
        )
        return RaggedArray(ids.values, ids.offsets[piece_indices.offsets])

    def _learn(self, pieces: pa.Array) -> pa.BinaryArray:
        encoded = list(self._encode(pieces.to_numpy(zero_copy_only=False).tolist()))
        lengths = np.fromiter(map(len, encoded), np.int64)
        ids = RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID), lengths
        ).to_binary()
        if encoded:
            self._batches.append(pa.record_batch({"piece": pieces, "ids": ids}))
            cumulative_bytes = np.cumsum([batch.nbytes for batch in self._batches])
            if cumulative_bytes[-1] > self._max_bytes:
                del self._batches[
                    np.searchsorted(cumulative_bytes, self._max_bytes // 2) :
                ]
        return ids


class TextEncoder:
    """Encodes text to the same ids as the ``tokenizers`` library with ``add_special_tokens=False``.

    Tokenizers known to discard whitespace are called on distinct words only; all others are called on whole texts.
    The library's per-text overhead exceeds the cost of encoding a word, so alphabetic words are batched into a single
    text when the vocabulary has end-of-word markers.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _drops_white_space(config)
        self._letters = (
            _LetterEncoder(self._tokenizer)
            if self._by_word and _encodes_letter_runs_independently(config)
            else None
        )
        self._cache = PieceCache(self._ids_of_words if self._letters else self._ids_of)

    def encode(self, texts: pa.StringArray, end_id: int) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self._letters:
            texts = _detach_punctuation(texts)
        ids = self._cache.encode(
            *(split_words(texts) if self._by_word else _dictionary_encode_texts(texts))
        )
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _ids_of(self, pieces: Iterable[str]) -> Iterator[list[int]]:
        for batch in batched(pieces, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _ids_of_words(self, words: list[str]) -> list[Sequence[int]]:
        alpha_batches = batched(filter(str.isalpha, words), _WORDS_PER_TEXT)
        alpha_ids = chain.from_iterable(
            self._letters.encode(batch) or self._ids_of(batch)
            for batch in alpha_batches
        )
        non_alpha_ids = self._ids_of(filterfalse(str.isalpha, words))
        return [next(alpha_ids if word.isalpha() else non_alpha_ids) for word in words]


class _LetterEncoder:
    """Encodes a batch of alphabetic words as a single text, using the tokenizer's normalizer and model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._tokenizer = Tokenizer(tokenizer.model)
        # Split the joined text only on spaces, which byte-level vocabularies represent as U+0120.
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                pre_tokenizers.CharDelimiterSplit("Ġ"),
            ]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        for token in vocabulary.keys() - {tokenizer.model.unk_token}:
            self._ends_word[vocabulary[token]] = token.endswith(_WORD_END)

    def encode(self, words: Sequence[str]) -> list[Sequence[int]] | None:
        """The ids of each word. None if one is no longer all letters once normalized, or has no token for its end."""
        text = self._normalize(" ".join(words))
        if not all(map(is_letter, set(text) - {" "})):
            return None
        ids = tuple(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        word_ends = (
            np.flatnonzero(self._ends_word[np.fromiter(ids, np.intp, len(ids))]) + 1
        )
        return (
            [ids[start:end] for start, end in pairwise([0, *word_ends.tolist()])]
            if len(word_ends) == len(words)
            else None
        )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """Return this Python worker's encoder, cached across tasks and single-threaded by default (one core per task)."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def get_vocab_size(tokenizer_json: str, end_id: int) -> int:
    """Return the highest possible token id, including ``end_id``, plus one."""
    return max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1


def _dictionary_encode_texts(texts: pa.StringArray) -> tuple[pa.Array, RaggedArray]:
    encoded = texts.dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), np.arange(len(texts) + 1)
    )


def _detach_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between an ASCII letter and trailing punctuation so that ``word,`` is not cached separately."""
    content, offsets = RaggedArray.of_binary(texts)
    preceding_indices = np.flatnonzero(
        np.frombuffer(content[1:].tobytes().translate(_IS_PUNCTUATION), bool)
    )
    split_points = preceding_indices[_IS_ASCII_LETTER[content[preceding_indices]]] + 1
    spaced_texts = RaggedArray(
        np.insert(content, split_points, ord(" ")),
        offsets + split_points.searchsorted(offsets),
    )
    return spaced_texts.to_binary().view(pa.string())


def _drops_white_space(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizer_steps = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []
    )
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizer_steps)
        and any(step in _SPACE_DROPPING_SPLITTERS for step in pre_tokenizer_steps[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizer_steps[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _encodes_letter_runs_independently(config: dict) -> bool:
    """Check that letter runs are encoded independently with end-of-word markers, and that no added token conflicts."""
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        config["pre_tokenizer"].get("pretokenizers")
        == [_LETTER_SPLITTER, _PLAIN_BYTE_LEVEL_CONFIG]
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            token.isascii()
            and not token.isalpha()
            and set(token).isdisjoint(_PUNCTUATION)
            for token in added_tokens
        )
    )
