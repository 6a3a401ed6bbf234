"""Byte-level byte-pair encoding (BPE) and decoding using forced-boundary splitting.

If two bytes are never adjacent within any token, no merge can join them, so there is always a token boundary between
them. Texts are split at these boundaries and at the tokenizer's own word boundaries. The resulting fragments are short
and repeat often, so each distinct fragment is encoded once, and a text's token IDs are those of its fragments
concatenated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from tillhouse.llm.batches import CHUNK_BYTES, RaggedArray, chunks, iter_text_chunks
from tillhouse.llm.tokenizing import PieceCache, broadcast_tokenizer
from tillhouse.llm.word_boundaries import word_start_mask

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, matching the ``tokenizers`` library without added special tokens.

    Special tokens that appear in the text are encoded as such. Null or empty text yields no tokens. Document IDs and
    duplicate rows are preserved. ``with_decoded`` adds a ``decoded`` column with the tokens decoded in the same pass.
    """
    tokenizer_json = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)
    _validate_byte_level_bpe(json.loads(tokenizer_json.value))

    @arrow_udf("token_ids array<int>" + (", decoded string" if with_decoded else ""))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load_codec(tokenizer_json.value)
        for texts in iter_text_chunks(batches):
            ids = codec.encode(texts)
            fields = {"token_ids": ids.to_lists()} | (
                {"decoded": codec.decode(ids)} if with_decoded else {}
            )
            yield pa.record_batch(fields).to_struct_array()

    return documents_df.select("doc_id", encode("text").alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text``.

    Special tokens are kept. Null and unknown token IDs are skipped, a null array decodes to an empty string, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_json = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    _validate_byte_level_bpe(json.loads(tokenizer_json.value))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in chunks(id_lists.value_lengths().to_numpy(), CHUNK_BYTES):
                yield _load_codec(tokenizer_json.value).decode(
                    RaggedArray.of_lists(id_lists[row_slice])
                )

    return encoded_df.select(
        "doc_id", decode(coalesce(array_compact("token_ids"), array())).alias("text")
    )


class BytePairCodec:
    """Batch encoder and decoder for a byte-level BPE vocabulary."""

    def __init__(self, config: dict) -> None:
        vocab = config["model"]["vocab"]
        tokens = {
            token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        self._forces_cut = np.ones(256 * 256, bool)
        self._forces_cut[
            [
                left << 8 | right
                for token in tokens.values()
                for left, right in pairwise(token)
            ]
        ] = False

        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        tokens |= {token_id: token for token, token_id in self._special_ids.items()}
        # The last entry is an empty sentinel for unknown token IDs.
        self._token_bytes = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.binary(),
        )
        self._cache = PieceCache(lambda fragments: map(self._merge, fragments))

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        text_bytes = RaggedArray.of_binary(texts)
        boundaries = np.flatnonzero(self.fragment_starts(text_bytes))
        dict_encoded = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        fragments = RaggedArray(
            dict_encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_bytes.offsets),
        )
        ids = self._cache.encode(dict_encoded.dictionary, fragments)
        return RaggedArray(ids.values.view(np.int32), ids.offsets)

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        unknown_id = len(self._token_bytes) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = RaggedArray.of_binary(self._token_bytes.take(lookup_ids))
        byte_strings = (
            RaggedArray(tokens.values, tokens.offsets[ids.offsets])
            .to_binary()
            .to_pylist()
        )
        return pa.array(
            [byte_string.decode(errors="replace") for byte_string in byte_strings],
            pa.string(),
        )

    def fragment_starts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return a mask of the bytes that start a fragment, with an extra true entry for the end of the input."""
        values = text_bytes.values
        special_spans = [
            match.span()
            for start, end in pairwise(text_bytes.offsets.tolist())
            for match in self._special.finditer(values.data, start, end)
        ]
        boundary_mask = np.zeros(len(values) + 1, bool)
        boundary_mask[text_bytes.offsets] = True
        boundary_mask[np.array(special_spans, np.int64).ravel()] = True

        start_mask = word_start_mask(values, boundary_mask)
        start_mask[1:-1] |= self._forces_cut[
            values[:-1].astype(np.uint16) << 8 | values[1:]
        ]
        for start, end in special_spans:
            start_mask[start + 1 : end] = False
        return start_mask

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply merges in rank order, leftmost first. A heap over a linked list keeps this fast for long fragments."""
        if fragment in self._special_ids:
            return [self._special_ids[fragment]]
        merges = self._merges
        # The trailing None is a sentinel that both precedes the first symbol (as index -1) and follows the last.
        symbols = [*map(self._byte_ids.__getitem__, fragment), None]
        prev_index = list(range(-1, len(fragment)))
        next_index = list(range(1, len(fragment) + 2))
        heap = [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        heapify(heap)
        while heap:
            merge, left = heappop(heap)
            right = next_index[left]
            if merges.get((symbols[left], symbols[right])) != merge:
                continue
            symbols[left], symbols[right] = merge[1], None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            if new_merge := merges.get((symbols[prev_index[left]], symbols[left])):
                heappush(heap, (new_merge, prev_index[left]))
            if new_merge := merges.get((symbols[left], symbols[next_index[left]])):
                heappush(heap, (new_merge, left))
        return [symbol for symbol in symbols if symbol is not None]


@lru_cache(maxsize=1)
def _load_codec(tokenizer_json: str) -> BytePairCodec:
    return BytePairCodec(json.loads(tokenizer_json))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefixes, suffixes or dropout is supported"
        )
