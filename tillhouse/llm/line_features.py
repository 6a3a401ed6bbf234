"""Extract language-independent word shape features for each line of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)

FEATURE_NAMES = (
    "word_length",
    "alphabetic_words",
    "short_words",
    "capital_words",
    "title_words",
    "words_with_digits",
    "heavily_punctuated_words",
    "words_ending_clauses",
    "words_ending_sentences",
    "log_words",
    "distinct_words",
    "distinct_word_pairs",
    "stuttered_words",
    "starts_like_a_sentence",
    "ends_like_a_sentence",
)
_PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡。、"


def extract_line_features(texts: pa.StringArray) -> tuple[RaggedArray, np.ndarray]:
    """Return a ``FEATURE_NAMES`` vector per non-blank line, grouped by text, and those lines' code point counts."""
    lines = pc.split_pattern(texts, "\n")
    vocabulary, word_ids = split_words(lines.flatten())
    has_words = word_ids.lengths > 0
    word_ids = RaggedArray.of_lengths(word_ids.values, word_ids.lengths[has_words])
    first_indices = word_ids.offsets[:-1]
    last_indices = word_ids.offsets[1:] - 1

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(word_values, first_indices, dtype=np.int64)
            / word_ids.lengths
        )

    previous_ids = np.roll(word_ids.values, 1)
    previous_ids[first_indices] = -1
    line_bits = word_ids.row_numbers << 32
    bigram_hashes = (
        word_ids.values.astype(np.uint32) * np.uint32(0x9E3779B1)
        + previous_ids.astype(np.uint32)
    ).astype(np.int64)
    word_shapes = _word_shape_features(vocabulary)
    features = {
        name: mean_per_line(values[word_ids.values])
        for name, values in word_shapes.items()
    } | {
        "log_words": np.log(np.minimum(word_ids.lengths, 1000)),
        "distinct_words": mean_per_line(
            run_start_mask(np.sort(line_bits | word_ids.values))
        ),
        "distinct_word_pairs": mean_per_line(
            run_start_mask(np.sort(line_bits | bigram_hashes))
        ),
        "stuttered_words": mean_per_line(word_ids.values == previous_ids),
        "starts_like_a_sentence": word_shapes["title_words"][
            word_ids.values[first_indices]
        ],
        "ends_like_a_sentence": word_shapes["words_ending_sentences"][
            word_ids.values[last_indices]
        ],
    }
    feature_matrix = np.stack(
        [features[name] for name in FEATURE_NAMES], axis=1, dtype=np.float32
    )
    line_lengths = pc.utf8_length(lines.flatten()).to_numpy()[has_words]
    return (
        RaggedArray(
            feature_matrix, lengths_to_offsets(has_words)[lines.offsets.to_numpy()]
        ),
        line_lengths,
    )


def add_neighbour_features(features: RaggedArray) -> RaggedArray:
    """Append the previous and next lines' features, flags for whether those lines exist, and a bias term."""
    current = features.values
    has_previous = ~run_start_mask(features.row_numbers)[:, None]
    has_next = np.roll(has_previous, -1)
    previous = np.roll(current, 1, axis=0) * has_previous
    following = np.roll(current, -1, axis=0) * has_next
    columns = [
        current,
        previous,
        following,
        has_previous,
        has_next,
        np.ones_like(has_next),
    ]
    return RaggedArray(
        np.concatenate(columns, axis=1, dtype=np.float64), features.offsets
    )


def _word_shape_features(words: pa.StringArray) -> dict[str, np.ndarray]:
    def to_mask(array: pa.Array) -> np.ndarray:
        return array.to_numpy(zero_copy_only=False)

    def ends_with(chars: str) -> np.ndarray:
        return to_mask(
            pc.less(
                pc.binary_length(pc.utf8_rtrim(words, chars)), pc.binary_length(words)
            )
        )

    trimmed = pc.utf8_trim(words, _PUNCTUATION)
    length = pc.utf8_length(words).to_numpy()
    trimmed_length = pc.utf8_length(trimmed).to_numpy()
    is_alphabetic = to_mask(pc.utf8_is_alpha(trimmed))
    return {
        "word_length": np.minimum(length, 30).astype(np.uint8),
        "alphabetic_words": is_alphabetic,
        "short_words": is_alphabetic & (trimmed_length <= 3),
        "capital_words": to_mask(pc.utf8_is_upper(trimmed)) & (trimmed_length > 1),
        "title_words": to_mask(pc.utf8_is_title(trimmed)),
        "words_with_digits": to_mask(pc.match_substring_regex(words, "[0-9]")),
        "heavily_punctuated_words": length - trimmed_length > 1,
        "words_ending_clauses": ends_with(",;:、"),
        "words_ending_sentences": ends_with(".!?。"),
    }
