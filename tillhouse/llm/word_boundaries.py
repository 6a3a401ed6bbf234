"""Vectorized byte-level pre-tokenization: find the word boundaries that apply before BPE merges.

A word is a run of letters, numbers or other symbols with at most one leading space; an English contraction
suffix; or a run of whitespace, excluding its last character if a word follows.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _SIGN, _WHITE_SPACE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def word_start_mask(utf8_bytes: np.ndarray, boundary_mask: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets at which a word starts.

    ``boundary_mask`` marks the offsets that no word may span, including the start and end of the input. Both it
    and the result have length ``len(utf8_bytes) + 1``.
    """
    is_char_start = np.append(utf8_bytes & 0xC0 != 0x80, True)
    code_points = np.frombuffer(
        (utf8_bytes.tobytes().decode() + "\0").encode("utf-32-le"), np.uint32
    )
    is_boundary = boundary_mask[is_char_start]
    char_classes = _classify_characters(code_points)
    is_whitespace = char_classes == _WHITE_SPACE

    is_word_start = is_boundary.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    apostrophe_indices = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophe_indices
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True

    byte_mask = np.zeros(len(boundary_mask), bool)
    byte_mask[is_char_start] = is_word_start
    return byte_mask


def is_letter(character: str) -> bool:
    """Return whether the ``tokenizers`` library classifies the character as a letter."""
    return _classify_character(character) == _LETTER


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max() + 1, np.uint8)
    class_lookup[code_points] = 1
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    return class_lookup[code_points]


@cache
def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, whose Unicode version may differ from Python's."""
    probes = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    matches = (
        char_class
        for char_class, probe in probes.items()
        if len(ByteLevel().pre_tokenize_str(probe + character)) == 1
    )
    return next(matches, _WHITE_SPACE)
