"""Detect PII identifiers in a text: rule-based seed matches, other candidates, and the context patterns of both."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The next two lookbehinds avoid rescanning a run of characters from every offset. They do not change the matches.
_EMAIL_AT_BOUNDARY = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE = re.compile(
    r"""(?<![\w@.%+-]) (?:
        [+(]? [0-9]{1,11}+ (?: [ ()./-]{1,2} [0-9]{1,11}+ ){1,7} (?![\w@])   # short groups of digits
      | (?: [0-9A-Fa-f]{0,4} : ){3,7} [0-9A-Fa-f]{1,4} (?!\w)               # hexadecimal groups between colons
      | (?= [\w@.%+-]*? [0-9@] ) [\w@.%+-]* \w                              # one word with a digit or an at sign
    )""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 7
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 64


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points. ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int


def find_seed_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping those that fail validation."""
    matches_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def find_candidate_spans(text: str, seeds: list[Span]) -> list[Span]:
    """Return identifier-like spans in the text not covered by ``seeds``."""
    spans, position = [], 0
    for start, end in [*sorted(seed[1:] for seed in seeds), (len(text), len(text))]:
        spans += [
            Span(None, *match.span())
            for match in _CANDIDATE.finditer(text, position, start)
        ]
        position = max(position, end)
    return [span for span in spans if span.end - span.start >= _MIN_CANDIDATE_LENGTH]


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return lexical patterns of the nearest words on the same line, e.g. ``call me _``, where ``_`` is the span.

    A span that matches a seed rule in isolation also gets a pattern for that kind, e.g. ``<card>``. This covers
    numbers that the rules miss because another number directly follows them.
    """
    span_text = text[span.start : span.end]
    kind_patterns = [
        f"<{seed.kind}>"
        for seed in find_seed_spans(span_text)
        if seed.end - seed.start == len(span_text)
    ]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].rpartition(
        "\n"
    )[2]
    right_context = text[span.end : span.end + _CONTEXT_CHARS].partition("\n")[0]
    left_words = _CONTEXT_WORD.findall(left_context.lower())
    right_words = _CONTEXT_WORD.findall(right_context.lower())
    return kind_patterns + [
        " ".join(
            [*left_words[len(left_words) - num_left :], "_", *right_words[:num_right]]
        )
        for num_left, num_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_left <= len(left_words) and num_right <= len(right_words)
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        yield match
        position = match.end()


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    """Return whether the string has 16 to 19 digits and passes the Luhn check."""
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )
