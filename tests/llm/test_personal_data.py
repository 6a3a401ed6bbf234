"""Tests for PII detection and redaction. All addresses and numbers in this file are fictitious."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tillhouse.llm.identifiers import find_candidate_spans, find_seed_spans
from tillhouse.llm.personal_data import find_personal_data, personal_spans, redact


def reference_seed_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@. -+(1🙂",
                "a@b.c",
                "0255",
                "256",
                "1.2.3",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
def test_seed_spans_match_reference_implementation(fragments):
    assert find_seed_spans("".join(fragments)) == reference_seed_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "1.", "a@", "+1", "a:", "-"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = f"@ {unit * 100_000}x 10.0.0.1"
    seeds = find_seed_spans(text)
    assert ("ip", len(text) - 8, len(text)) in seeds
    assert all(span.end < len(text) - 8 for span in find_candidate_spans(text, seeds))


def test_patterns_bootstrapped_from_seeds_and_later_matches_detect_new_identifiers(
    scattered,
):
    texts = [f"Please call me at +44 20 7946 00{i:02}" for i in range(30)]
    texts += [f"So call me at 020 7946 01{i:02}" for i in range(12)]
    texts += [f"Hotline: 020 7946 01{i:02}" for i in range(12)]
    texts += [f"Hotline: +44 20 7946 00{i:02}" for i in range(4)]
    texts += [f"Arrived at {1_000_000 + i}" for i in range(60)]
    texts += ["Order +44 20 7946 0001"] * 50
    test_texts = [
        "Hotline: 0800-1234567",
        "🙂 0800-1234567",
        "Order 7654321",
        "Arrived at 1000001",
        "Call me at noon",
    ]
    documents_df = make_documents_df(scattered, enumerate(test_texts + texts))

    findings = find_personal_data(documents_df)
    spans_by_doc_id = dict(personal_spans(documents_df, findings).collect())
    assert [
        [span[:4] for span in spans_by_doc_id[doc_id]]
        for doc_id in range(len(test_texts))
    ] == [
        [("phone", 9, 21, False)],
        [("phone", 2, 14, False)],
        [],
        [],
        [],
    ]
    learned_patterns = dict(row[:2] for row in findings.patterns.collect())
    assert learned_patterns == dict.fromkeys(
        ["<phone>", "me at _", "hotline _"], "phone"
    )


def test_redacts_only_detected_spans_and_preserves_edge_case_rows(spark):
    expected_redactions = {
        "é jo@example.org, 10.0.0.256 or 10.0.0.25!": "é [EMAIL], 10.0.0.256 or [IP]!",
        "4111 1111 1111 1111 but not 4111111111111112": "[CARD] but not 4111111111111112",
        "root@10.1.2.3 +1 (555) 010-9999": "[EMAIL] [PHONE]",
        "+1 (555) 010-7777 10.20.30.40": "[PHONE] [IP]",
        "+1 (555) 010-8888 1234567890123456": "[PHONE] 1234567890123456",
        ", ".join(f"+44 20 7946 000{digit}" for digit in range(9)): ", ".join(
            ["[PHONE]"] * 9
        ),
    }
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, text) for doc_id in (9, 9, None) for text in expected_redactions
    ]
    documents_df = make_documents_df(spark, rows)
    redacted_df = redact(documents_df, find_personal_data(documents_df))
    assert redacted_df.dtypes == documents_df.dtypes
    expected = Counter(
        (doc_id, expected_redactions.get(text, text)) for doc_id, text in rows
    )
    assert Counter(row[:2] for row in redacted_df.collect()) == expected


def test_empty_input_produces_no_spans(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        personal_spans(documents_df, find_personal_data(documents_df)).collect() == []
    )
