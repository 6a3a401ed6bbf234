"""Tests for chat formatting. All conversations in this file are synthetic."""

from __future__ import annotations

from itertools import product

from pyspark.sql.functions import col, lit

from tillhouse.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    extract_loss_text,
    parse_turns,
    messages_to_turns,
)
from tillhouse.llm.content_parts import CONTROL_STRINGS, PART_SCHEMA

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"


def parse_formatted_records(records_df):
    formatted_col = col("formatted")
    parsed_df = records_df.select(
        "conv_id",
        "record",
        parse_turns(formatted_col),
        extract_loss_text(formatted_col, col("loss_spans")),
    )
    return {
        (conv_id, record): (list(map(tuple, turns)), loss_text)
        for conv_id, record, turns, loss_text in parsed_df.collect()
    }


def test_formats_typed_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "🙂 <image/>?"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"text": "."},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "cat.mp4"},
        None,
    ]
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        TURNS_SCHEMA,
    )
    (record,) = format_conversations(turns_df).collect()
    assert record.formatted == (
        "<turn>user<content>🙂 <\\image/>?<image/><audio/></turn>\n"
        "<turn>assistant<content>See <document/>.<audio/><attachment/></turn>\n"
        "<turn>user<content></turn>\n"
    )
    assert [
        (*attachment[:3], record.formatted[attachment.start : attachment.end])
        for attachment in record.attachments
    ] == [
        ("image", "cat.png", 3, "<image/>"),
        ("audio", "purr.wav", 38, "<audio/>"),
        ("document", "cats.pdf", 512, "<document/>"),
        ("audio", None, 25, "<audio/>"),
        ("video", "cat.mp4", 1, "<attachment/>"),
    ]
    assert record.attachment_tokens == 579
    assert [record.formatted[start:end] for start, end in record.loss_spans] == [
        "See ",
        ".",
        "",
    ]


def test_prevents_control_string_injection_via_text_role_or_adjacent_parts(spark):
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "\\",
        "<\\",
        "</tu",
        "rn>\n",
        "/turn>\n",
        "<\\/turn>",
        "<b>",
        "$1",
        "",
    ]
    pairs = list(product(fragments, repeat=2))
    rows = [
        (conv_id, 0, first + second, [])
        for conv_id, (first, second) in enumerate(pairs)
    ]
    rows += [
        (conv_id, 1, "assistant", [{"text": first}, {"text": second}])
        for conv_id, (first, second) in enumerate(pairs)
    ]
    records_df = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert parse_formatted_records(records_df) == {
        (conv_id, 0): ([(text, ""), ("assistant", text)], text)
        for conv_id, text in enumerate(map("".join, pairs))
    }
    assert {
        sum(map(row.formatted.count, CONTROL_STRINGS)) for row in records_df.collect()
    } == {6}


def test_preserves_edge_case_turns_and_splits_long_conversations_into_records(
    scattered,
):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "same"),
        (1, 1, "assistant", "same"),
        (1, 2, None, None),
        (1, None, "assistant", "last"),
        (None, 0, "assistant", long_text),
    ]
    extra_columns = dict.fromkeys(["parts", "record", "number", "start"], lit("extra"))
    turns_df = messages_to_turns(
        scattered.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(extra_columns)
    )
    records_df = format_conversations(turns_df, turns_per_record=2)
    assert parse_formatted_records(records_df) == {
        (1, 0): (
            [
                ("user", "a"),
                ("user", "b"),
                ("assistant", "same"),
                ("assistant", "same"),
            ],
            "samesame",
        ),
        (1, 1): ([("", "")], ""),
        (1, None): ([("assistant", "last")], "last"),
        (None, 0): ([("assistant", long_text)], long_text),
    }
    unsplit_df = format_conversations(turns_df)
    assert set(compute_conversation_digests(records_df).collect()) == set(
        compute_conversation_digests(unsplit_df).collect()
    )


def test_empty_input_produces_no_records(spark):
    assert (
        compute_conversation_digests(
            format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
