"""Format conversations for training, and read them back, in built-in expressions only.

A turn becomes ``<turn>role<content>parts</turn>`` and a line end. Control strings inside roles and texts are escaped,
so no message can forge a turn or a placeholder. All positions count code points from 0 and exclude their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.content_parts import (
    CONTENT_START,
    TURN_END,
    TURN_START,
    PartVisitor,
    escape,
    part,
    unescape,
)
from tillhouse.llm.expressions import integer_divide

_TURN_CLOSE = TURN_END + "\n"


def messages_to_turns(messages: DataFrame) -> DataFrame:
    """Give plain messages, which have a ``text``, the ``parts`` that ``format_conversations`` takes."""
    return messages.withColumn("parts", array(part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_record: int = 1024,
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and typed ``parts`` to training records.

    Returns ``conv_id``, ``record``, the ``formatted`` text, the ``loss_spans`` of the trained role's text parts,
    the ``attachments`` in the order of their placeholders (``type``, ``uri``, ``tokens``, ``start`` and ``end``) and
    their ``attachment_tokens`` in all. A record holds the turns with the same ``turn // turns_per_record``, so even an
    endless conversation is formatted in bounded pieces.

    Every row is a turn, repeats too. Ties are ordered by role and parts. Turns without a number come last, in a null
    ``record``, and turns without a conversation form one whose id is null. A null role, text or list of parts is empty.
    """
    keys = ["conv_id", "record"]
    in_record = Window.partitionBy(*keys)
    parts = when(size("parts") > 0, col("parts")).otherwise(array(part("text")))
    opening = when(
        col("place") == 0, concat(lit(TURN_START), "role", lit(CONTENT_START))
    ).otherwise("")
    closing = when(col("place") == col("n_parts") - 1, _TURN_CLOSE).otherwise("")
    so_far = in_record.orderBy("number", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    placed = (
        turns.select(
            "conv_id",
            integer_divide(col("turn"), turns_per_record).alias("record"),
            "turn",
            col("role").eqNullSafe(trained_role).alias("is_trained"),
            escape(col("role")).alias("role"),
            transform(parts, visitor.visit).alias("parts"),
        )
        .withColumn(
            "number", row_number().over(in_record.orderBy("turn", "role", "parts"))
        )
        .select(
            "*",
            size("parts").alias("n_parts"),
            posexplode("parts").alias("place", "part"),
        )
        .withColumn("piece", concat(opening, "part.output", closing))
        .withColumn("end", F.sum(length("piece")).over(so_far) - length(closing))
        .withColumn("start", col("end") - length("part.output"))
    )

    def in_order(value: Column, wanted: Column) -> Column:
        return sort_array(
            collect_list(when(wanted, struct("number", "place", value.alias("value"))))
        )["value"]

    is_text = col("part.type") == "text"
    return placed.groupBy(*keys).agg(
        array_join(in_order(col("piece"), lit(True)), "").alias("formatted"),
        in_order(struct("start", "end"), is_text & col("is_trained")).alias(
            "loss_spans"
        ),
        in_order(
            struct("part.type", "part.uri", "part.tokens", "start", "end"), ~is_text
        ).alias("attachments"),
        F.sum("part.tokens").alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted record, unescaped. Placeholders stay in the text."""

    def turn(fields: Column) -> Column:
        role = substr(fields[0], lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    closed_turns = array_remove(split(formatted, _TURN_CLOSE), "")
    return transform(
        transform(closed_turns, lambda each: split(each, CONTENT_START)), turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask of a record, unescaped, with nothing between its pieces."""
    texts = transform(
        loss_spans,
        lambda span: substr(formatted, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(array_join(texts, ""))


def compute_conversation_digests(records: DataFrame) -> DataFrame:
    """Read formatted records back, and sum each conversation up so that it can be compared with its source.

    ``turns_sha256`` covers role, line end, text and line end of each turn, and ``loss_sha256`` the text under the
    loss mask. Each digest needs its conversation's text in one row.
    """
    turns = parse_turns(col("formatted"))
    transcript = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    read_back = struct(
        col("record").isNull(),
        "record",
        array_join(transcript, "").alias("transcript"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
    )
    loss = array_join("records.loss", "")
    return (
        records.groupBy("conv_id")
        .agg(
            F.sum(size(turns)).alias("n_turns"),
            sort_array(collect_list(read_back)).alias("records"),
            F.sum(length("formatted")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("records.transcript", ""), 256).alias("turns_sha256"),
            length(loss).cast("long").alias("loss_chars"),
            sha2(loss, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
