"""Typed content parts of a chat message, and a visitor that flattens each part into text or a placeholder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

# All part types share one schema. Fields that do not apply to a type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_SCHEMA = f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in PART_FIELDS.items())}>"

TURN_START = "<turn>"
CONTENT_START = "<content>"
TURN_END = "</turn>"
PLACEHOLDERS = {
    "image": "<image/>",
    "audio": "<audio/>",
    "document": "<document/>",
    "other": "<attachment/>",
}
CONTROL_STRINGS = (TURN_START, CONTENT_START, TURN_END, *PLACEHOLDERS.values())

# Matches a "<" that precedes a backslash, starts a control string, or is close enough to the end of the text that the
# next part could complete a control string.
_NEEDS_ESCAPE = (
    r"<(?=\\|"
    + "|".join(control[1:] for control in CONTROL_STRINGS)
    + r"|[/a-z]{0,11}\z)"
)


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash after the opening ``<``. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), _NEEDS_ESCAPE, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``. Also works on a concatenation of escaped strings."""
    return replace(text, lit("<\\"), lit("<"))


def part(part_type: str, **fields: Column) -> Column:
    """Build a part struct of the given type, e.g. ``part("image", uri=..., width=..., height=...)``."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *[
            lit(values.get(name)).cast(sql_type).alias(name)
            for name, sql_type in PART_FIELDS.items()
        ]
    )


@dataclass(frozen=True)
class PartVisitor:
    """Builds the expression that flattens a part. Subclass it to match another model's token counting.

    A flattened part has a ``type`` and the ``output`` to insert into the formatted text. Attachments also have a
    ``uri`` and the number of ``tokens`` the model expands the placeholder into. A missing, non-positive or non-finite
    size defaults to one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. Null or untyped parts count as text, and unknown types as one-token attachments."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(flatten_attachment("other", part, lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _flat_part_struct(lit("text"), escape(part["text"]), lit(None), lit(0))

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(_positive_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return flatten_attachment("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return flatten_attachment(
            "audio",
            part,
            ceil(_positive_or_one(part["seconds"]) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return flatten_attachment(
            "document",
            part,
            _positive_or_one(part["pages"]).cast("long") * self.tokens_per_page,
        )


def flatten_attachment(placeholder_key: str, part: Column, tokens: Column) -> Column:
    """Build the flattened struct for a non-text part."""
    return _flat_part_struct(
        part["type"], lit(PLACEHOLDERS[placeholder_key]), part["uri"], tokens
    )


def _flat_part_struct(
    part_type: Column, output: Column, uri: Column, tokens: Column
) -> Column:
    return struct(part_type, output, uri, tokens).cast(
        "struct<type: string, output: string, uri: string, tokens: bigint>"
    )


def _positive_or_one(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(1)
