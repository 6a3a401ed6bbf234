"""String normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, nullif, substring, upper, when

# Unicode whitespace plus the four ASCII separator characters. By default, Spark's trim() removes only spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: skip btrim when the first and last bytes are visible ASCII. Trimming a character set is 6x slower than this check.
    end_is_visible = [
        substring(text.cast("binary"), position, 1).between(b"!", b"~")
        for position in (1, -1)
    ]
    return when(end_is_visible[0] & end_is_visible[1], text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def strip_upper(text: Column | str) -> Column:
    """Trim and uppercase text, the normalized form used to store descriptions and match stock codes."""
    return upper(strip(text))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))
