"""Detect hot keys that would overload a single task under hash partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_MAX_HOT_KEYS = 1000
_MIN_HOT_KEY_ROWS = 32


def hot_key_threshold(total_rows: int) -> int:
    """Return the minimum row count for a hot key: more than 0.1% of all rows, and at least ``_MIN_HOT_KEY_ROWS``."""
    return max(total_rows // _MAX_HOT_KEYS + 1, _MIN_HOT_KEY_ROWS)


def find_hot_keys(df: DataFrame, key: Column, total_rows: int) -> list[int]:
    """Return the hot values of a hash key, using exact counts. The threshold guarantees fewer than 1,000 results."""
    key_counts = df.groupBy(key.alias("key")).count()
    return [
        row.key
        for row in key_counts.filter(
            col("count") >= hot_key_threshold(total_rows)
        ).collect()
    ]
