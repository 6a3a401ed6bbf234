"""Helpers for building array literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, split


def constant_array(numbers: Iterable[int]) -> Column:
    """Build a constant-foldable ``array<bigint>``, avoiding the per-element JVM calls of ``lit(list)``."""
    return split(lit(",".join(map(str, numbers))), ",").try_cast("array<bigint>")
