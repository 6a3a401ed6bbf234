"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)


def text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column for use as a join key."""
    return unhex(substring(sha2("text", 256), 1, 32))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark would otherwise re-evaluate it for every element in a higher-order array function that references it.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))
