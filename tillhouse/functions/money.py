"""Exact decimal arithmetic. All rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

MONEY_TYPE = "decimal(22,2)"
WHOLE_POUNDS_TYPE = "decimal(22,0)"
REVENUE_TOLERANCE_PCT = Decimal("0.01")


def line_amount() -> Column:
    """Return quantity times unit price, unrounded."""
    return col("quantity") * col("unit_price")


def round_money(amount: Column) -> Column:
    """Round an amount to two decimal places."""
    return amount.cast(MONEY_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def percentage(value: Column, total: Column) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide((value * 100).cast("double"), total.cast("double"))


def rounded_percentage(
    value: Column, total: Column, data_type: str = "decimal(5,2)"
) -> Column:
    """Return ``value`` as a percentage of ``total`` using decimal division, rounded to ``data_type``; null if ``total`` is 0."""
    return try_divide(round_money(value) * 100, round_money(total)).cast(data_type)


def percentage_of_rows(
    count: Column, total_rows: Column, data_type: str = "decimal(5,2)"
) -> Column:
    """Return ``count`` as a rounded percentage of ``total_rows``, or 0 if there are no rows."""
    return rounded_percentage(count, greatest(total_rows, lit(1)), data_type)


def difference_pct(source_total: Column, stored_total: Column) -> Column:
    """Return the absolute difference between the totals as a percentage of the source total."""
    return percentage(F.abs(source_total - stored_total), F.abs(source_total))


def totals_within_tolerance(
    source_total: Column,
    stored_total: Column,
    tolerance_pct: Decimal = REVENUE_TOLERANCE_PCT,
) -> Column:
    """Return whether the totals are equal or differ by less than ``tolerance_pct`` percent of the source total."""
    return (source_total == stored_total) | (
        F.abs(source_total - stored_total) * 100
        < F.abs(source_total) * lit(tolerance_pct)
    )
