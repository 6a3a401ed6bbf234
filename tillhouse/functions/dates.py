"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

SATURDAY = 5


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, which is how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def invoice_day() -> Column:
    """Return ``invoice_date`` cast to a date."""
    return col("invoice_date").cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` columns."""
    return (end - start).cast("bigint")


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_name(date_col: Column) -> Column:
    """Return the full English month name of a date."""
    return date_format(date_col, "MMMM")


def calendar_columns(date_col: Column) -> list[Column]:
    """Return the date dimension columns, using ISO week numbers and Monday as day 0."""
    return [
        date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        weekofyear(date_col).alias("week"),
        dayofmonth(date_col).alias("day_of_month"),
        weekday(date_col).alias("day_of_week"),
        date_format(date_col, "EEEE").alias("day_name"),
        (weekday(date_col) >= SATURDAY).alias("is_weekend"),
        lit(False).alias("is_holiday"),
    ]
