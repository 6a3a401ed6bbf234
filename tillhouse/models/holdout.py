"""The cutoff date for a time-based train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_date

from tillhouse.star import Star


def cutoff_day(star: Star, holdout_days: int) -> Column:
    """Return the date ``holdout_days`` before the calendar's end as a constant, or null if the calendar is empty."""
    last_day = star.dates.agg(F.max(unix_date("full_date"))).first()[0]
    return date_from_unix_date(lit(last_day).cast("int") - holdout_days)
