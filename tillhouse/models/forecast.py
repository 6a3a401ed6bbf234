"""Forecast daily revenue per product category.

A single category's days are noisy, so the level and the season are learned from all categories together:

    forecast = recent level of all sales x rise at this time of earlier years x category's usual share on the weekday

It predicts a typical day. Rare large orders are not foreseen, so the forecasts tend to add up to less than is sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    when,
)

from tillhouse.functions.money import round_money, sum_or_zero
from tillhouse.models.holdout import cutoff_day
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star

# Use whole weeks so that weekdays align across periods.
_DAYS_PER_YEAR = 364
_DAYS_PER_PERIOD = 28
_LATEST_YEAR_WEIGHT = 1024


def daily_revenue_forecast(star: Star, horizon_days: int = 28) -> DataFrame:
    """Forecast the calendar's last ``horizon_days`` from earlier data, returning actual and forecast revenue."""
    cutoff = cutoff_day(star, horizon_days)
    # Day 0 is the cutoff; later days are positive.
    day = col("day")
    daily_revenue = materialize(
        star.sales.groupBy("product_key", "date_key")
        .agg(F.sum("total_amount").alias("total_amount"))
        .join(star.dates, "date_key")
        .join(star.products, "product_key")
        .filter(col("product_category").isNotNull())
        .groupBy("product_category", datediff("full_date", cutoff).alias("day"))
        .agg(F.sum("total_amount").alias("revenue")),
        "category-days",
    )
    history = daily_revenue.filter(day <= 0)

    forecast = greatest(
        col("share") * _forecast_period_revenue(history, horizon_days), lit(0.0)
    )
    return (
        _median_weekday_shares(history)
        .withColumn("day", explode(sequence(lit(1), lit(horizon_days))))
        .withColumns(
            {"full_date": date_add(cutoff, day), "share": col("shares")[pmod(day, 7)]}
        )
        .join(star.dates, "full_date", "left_semi")
        .join(daily_revenue, ["product_category", "day"], "left")
        .select(
            "product_category",
            "full_date",
            round_money(coalesce("revenue", lit(0))).alias("actual_revenue"),
            forecast.alias("forecast_revenue"),
        )
    )


def _median_weekday_shares(history: DataFrame) -> DataFrame:
    """Compute the weighted median of daily revenue as a share of total period revenue, per category and weekday.

    Weights decay exponentially with a half-life of one year.
    """
    day = col("day")
    period = floor(-day / _DAYS_PER_PERIOD).alias("period")
    period_totals = (
        history.groupBy(period)
        .agg(F.sum("revenue").alias("period_revenue"))
        .filter("period_revenue > 0")
    )
    share = coalesce("revenue", lit(0)).cast("double") / col("period_revenue")
    weight = ceil(_LATEST_YEAR_WEIGHT * F.pow(2, day / _DAYS_PER_YEAR))
    medians = [
        percentile(when(pmod(day, 7) == weekday, share), 0.5, weight)
        for weekday in range(7)
    ]
    return (
        history.groupBy("product_category")
        .agg(F.min(day).alias("first_day"))
        .select("product_category", explode(sequence("first_day", lit(0))).alias("day"))
        .join(history, ["product_category", "day"], "left")
        .select("*", period)
        .join(period_totals, "period", "left")
        .groupBy("product_category")
        .agg(array(*medians).alias("shares"))
    )


def _forecast_period_revenue(history: DataFrame, horizon_days: int) -> Column:
    """Forecast total revenue per period over the horizon as the last period's revenue times a seasonal factor."""
    shifted_day = col("day") + _DAYS_PER_PERIOD - 1
    day_in_year = pmod(shifted_day, _DAYS_PER_YEAR)
    revenue = col("revenue").cast("double")
    yearly_df = history.groupBy(floor(shifted_day / _DAYS_PER_YEAR).alias("year")).agg(
        sum_or_zero(when(day_in_year < _DAYS_PER_PERIOD, revenue)).alias("before"),
        sum_or_zero(
            when(
                day_in_year.between(
                    _DAYS_PER_PERIOD, _DAYS_PER_PERIOD + horizon_days - 1
                ),
                revenue,
            )
        ).alias("after"),
    )
    is_comparable = (col("before") > 0) & (col("after") > 0)
    total_before, total_after = (
        F.sum(when(is_comparable, col(name))) for name in ("before", "after")
    )
    seasonal_factor = coalesce(
        (total_after / horizon_days) / (total_before / _DAYS_PER_PERIOD), lit(1.0)
    )
    # A few years of history reflect noise as much as seasonality, so damp the factor by taking its square root.
    return yearly_df.agg(
        sum_or_zero(when(col("year") == 0, col("before"))) * sqrt(seasonal_factor)
    ).scalar()
