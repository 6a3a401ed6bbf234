"""Daily KPIs for dashboards, with an exact rolling count of distinct customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    date_add,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from tillhouse.functions.money import round_money, sum_or_zero
from tillhouse.operators.customers import get_customer_sales
from tillhouse.operators.frames import explode_records, union_by_name
from tillhouse.star import Star

_ACTIVE_WINDOW_DAYS = 28
_YOY_OFFSET_DAYS = 364


def rolling_daily_kpis(star: Star) -> DataFrame:
    """Compute revenue, orders, trailing totals, active customers and prior-year revenue for every calendar day.

    The final windows are unpartitioned, but their input is only one row per day.
    """
    calendar_days = star.dates.select("full_date", lit(True).alias("in_calendar"))
    daily_sales = star.dated_sales.groupBy("full_date").agg(
        F.sum("total_amount").alias("revenue"),
        count_distinct("invoice_no").alias("orders"),
    )
    daily_totals = (
        union_by_name(
            [calendar_days, daily_sales, _compute_active_customer_deltas(star)]
        )
        .groupBy("full_date")
        .agg(
            bool_or("in_calendar").alias("in_calendar"),
            when(bool_or("in_calendar"), round_money(sum_or_zero("revenue"))).alias(
                "revenue"
            ),
            sum_or_zero("orders").alias("orders"),
            sum_or_zero("change").alias("change"),
        )
    )
    date_window = Window.orderBy(unix_date("full_date"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return round_money(
            F.sum("revenue").over(date_window.rangeBetween(start_offset, end_offset))
        )

    metrics = {
        "revenue_7d": sum_revenue_between(-6, 0),
        "revenue_28d": sum_revenue_between(-27, 0),
        "customers_28d": F.sum("change").over(date_window),
        "revenue_last_year": sum_revenue_between(-_YOY_OFFSET_DAYS, -_YOY_OFFSET_DAYS),
    }
    return (
        daily_totals.withColumns(metrics)
        .filter("in_calendar")
        .drop("in_calendar", "change")
    )


def _compute_active_customer_deltas(star: Star) -> DataFrame:
    """Emit +1 on each customer's purchase dates, and -1 at window expiry or their next purchase, whichever is first."""
    day = col("full_date")
    next_purchase = lead(day).over(Window.partitionBy("customer_key").orderBy(day))
    return (
        get_customer_sales(star)
        .select("customer_key", day)
        .distinct()
        .withColumn("until", least(next_purchase, date_add(day, _ACTIVE_WINDOW_DAYS)))
        .select(
            explode_records(
                [
                    {"full_date": day, "change": 1},
                    {"full_date": col("until"), "change": -1},
                ]
            )
        )
    )
