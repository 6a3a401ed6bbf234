"""Incrementally refresh the materialized monthly revenue table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.reports import monthly_revenue
from tillhouse.sources.warehouse import CHANGED_DAYS, PartitionSpec, Warehouse

MONTHLY_REVENUE = "monthly_revenue"
_MONTHLY_LAYOUT = PartitionSpec("summary_month", "year * 100 + month")


def refresh_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Create or refresh the monthly revenue table, partitioned by month.

    Merges record the days they change, so only the affected months are recomputed. Any other change to the fact table
    triggers a full refresh. Returns each month's current and previous totals, and whether it was ``restated``.
    """
    txn = warehouse.draft()
    star = txn.star()
    fact_stats = txn.figures("fact_sales")
    before_df = (
        txn.read(MONTHLY_REVENUE)
        if MONTHLY_REVENUE in txn.tables
        else monthly_revenue(star).limit(0)
    )
    if CHANGED_DAYS in fact_stats:
        # Safe to collect: the date dimension has only one row per day.
        month_by_date_key = dict(
            star.dates.selectExpr("date_key", _MONTHLY_LAYOUT.expression).collect()
        )
        changed_months = {
            month_by_date_key[date_key]
            for date_key in fact_stats[CHANGED_DAYS]
            if date_key in month_by_date_key
        }
        facts_df = txn.facts_of_days(
            [
                date_key
                for date_key, month in month_by_date_key.items()
                if month in changed_months
            ]
        )
        txn.replace_parts(
            MONTHLY_REVENUE,
            monthly_revenue(star.with_tables(fact_sales=facts_df)),
            _MONTHLY_LAYOUT,
            changed_months,
        )
    else:
        txn.replace(MONTHLY_REVENUE, monthly_revenue(star), _MONTHLY_LAYOUT)
    fact_stats[CHANGED_DAYS] = []
    return _flag_restatements(before_df, txn.publish().read(MONTHLY_REVENUE))


def _flag_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    join_keys = ["year", "month"]
    previous_df = before_df.select(*join_keys, "revenue", "orders").toDF(
        *join_keys, "previous_revenue", "previous_orders"
    )
    is_restated = (col("revenue") != col("previous_revenue")) | (
        col("orders") != col("previous_orders")
    )
    joined_df = (
        after_df.select(*join_keys, "revenue", "orders")
        .join(previous_df, join_keys, "full")
        .fillna(0)
    )
    return joined_df.withColumn("restated", is_restated).orderBy(*join_keys)
