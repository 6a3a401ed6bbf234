"""Customer analytics: cohort retention, RFM scores and segment migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    first,
    isnull,
    months_between,
    trunc,
    when,
)

from tillhouse.functions.labels import customer_segment
from tillhouse.functions.money import round_money, rounded_percentage, sum_or_zero
from tillhouse.operators.frames import explode_records
from tillhouse.operators.ranking import RankSpec, with_ranks
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star

INACTIVE_SEGMENT = "Inactive"


def get_customer_sales(star: Star) -> DataFrame:
    """Return the dated sales with a non-null customer key."""
    return star.dated_sales.filter(col("customer_key").isNotNull())


def cohort_retention(star: Star) -> DataFrame:
    """Compute active customers, revenue and retention for each monthly cohort, by months since first purchase."""
    first_month = F.min("first_day").over(Window.partitionBy("customer_key"))
    months_since = (
        months_between("first_day", "cohort_month").cast("int").alias("months_since")
    )
    active_customers = col("active_customers")
    cohort_size = first(active_customers).over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        get_customer_sales(star)
        .groupBy("customer_key", trunc("full_date", "month").alias("first_day"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            round_money(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            active_customers,
            "revenue",
        )
        .withColumn(
            "retention_pct", rounded_percentage(active_customers, col("cohort_size"))
        )
    )


def rfm_measures(star: Star) -> DataFrame:
    """Compute each customer's recency (days from last sale to the last calendar date), order count and spend."""
    calendar_end = star.dates.agg(F.max("full_date")).scalar()
    return (
        get_customer_sales(star)
        .groupBy("customer_key")
        .agg(
            F.max("full_date").alias("last_day"),
            count_distinct("invoice_no").alias("frequency"),
            round_money(F.sum("total_amount")).alias("monetary"),
        )
        .select(
            "customer_key",
            datediff(calendar_end, "last_day").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def rfm_scores(star: Star, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend from 1 to ``num_buckets`` by the share of customers ranked strictly worse."""
    measures = materialize(rfm_measures(star), "rfm-measures")
    customer_count = max(measures.count(), 1)
    rank_specs = {
        "r_score": RankSpec("recency_days"),
        "f_score": RankSpec("-frequency"),
        "m_score": RankSpec("-monetary"),
    }
    scores = {
        name: expr(
            f"CAST(1 + {num_buckets} * ({name} - 1) DIV {customer_count} AS INT)"
        )
        for name in rank_specs
    }
    return with_ranks(measures, **rank_specs).withColumns(scores)


def segment_migration(star: Star, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Count customers per segment transition between consecutive calendar years, using only each year's own spend."""
    year, spend = col("year"), col("spend")
    years = star.dates.select(year).distinct()
    comparable_years = years.intersect(years.select(year + 1))
    current_and_prior_spend = explode_records(
        [
            {"year": year, "before": None, "after": spend},
            {"year": year + 1, "before": spend, "after": None},
        ]
    )

    def segment_or_inactive(spend_col: str) -> Column:
        return when(isnull(spend_col), INACTIVE_SEGMENT).otherwise(
            customer_segment(col(spend_col), rules)
        )

    return (
        get_customer_sales(star)
        .groupBy("customer_key", year)
        .agg(F.sum("total_amount").alias("spend"))
        .select("customer_key", current_and_prior_spend)
        .groupBy("customer_key", year)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .groupBy(
            year,
            segment_or_inactive("before").alias("from_segment"),
            segment_or_inactive("after").alias("to_segment"),
        )
        .agg(
            count("*").alias("customers"),
            round_money(sum_or_zero("before")).alias("previous_revenue"),
            round_money(sum_or_zero("after")).alias("revenue"),
        )
        .join(comparable_years, "year", "left_semi")
    )
