"""Approximate profiling and rollups using fixed-size sketches, for data where exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from tillhouse.functions.money import line_amount, round_money
from tillhouse.operators.frames import aggregate_by_label, explode_records
from tillhouse.star import Star

# A HyperLogLog (HLL) sketch with 2^n registers has a standard error of 1.04 / sqrt(2^n): 0.4% and 0.8% here.
_PROFILE_SKETCH_BITS = 16
_DAILY_SKETCH_BITS = 14

# A frequent-items sketch has a maximum count error of 3.5 / size, as a fraction of the row count: 0.035% here.
_MAX_TRACKED_VALUES = 10_000
_FREQUENCY_ERROR_BOUND = 3.5 / _MAX_TRACKED_VALUES


def estimate_distinct_counts(
    lines: DataFrame,
    columns: Sequence[str] = ("invoice_no", "stock_code", "customer_id", "country"),
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    metrics = {
        name: {
            "non_null_rows": count(name),
            "distinct_estimate": hll_sketch_estimate(
                _hll_sketch(name, _PROFILE_SKETCH_BITS)
            ),
        }
        for name in columns
    }
    return aggregate_by_label(lines, "column_name", metrics)


def estimate_percentiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of quantity, price and line amount. Each estimate is an observed value."""
    measures = {
        "quantity": col("quantity"),
        "unit_price": col("unit_price"),
        "line_amount": line_amount(),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    metrics = {
        name: {
            "value_count": count(name),
            "estimates": percentile_approx(name, fractions, ceil(1 / rank_error)),
        }
        for name in measures
    }
    values = lines.select(
        *[measure.cast("double").alias(name) for name, measure in measures.items()]
    )
    return aggregate_by_label(values, "measure_name", metrics).select(
        "measure_name",
        explode_records(
            {
                "pct_point": percentile,
                "value_count": col("value_count"),
                "estimate": get("estimates", index),
            }
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_frequent_values(
    lines: DataFrame,
    columns: Sequence[str] = ("stock_code", "customer_id", "country"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return every value in at least ``min_share`` of a column's non-null rows. Values just below may also appear."""
    share_threshold = min_share - _FREQUENCY_ERROR_BOUND
    if min_share < 3 * _FREQUENCY_ERROR_BOUND:
        raise ValueError(
            f"The sketch cannot tell shares below {3 * _FREQUENCY_ERROR_BOUND:.5f} from noise"
        )
    top_k = ceil(1 / (share_threshold - _FREQUENCY_ERROR_BOUND))
    return (
        lines.select(*[col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(value, {top_k}, {_MAX_TRACKED_VALUES})").alias("top"),
        )
        .select("column_name", "rows", inline("top"))
        .filter(col("count") >= col("rows") * share_threshold)
        .select(
            "column_name",
            col("item").alias("value_text"),
            col("count").alias("count_estimate"),
        )
    )


def daily_summaries(star: Star) -> DataFrame:
    """Compute exact revenue and HLL sketches of customers and orders (at most 16 KB each) for each day with sales."""
    return star.dated_sales.groupBy("full_date").agg(
        round_money(F.sum("total_amount")).alias("revenue"),
        _hll_sketch("customer_key", _DAILY_SKETCH_BITS).alias("customers"),
        _hll_sketch("invoice_no", _DAILY_SKETCH_BITS).alias("orders"),
    )


def roll_up_daily_summaries(
    summaries: DataFrame, grains: Sequence[str] = ("day", "month", "quarter", "year")
) -> DataFrame:
    """Compute revenue and approximate distinct customers and orders per period, using only the daily summaries."""
    periods = explode_records(
        {
            "grain": grain,
            "period_start": (
                col("full_date") if grain == "day" else trunc("full_date", grain)
            ),
        }
        for grain in grains
    )
    return (
        summaries.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            round_money(F.sum("revenue")).alias("revenue"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def _hll_sketch(column: str, lg_config_k: int) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), lg_config_k)
