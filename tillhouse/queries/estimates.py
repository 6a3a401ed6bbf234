"""Approximate queries computed from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import estimates
from tillhouse.sources.tables import read_raw_lines, read_stored_star
from tillhouse.sources.warehouse import Warehouse


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct invoices, products, customers and countries in the typed export."""
    return estimates.estimate_distinct_counts(read_raw_lines(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of quantity, price and line amount."""
    return estimates.estimate_percentiles(read_raw_lines(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typed export's most frequent products, customers and countries to detect skew before loading."""
    return estimates.estimate_frequent_values(read_raw_lines(spark, data_dir))


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store compact daily summaries and roll them up to estimate customer and order counts for longer periods."""
    summaries_df = estimates.daily_summaries(read_stored_star(spark, data_dir))
    return estimates.roll_up_daily_summaries(
        Warehouse.in_scratch(spark).store("daily_summaries", summaries_df)
    )
