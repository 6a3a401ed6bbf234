"""Data quality checks for errors that the cleaning rules do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, upper

from tillhouse.functions.dates import invoice_day
from tillhouse.functions.text import strip
from tillhouse.operators.cleaning import clean_transactions, filter_valid_lines
from tillhouse.operators.frames import salted_join
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schemas import EXPORT_COLUMNS
from tillhouse.sources.scratch import materialize


def find_inconsistent_invoices(cleaned_df: DataFrame) -> DataFrame:
    """Return invoices with more than one customer, country or date. Reports count these more than once."""
    headers_df = (
        cleaned_df.filter(col("invoice_no").isNotNull())
        .groupBy(
            "invoice_no",
            "customer_id",
            strip("country").alias("country"),
            invoice_day().alias("day"),
        )
        .count()
    )
    return (
        headers_df.groupBy("invoice_no")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("country").alias("countries"),
            count_distinct("day").alias("days"),
        )
        .filter(greatest("customers", "countries", "days") > 1)
    )


def price_outliers(
    lines: DataFrame, factor: int = 10, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned lines priced at least ``factor`` times above or below their product's exact median price."""
    valid_df = filter_valid_lines(lines, rules).filter(col("stock_code").isNotNull())
    medians_df = exact_quantiles(
        clean_transactions(valid_df, rules),
        ["stock_code"],
        "unit_price",
        {"median_price": 0.5},
        interpolate=False,
    )
    medians_df = materialize(
        medians_df.withColumnRenamed("stock_code", "product"), "median-prices"
    )
    price = col("unit_price")
    median = col("median_price")
    keyed_df = valid_df.withColumn("product", upper("stock_code"))
    # Deduplicate after the outlier filter, when few rows are left to shuffle.
    return (
        salted_join(keyed_df, medians_df, ["product"], spread_by="source_order")
        .filter((price >= median * factor) | (price * factor <= median))
        .groupBy(*EXPORT_COLUMNS, "product", median)
        .agg(F.min("source_order").alias("source_order"))
        .select(
            "source_order",
            "invoice_no",
            col("product").alias("stock_code"),
            price,
            median,
        )
    )
