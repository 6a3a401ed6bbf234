"""Exact data profiling of raw lines before cleaning: row counts, nulls, distributions and anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    length,
    lit,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.dates import invoice_day, seconds_between
from tillhouse.functions.labels import is_cancellation
from tillhouse.functions.money import percentage, percentage_of_rows, sum_or_zero
from tillhouse.operators.copies import aggregate_duplicates
from tillhouse.operators.frames import aggregate_by_label
from tillhouse.operators.ordering import exact_quantiles, with_step_value
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schemas import EXPORT_COLUMNS

NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_id")
_SECONDS_PER_DAY = 86_400


def preview(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` lines in export order."""
    return lines.orderBy("source_order").limit(count)


def column_profile(
    lines: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return the data type, null counts and maximum string length of each column."""
    dtypes = dict(lines.dtypes)
    row_count = F.count("*")
    return aggregate_by_label(
        lines,
        "column_name",
        {
            name: {
                "ordinal": lit(ordinal),
                "data_type": lit(dtypes[name]),
                "total_rows": row_count,
                "non_null_rows": F.count(name),
                "null_rows": row_count - F.count(name),
                "null_pct": percentage(
                    row_count - F.count(name), greatest(row_count, lit(1))
                ),
                "max_length": (
                    F.max(length(name))
                    if dtypes[name] == "string"
                    else lit(None).cast("int")
                ),
            }
            for ordinal, name in enumerate(columns, 1)
        },
    )


def numeric_profile(
    lines: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact interpolated quartiles of each column."""
    numeric_cols = {name: col(name).cast("double") for name in columns}
    stats_df = aggregate_by_label(
        lines,
        "column_name",
        {
            name: {
                "value_count": F.count(value),
                "mean_value": avg(value),
                "std_dev": stddev_samp(value),
                "min_value": F.min(value),
                "max_value": F.max(value),
            }
            for name, value in numeric_cols.items()
        },
    )
    unpivoted_df = lines.select(*numeric_cols.values()).unpivot(
        [], list(columns), "column_name", "value"
    )
    quartiles_df = exact_quantiles(
        unpivoted_df, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return stats_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def cardinality(lines: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of customers, products, invoices and countries."""
    return lines.agg(*_distinct_count_exprs())


def top_values(lines: DataFrame, column: str = "country", count: int = 10) -> DataFrame:
    """Return a column's most frequent values, with their share of the non-null rows."""
    value_counts_df = (
        lines.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("line_count"))
    )
    total_count = value_counts_df.agg(F.sum("line_count")).scalar()
    sort_cols = [desc("line_count"), column]
    return (
        value_counts_df.orderBy(*sort_cols)
        .limit(count)
        .select(
            column,
            row_number().over(Window.orderBy(*sort_cols)).alias("place"),
            "line_count",
            percentage(col("line_count"), total_count).alias("share_pct"),
        )
    )


def anomalies(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return the count and percentage of lines with each anomaly. A line can count towards several anomalies."""
    counts = {
        name: count_if(condition)
        for name, condition in _anomaly_conditions(rules).items()
    }
    metrics = {
        name: {"line_count": count, "pct": percentage_of_rows(count, F.count("*"))}
        for name, count in counts.items()
    }
    return aggregate_by_label(lines, "anomaly", metrics)


def duplicates(lines: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Return one row with the number of duplicate lines, excluding first occurrences."""
    return _count_line_occurrences(lines, columns).agg(
        sum_or_zero(col("count") - 1).alias("duplicate_rows")
    )


def date_span(lines: DataFrame, column: str = "invoice_date") -> DataFrame:
    """Return one row with the earliest and latest timestamps and the number of full 24-hour periods between them."""
    return lines.agg(*_time_span_exprs(column))


def count_lines_per_day(lines: DataFrame) -> DataFrame:
    """Count lines per invoice day. Days without lines are omitted."""
    dated_df = lines.filter(col("invoice_date").isNotNull())
    return dated_df.groupBy(invoice_day().alias("invoice_day")).agg(
        F.count("*").alias("line_count")
    )


def max_length(lines: DataFrame, column: str = "description") -> DataFrame:
    """Return one row with a column's maximum string length, for sizing the warehouse column."""
    return lines.agg(F.max(length(column)).alias("max_length"))


def summary(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the export's size, nulls, anomalies, duplicates, distinct counts and time span.

    Lines are deduplicated once, and every metric is computed from the distinct lines, weighted by occurrence count.
    """

    def count_lines_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    row_count = sum_or_zero("count")
    null_customers = count_lines_where(isnull("customer_id"))
    null_descriptions = count_lines_where(isnull("description"))
    conditions = _anomaly_conditions(rules)
    metrics = {
        "total_rows": row_count,
        "total_columns": lit(len(EXPORT_COLUMNS)),
        "null_customers": null_customers,
        "null_customers_pct": percentage_of_rows(
            null_customers, row_count, "decimal(4,1)"
        ),
        "null_descriptions": null_descriptions,
        "null_descriptions_pct": percentage_of_rows(
            null_descriptions, row_count, "decimal(4,1)"
        ),
        "negative_quantities": count_lines_where(conditions["negative_quantity"]),
        "invalid_prices": count_lines_where(conditions["invalid_price"]),
        "cancelled_lines": count_lines_where(conditions["cancelled"]),
        "duplicate_rows": row_count - F.count("*"),
    }
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    deduplicated_df = _count_line_occurrences(lines, EXPORT_COLUMNS).select(
        "line.*", "count"
    )
    return deduplicated_df.agg(
        *metric_exprs, *_distinct_count_exprs(), *_time_span_exprs("invoice_date")
    )


def profile_late_arrivals(lines: DataFrame) -> DataFrame:
    """Count lines by how many days they lag the high-water mark, the latest invoice day exported so far.

    The high-water mark never decreases and only advances on the first line of a day. One row per calendar
    day is therefore enough to compute it, and the lines themselves need no sort or shuffle.
    """
    dated_df = lines.filter(col("invoice_date").isNotNull()).withColumn(
        "day", unix_date(invoice_day())
    )
    first_position_by_day = dict(
        dated_df.groupBy("day").agg(F.min("source_order")).collect()
    )
    days = sorted(first_position_by_day, key=first_position_by_day.get)
    high_water_marks = {
        first_position_by_day[day]: day
        for day, latest in zip(days, accumulate(days, max))
        if day == latest
    }

    lateness_counts_df = (
        with_step_value(dated_df, "source_order", high_water_marks, "latest_day")
        .groupBy((col("latest_day") - col("day")).cast("int").alias("days_late"))
        .agg(F.count("*").alias("line_count"))
    )
    cumulative_count = F.sum("line_count").over(Window.orderBy("days_late"))
    total_count = F.sum("line_count").over(Window.partitionBy())
    return lateness_counts_df.withColumn(
        "cumulative_pct", percentage(cumulative_count, total_count)
    ).orderBy("days_late")


def _count_line_occurrences(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate_duplicates(
        lines.select(struct(*columns).alias("line")), [F.count("*").alias("count")]
    )


def _distinct_count_exprs() -> list[Column]:
    entity_columns = {
        "customers": "customer_id",
        "products": "stock_code",
        "invoices": "invoice_no",
        "countries": "country",
    }
    return [
        count_distinct(column).alias(f"unique_{name}")
        for name, column in entity_columns.items()
    ]


def _time_span_exprs(column: str) -> list[Column]:
    first, last = F.min(column), F.max(column)
    days = (seconds_between(first, last) / _SECONDS_PER_DAY).cast("int")
    return [first.alias("first_time"), last.alias("last_time"), days.alias("span_days")]


def _anomaly_conditions(rules: BusinessRules) -> dict[str, Column]:
    return {
        "negative_quantity": col("quantity") < 0,
        "cancelled": is_cancellation(rules),
        "invalid_price": col("unit_price") <= 0,
    }
