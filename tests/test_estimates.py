"""Compare sketch estimates with exact results on data too large for the sketches to represent exactly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.builders import line, make_raw_df, values
from tests.comparison import connect_duckdb
from tillhouse.operators import estimates
from tillhouse.queries import estimates as queries
from tillhouse.queries.sql_parts import LINE_AMOUNT, DATED_SALES


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def exact(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_distinct_counts_are_within_three_percent(spark, data_dir, exact):
    rows = queries.approx_cardinality(spark, data_dir).collect()
    assert len(rows) == 4
    for column, non_null_rows, estimate in rows:
        [(count, distinct_count)] = exact(
            f"SELECT count({column}), count(DISTINCT {column}) FROM invoice_lines"
        )
        assert non_null_rows == count
        assert estimate == pytest.approx(distinct_count, rel=0.03, abs=2)


def test_blank_strings_are_counted_and_nulls_are_ignored(spark):
    raw_df = make_raw_df(
        spark,
        *[
            line(country=name, customer_id=None)
            for name in ("", " ", "a", "A", "a", None)
        ],
    )
    counts_df = estimates.estimate_distinct_counts(raw_df, ["country", "customer_id"])
    assert values(counts_df, *counts_df.columns) == [
        ("country", 5, 4),
        ("customer_id", 0, 0),
    ]
    frequent_df = estimates.estimate_frequent_values(raw_df, ["country", "customer_id"])
    assert values(frequent_df, "value_text", "count_estimate") == [
        ("", 1),
        (" ", 1),
        ("A", 1),
        ("a", 2),
    ]


def test_percentiles_are_observed_values_within_rank_error_bound(
    spark, data_dir, exact
):
    rows = queries.approx_quartiles(spark, data_dir).collect()
    assert len(rows) == 15
    for measure, expression in (
        ("quantity", "quantity"),
        ("unit_price", "unit_price"),
        ("line_amount", LINE_AMOUNT),
    ):
        exact_rows = exact(
            f"SELECT {expression} AS x FROM invoice_lines WHERE x IS NOT NULL"
        )
        exact_values = np.array([float(value) for (value,) in exact_rows])
        for _, percentile, count, estimate in (
            row for row in rows if row.measure_name == measure
        ):
            assert count == len(exact_values) and estimate in exact_values
            assert (
                np.mean(exact_values < estimate) - 0.001
                <= percentile / 100
                <= np.mean(exact_values <= estimate) + 0.001
            )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    code = (
        when(bucket < 330, -1)
        .when(bucket < 335, -2)
        .when(bucket < 338, -3)
        .otherwise(col("id"))
    )
    frequent_df = estimates.estimate_frequent_values(
        spark.range(500_000).select(code.alias("code")), ["code"]
    )
    assert dict(values(frequent_df, "value_text", "count_estimate")) == pytest.approx(
        {"-1": 165_000, "-2": 2500}, abs=500
    )


def test_rollups_are_within_five_percent(spark, data_dir, exact):
    actual_by_period = {
        (row[0], row[1]): row[2:]
        for row in queries.approx_customer_rollup(spark, data_dir).collect()
    }
    for grain in ("day", "month", "quarter", "year"):
        expected_rows = exact(f"""
            SELECT date_trunc('{grain}', full_date)::DATE, sum(total_amount), count(DISTINCT customer_key),
                   count(DISTINCT invoice_no)
            FROM {DATED_SALES} GROUP BY 1
            """)
        for period_start, expected_revenue, *expected_counts in expected_rows:
            actual_revenue, *actual_counts = actual_by_period.pop((grain, period_start))
            assert actual_revenue == expected_revenue
            assert actual_counts == pytest.approx(expected_counts, rel=0.05, abs=2)
    assert not actual_by_period
