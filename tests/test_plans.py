"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, when

from tests.builders import create_shuffling_session
from tests.comparison import collect_spark_result, written_plans
from tillhouse.operators.frames import null_safe_join, salted_join
from tillhouse.queries import all_queries


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    queries = all_queries()
    return (
        lambda name: queries[name](session, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_cleaning_pushes_down_filters_and_shuffles_once(plan_of):
    plan = plan_of("clean_transactions")
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(customer_id\).*GreaterThan\(quantity,0\)", plan
    )


def test_invoice_filter_is_pushed_down(plan_of):
    assert "EqualTo(invoice_no,581483)" in plan_of("invoice_drilldown")


@pytest.mark.parametrize(
    "name",
    ["mom_growth", "ytd_revenue", "product_category_rank", "top_products_per_category"],
)
def test_reports_without_order_counts_prune_invoice_column(plan_of, name):
    assert "invoice_no" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["top_products_per_category", "top_customers_per_segment"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "vw_product_performance",
        "vw_customer_summary",
        "product_category_rank",
        "rfm_scores",
    ],
)
def test_full_rankings_partition_windows_by_band(plan_of, name):
    windows = re.findall(r"Window \[.*", plan_of(name))
    assert windows and all("_band" in window for window in windows)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("vw_product_performance", "total_amount"),
        ("vw_customer_summary", "total_amount"),
        ("product_category_rank", "total_amount"),
        ("profile_summary", ""),
    ],
)
@pytest.mark.parametrize("broadcasts", [True, False])
def test_large_table_is_scanned_once(
    spark, scattered, data_root, name, column, broadcasts
):
    result_df = all_queries()[name](
        spark if broadcasts else scattered, f"{data_root}/sf0.001"
    )
    final_plan = collect_spark_result(result_df).plan.partition("== Initial Plan ==")[0]
    assert len(re.findall(rf"FileScan parquet \[[^]]*{column}", final_plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "price_outliers",
        "returns_table",
        "merge_fact_deliveries",
        "refresh_monthly_revenue",
    ],
)
def test_raw_rows_are_joined_on_salted_keys(scattered, data_root, name):
    with written_plans() as plans:
        result = collect_spark_result(
            all_queries()[name](scattered, f"{data_root}/sf0.001")
        )
    assert re.search(r"Join \[.*_salt", "".join([result.plan, *plans[scattered]]))


@pytest.mark.parametrize(
    ("how", "expected"), [("inner", 2000), ("left", 3000), ("left_semi", 2000)]
)
def test_salted_join_distributes_hot_key_below_aqe_skew_threshold(spark, how, expected):
    session = create_shuffling_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "24")
    skewed_df = session.range(3000).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    lookup_df = skewed_df.filter("id % 3 < 2").select("key").distinct()
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, spread_by="id")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected and max(partition_sizes) < 250


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, how):
    session = create_shuffling_session(spark)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 50 == 0, col("id")).otherwise(0)
    )
    counts_df = skewed_df.groupBy("key").count()
    assert (
        "skew=true"
        in collect_spark_result(
            null_safe_join(skewed_df, counts_df, ["key"], how)
            .groupBy("key")
            .agg(F.max(struct("*")))
        ).plan
    )


def test_full_load_writes_numbered_facts_without_extra_shuffle(spark, data_root):
    with written_plans() as plans:
        all_queries()["load_fact_job"](spark, f"{data_root}/sf0.001")
    (fact_plan,) = [plan for plan in plans[spark] if "AS sales_month" in plan]
    assert "Exchange" not in fact_plan and re.search(
        r"Sort \[sales_month.*date_key.*invoice_no", fact_plan
    )
