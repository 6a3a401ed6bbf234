"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from inspect import getmodule

import pytest

from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.builders import create_shuffling_session
from tests.comparison import (
    QueryResult,
    assert_same_rows,
    collect_spark_result,
    run_duckdb_query,
    written_plans,
)
from tillhouse.queries import all_queries

QUERIES = all_queries()
REFERENCE_SQL = {
    name: getattr(getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

# Reports with a guaranteed row order, mapped to the columns used to verify that order.
SORT_COLUMNS = {
    "monthly_revenue": ("year", "month"),
    "raw_to_monthly_revenue": ("year", "month"),
    "mom_growth": ("year", "month"),
    "ytd_revenue": ("year", "month"),
    "vw_monthly_revenue": ("year", "month"),
    "country_revenue": ("revenue",),
    "vw_country_revenue": ("revenue",),
    "top_countries": ("country_name", "region"),
    "top_products": ("revenue", "stock_code"),
    "top_ranked_products": ("overall_rank", "stock_code"),
    "top_ranked_customers": ("overall_rank", "customer_id"),
    "product_category_rank": ("product_category", "category_rank"),
    "top_products_per_category": ("product_category", "category_rank"),
    "top_customers_per_segment": ("customer_segment", "segment_rank"),
    "profile_preview": ("source_order",),
    "profile_top_values": ("place",),
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data(request, data_root, tmp_path_factory) -> tuple[str, str]:
    if request.param == "sample":
        return request.param, f"{data_root}/sf0.001"
    write_tables = (
        write_awkward_tables if request.param == "awkward" else write_empty_tables
    )
    return request.param, write_tables(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def running(request, spark, data):
    """Yield a future per selected query. Queries run concurrently because each leaves most cores idle on small data."""
    dataset_name, data_dir = data

    def run_query(name: str) -> QueryResult:
        session = (
            create_shuffling_session(spark)
            if dataset_name == "awkward"
            else spark.newSession()
        )
        result = collect_spark_result(QUERIES[name](session, data_dir))
        return replace(result, plan="".join([result.plan, *plans.pop(session, [])]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    with written_plans() as plans:
        pool = ThreadPoolExecutor(4)
        yield {
            case["name"]: pool.submit(run_query, case["name"])
            for case in cases
            if case["data"] == dataset_name
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, data, running):
    result = running[name].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in result.plan
    if REFERENCE_SQL[name] is None:
        return

    expected = run_duckdb_query(REFERENCE_SQL[name], data[1])
    assert result.types == expected.types
    assert_same_rows(result.rows, expected.rows)
    for column in SORT_COLUMNS.get(name, ()):
        assert result.column(column) == expected.column(column)
