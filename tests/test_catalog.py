from __future__ import annotations

import re

from tests.builders import make_fact, make_star, values
from tests.comparison import collect_spark_result
from tillhouse.operators.views import REPORT_VIEWS
from tillhouse.plans import load
from tillhouse.sources import catalog


def test_database_views_reflect_table_changes(spark, tmp_path):
    location = str(tmp_path / "the shop's tables")
    catalog.create_star_schema(spark, "shop", location)
    catalog.publish_database_views(spark, "shop")
    assert spark.table("shop.vw_monthly_revenue").isEmpty()

    catalog.insert_star(spark, "shop", make_star(spark, [make_fact()]))
    assert [spark.table(f"shop.{view}").count() for view in REPORT_VIEWS] == [
        1,
        1,
        1,
        1,
    ]

    catalog.create_star_schema(spark, "shop", location)
    assert spark.table("shop.vw_monthly_revenue").isEmpty()


def test_session_views_reflect_latest_registered_star_schema(spark):
    session = spark.newSession()
    catalog.register_star_temp_views(make_star(session, [make_fact()]))
    catalog.publish_session_views(session)
    assert values(session.table("vw_country_revenue"), "revenue") == [2]
    catalog.register_star_temp_views(make_star(session, [make_fact(), make_fact()]))
    assert values(session.table("vw_country_revenue"), "revenue") == [4]


def test_views_compute_ranks_only_when_rank_columns_are_selected(spark, warehouse):
    products = [
        {"stock_code": "10"},
        {"stock_code": "11"},
        {"stock_code": "12", "product_category": "Mugs"},
    ]
    facts = [make_fact(product_key=key) for key in (1, 2, 2, 3)]
    load.import_star(make_star(spark, facts, dim_product=products), warehouse).attach(
        "ranked"
    )
    plan = collect_spark_result(
        catalog.compute_table_and_view_totals(spark, "ranked")
    ).plan.partition("== Initial Plan ==")[0]
    assert (
        "_band" not in plan
        and len(re.findall(r"FileScan parquet \[[^]]*total_amount", plan)) == 9
    )
    ranks = values(
        spark.table("ranked.vw_product_performance"),
        "stock_code",
        "category_rank",
        "overall_rank",
    )
    assert ranks == [("10", 2, 2), ("11", 1, 1), ("12", 1, 2)]
