"""End-to-end tests that run sixteen sample invoice lines through the pipeline and check hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import CSV_HEADER, values
from tillhouse.operators import reports, validation
from tillhouse.plans.clean_export import CLEANING_REPORT, UNREADABLE_RECORDS
from tillhouse.plans.load import build_warehouse
from tillhouse.sources.warehouse import Warehouse

# Synthetic test data. The last record is intentionally malformed.
EXPORT_CSV = f"""{CSV_HEADER}
1001,10a, christmas bag ,10,12/31/2010 9:00,20.00,1,France
1001,10a, christmas bag ,10,12/31/2010 9:00,20.00,1,France
1002,10A,red mug,10,1/2/2011 10:00,50.00,2,Germany
1003,20,design tin,10,1/2/2011 11:00,50.00,2.0,Austria
1004,30,,1,3/1/2011 12:00,5000.00,3,Atlantis
1005,m,manual,1,3/1/2011 13:00,1.00,4,Unspecified
1005,m,MANUAL,1,3/1/2011 13:00,1.00,4,Unspecified
1005,40,pads,5,3/1/2011 13:00,0.001,4,Unspecified
1006,21,wall clock,1,3/2/2011 9:00,499.60,5,France
C1007,POST,postage,-1,3/2/2011 10:00,0.00,,France
C1008,20,design tin,-1,3/2/2011 10:00,50.00,2,Germany
1009,POST,postage,1,3/2/2011 10:00,18.00,2,Germany
1010,20,design tin,0,3/2/2011 10:00,50.00,2,Germany
1011,20,design tin,,3/2/2011 10:00,50.00,2,Germany
1012,20,design tin,1,3/2/2011 10:00,0.00,2,Germany
c1013,50,plain tin,1,3/2/2011 11:00,199.99,6,France
1014,50,plain tin,two,3/2/2011 11:00,1.00,6,France
"""


@pytest.fixture(scope="module")
def session(spark):
    return spark.newSession()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("worked example")


@pytest.fixture(scope="module", autouse=True)
def load_report(session, folder):
    (folder / "export.csv").write_text(EXPORT_CSV, "latin-1")
    return build_warehouse(
        f"{folder}/export.csv",
        f"{folder}/snapshots",
        Warehouse(session, f"{folder}/warehouse"),
    )


@pytest.fixture(scope="module")
def star(session, folder, load_report):
    return Warehouse(session, f"{folder}/warehouse").current().star()


def test_rejected_lines_are_counted_under_first_failed_rule(session, folder):
    cleaning_release = Warehouse(session, f"{folder}/snapshots").current()
    assert values(
        cleaning_release.read(CLEANING_REPORT), "step", "metric", "row_count", "pct"
    ) == [
        (1, "initial_rows", 16, Decimal(100)),
        (2, "null_customer_id", 1, Decimal("6.25")),
        (3, "cancelled_orders", 1, Decimal("6.25")),
        (4, "non_product_codes", 1, Decimal("6.25")),
        (5, "invalid_quantity", 2, Decimal("12.5")),
        (6, "invalid_price", 1, Decimal("6.25")),
        (7, "duplicates", 1, Decimal("6.25")),
        (8, "total_removed", 7, Decimal("43.75")),
        (9, "final_rows", 9, Decimal("56.25")),
    ]
    assert values(
        cleaning_release.read(UNREADABLE_RECORDS), "line_number", "reason"
    ) == [(18, "bad_quantity")]


def test_load_reconciles_with_source(load_report):
    assert (
        load_report.parsed_lines,
        load_report.cleaned_lines,
        load_report.stored_rows,
    ) == (16, 9, 9)
    assert (
        load_report.source_revenue == load_report.stored_revenue == Decimal("6901.60")
    )
    assert (
        load_report.published
        and load_report.revenue_matches
        and load_report.orphan_rows == 0
    )


def test_segment_thresholds_are_inclusive_and_country_ties_break_alphabetically(star):
    assert values(
        star.customers, "customer_key", "customer_id", "country", "customer_segment"
    ) == [
        (1, 1, "France", "Mid Value"),
        (2, 2, "Austria", "High Value"),
        (3, 3, "Atlantis", "VIP"),
        (4, 4, "Unspecified", "Low Value"),
        (5, 5, "France", "Mid Value"),
        (6, 6, "France", "Low Value"),
    ]


def test_products_use_first_description_and_first_matching_category(star):
    assert values(
        star.products, "product_key", "stock_code", "description", "product_category"
    ) == [
        (1, "10A", "CHRISTMAS BAG", "Bags & Purses"),
        (2, "20", "DESIGN TIN", "Home Decor"),
        (3, "21", "WALL CLOCK", "Home Decor"),
        (4, "30", None, "Uncategorized"),
        (5, "40", "PADS", "General Giftware"),
        (6, "50", "PLAIN TIN", "General Giftware"),
        (7, "M", "MANUAL", "General Giftware"),
    ]
    assert values(validation.find_non_product_codes(star.products), "stock_code") == [
        "M"
    ]


def test_countries_are_mapped_to_regions(star):
    assert values(star.countries, "country_key", "country_name", "region") == [
        (1, "Atlantis", "Other"),
        (2, "Austria", "Western Europe"),
        (3, "France", "Western Europe"),
        (4, "Germany", "Western Europe"),
        (5, "Unspecified", "Unknown"),
    ]


def test_date_dimension_is_contiguous_and_uses_iso_weeks(star):
    assert star.dates.count() == 62
    sunday = star.dates.filter("date_key = 20110102").first()
    assert tuple(sunday) == (
        20110102,
        date(2011, 1, 2),
        2011,
        1,
        1,
        "January",
        52,
        2,
        6,
        "Sunday",
        True,
        False,
    )


def test_price_and_amount_are_rounded_separately(star):
    assert values(
        star.facts.filter("product_key = 5"), "unit_price", "total_amount"
    ) == [(0, Decimal("0.01"))]
    assert values(star.facts, "sales_id") == list(range(1, 10))
    assert star.facts.filter("created_at IS NULL").isEmpty()


def test_growth_skips_months_without_sales(session, star):
    view_df = session.table("vw_monthly_revenue").drop(
        "month_name", "prev_month_revenue"
    )
    assert list(map(tuple, view_df.collect())) == [
        (2010, 12, 200, 1, None, None, 200),
        (2011, 1, 1000, 2, 800, 400, 1000),
        (
            2011,
            3,
            Decimal("5701.60"),
            4,
            Decimal("4701.60"),
            Decimal("470.16"),
            Decimal("6701.60"),
        ),
    ]
    assert values(reports.monthly_revenue(star), "avg_order_value") == [
        200,
        500,
        Decimal("1425.40"),
    ]
    assert values(reports.ytd_revenue(star), "cumulative_revenue") == [200, 1000, 6702]


def test_rank_ties_depend_on_revenue_rounding(star):
    category_filter = "product_category = 'Home Decor'"
    assert values(
        reports.product_category_rank(star).filter(category_filter), "category_rank"
    ) == [1, 1]
    assert values(
        reports.top_products_per_category(star).filter(category_filter), "category_rank"
    ) == [1, 2]


def test_customer_view_groups_by_country_and_averages_line_amounts(session):
    view_df = session.table("vw_customer_summary")
    assert values(view_df, "customer_id") == [1, 2, 2, 3, 4, 5, 6]
    metrics = values(
        view_df.filter("customer_id = 4"),
        "total_orders",
        "total_revenue",
        "avg_order_value",
    )
    assert metrics == [(1, Decimal("2.01"), Decimal("0.67"))]
