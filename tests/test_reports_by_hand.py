"""Test top-N reports, validation checks and analytics on small star schemas against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    make_date_rows,
    make_delivered_df,
    make_fact,
    line,
    make_star,
    values,
)
from tests.comparison import assert_same_rows
from tillhouse.operators import (
    customers,
    daily,
    deliveries,
    products,
    reports,
    validation,
)


def make_sale(amount: int | str, **columns):
    return make_fact(
        **{"total_amount": Decimal(amount), "unit_price": Decimal(amount), **columns}
    )


def test_top_products_merge_duplicates_and_break_ties_by_code_nulls_last(spark):
    catalogue = [
        ("B", "Mugs"),
        (None, "Mugs"),
        ("A", None),
        ("C", "Mugs"),
        ("C", "Mugs"),
    ]
    facts = [make_sale(5, product_key=key) for key in (1, 2, 3)]
    facts += [
        make_sale(3, product_key=4),
        make_sale(3, product_key=5),
        make_sale(99, product_key=9),
        make_sale(99, is_return=None),
    ]
    product_rows = [
        {"stock_code": code, "product_category": category}
        for code, category in catalogue
    ]
    star = make_star(spark, facts, dim_product=product_rows)
    top_df = reports.top_products(star, 3).select(
        "stock_code", "orders", "units_sold", "revenue"
    )
    assert top_df.collect() == [("C", 1, 2, 6), ("A", 1, 1, 5), ("B", 1, 1, 5)]
    ranked_df = reports.top_ranked_products(star, 3).select(
        "stock_code", "category_rank", "overall_rank"
    )
    assert ranked_df.collect() == [("C", 1, 1), ("A", 1, 2), ("B", 2, 2)]


def test_top_countries_include_null_country_name(spark):
    facts = [
        make_sale(9, country_key=3),
        make_sale(4),
        make_sale(1, invoice_no="2", customer_key=None),
        make_sale(5, country_key=2),
    ]
    star = make_star(
        spark,
        facts,
        dim_country=[{"country_name": name} for name in ("Chile", "Peru", None)],
    )
    assert reports.top_countries(star, 2).collect() == [
        (None, None, 9, 1, 1, 9),
        ("Chile", None, 5, 2, 1, 2.5),
    ]


def test_top_customers_are_grouped_by_country_and_share_ranks_only_in_view(spark):
    segments = {20: "A", 10: "A", 30: None}
    customer_rows = [
        {"customer_id": customer_id, "customer_segment": segment}
        for customer_id, segment in segments.items()
    ]
    facts = [
        make_sale(1),
        make_sale(4),
        make_sale(2, country_key=2),
        make_sale(5, customer_key=2),
        make_sale(3, customer_key=3),
    ]
    country_rows = [{"country_name": "Chile"}, {"country_name": "Peru"}]
    star = make_star(spark, facts, dim_customer=customer_rows, dim_country=country_rows)
    per_segment_df = reports.top_customers_per_segment(star, 2)
    assert values(per_segment_df, "customer_id", "avg_order_value", "segment_rank") == [
        (10, 5, 1),
        (20, Decimal("2.5"), 2),
        (30, 3, 1),
    ]
    ranked_df = reports.top_ranked_customers(star, 4).select(
        "customer_id", "country_name", "segment_rank", "overall_rank"
    )
    assert ranked_df.collect() == [
        (10, "Chile", 1, 1),
        (20, "Chile", 1, 1),
        (30, "Chile", 1, 3),
        (20, "Peru", 3, 4),
    ]


def test_sanity_metrics_include_returns_and_orphaned_facts(spark):
    facts = [
        make_sale(5),
        make_sale(-2, is_return=True, customer_key=9, date_key=19990101),
        make_sale(1, customer_key=None),
    ]
    assert validation.compute_fact_sanity_metrics(
        make_star(spark, facts).facts
    ).collect() == [(4, 2, 19990101, 20240115)]


def test_revenue_reconciliation_requires_difference_below_one_basis_point(spark):
    facts = [
        make_sale(1000, total_amount=Decimal("1000.09")),
        make_sale(1000, total_amount=Decimal("1000.10"), date_key=20240215),
        make_sale(0, date_key=1),
    ]
    result_df = validation.reconcile_revenue(make_star(spark, facts)).select(
        "month", "diff_pct", "passed"
    )
    assert_same_rows(
        result_df.collect(), [(None, None, True), (1, 0.009, True), (2, 0.01, False)]
    )


def test_resent_invoice_reconciliation_uses_latest_delivery_and_excludes_returns(spark):
    older = datetime(2024, 4, 1)
    newer = datetime(2024, 4, 2)
    facts = [
        make_fact(),
        make_sale(-2, is_return=True),
        make_fact(invoice_no="voided"),
        make_fact(invoice_no="not resent"),
    ]
    lines = [
        line(delivered_at=older, quantity=9),
        line(delivered_at=newer),
        line(delivered_at=newer, invoice_no="voided", quantity=0),
        line(delivered_at=newer, invoice_no="new"),
    ]
    result_df = deliveries.reconcile_resent_invoices(
        make_delivered_df(spark, *lines), make_star(spark, facts).facts
    )
    assert sorted(result_df.collect()) == [
        ("1001", 1, 1, 2, 2, True, True),
        ("voided", 0, 1, 0, 2, False, False),
    ]


def test_cohort_retention_uses_calendar_months(spark):
    facts = [
        make_sale(1, customer_key=key, date_key=20240131) for key in (1, 2, 3, None)
    ]
    facts += [
        make_sale(7, date_key=20240201),
        make_sale(1, date_key=20240229),
        make_sale(4, customer_key=4, date_key=20240301),
    ]
    assert sorted(customers.cohort_retention(make_star(spark, facts)).collect()) == [
        (date(2024, 1, 1), 0, 3, 3, 3, 100),
        (date(2024, 1, 1), 1, 3, 1, 8, Decimal("33.33")),
        (date(2024, 3, 1), 0, 1, 1, 4, 100),
    ]


def test_rfm_scores_use_share_of_strictly_lower_ranked_customers(spark):
    facts = [
        make_sale(10, date_key=20240331),
        make_sale(10, date_key=20240101, invoice_no="2"),
        make_sale(5, customer_key=2, date_key=20240321),
        make_sale(5, customer_key=3, date_key=20240301),
        make_sale(6, customer_key=4, date_key=20240321),
    ]
    assert sorted(customers.rfm_scores(make_star(spark, facts)).collect()) == [
        (1, 0, 2, 20, 4, 4, 4),
        (2, 10, 1, 5, 2, 1, 1),
        (3, 30, 1, 5, 1, 1, 1),
        (4, 10, 1, 6, 2, 1, 3),
    ]


def test_segment_migration_uses_annual_spend(spark):
    last_year = {"date_key": 20231231}
    facts = [
        make_sale(5000, **last_year),
        make_sale(200),
        make_sale(0, customer_key=2, **last_year),
        make_sale("999.99", customer_key=3),
    ]
    star = make_star(
        spark, facts, dim_date=make_date_rows(date(2023, 12, 31), date(2024, 1, 31))
    )
    assert sorted(customers.segment_migration(star).collect()) == [
        (2024, "Inactive", "Mid Value", 1, 0, Decimal("999.99")),
        (2024, "Low Value", "Inactive", 1, 0, 0),
        (2024, "VIP", "Mid Value", 1, 5000, 200),
    ]


def test_abc_class_upper_bounds_are_inclusive(spark):
    facts = [
        make_sale(amount, product_key=key)
        for key, amount in enumerate((15, 50, 15, 15, 5, 0), 1)
    ]
    abc_df = products.product_abc(make_star(spark, facts, dim_product=[{}] * 6))
    assert values(abc_df, "place", "product_key", "cumulative_pct", "abc_class") == [
        (1, 2, 50, "A"),
        (2, 1, 65, "A"),
        (3, 3, 80, "A"),
        (4, 4, 95, "B"),
        (5, 5, 100, "C"),
    ]


def test_net_revenue_reranks_products_and_includes_returns_without_sales(spark):
    facts = [
        make_sale(9),
        make_sale(-6, is_return=True),
        make_sale(50, is_return=None),
        make_sale(5, product_key=2),
    ]
    facts += [make_sale(-1, product_key=3, is_return=True)]
    net_revenue_df = products.net_product_revenue(
        make_star(spark, facts, dim_product=[{}] * 3)
    ).drop("stock_code")
    assert sorted(net_revenue_df.collect()) == [
        (1, 9, 6, 3, Decimal("66.67"), 1, 2),
        (2, 5, 0, 5, 0, 2, 1),
        (3, 0, 1, -1, None, 3, 3),
    ]


def test_rolling_kpis_use_7_and_28_day_windows_and_364_day_lag(spark):
    facts = [
        make_sale(10, date_key=20240101),
        make_sale(1, date_key=20240102, customer_key=2),
        make_sale(2, date_key=20240103),
    ]
    kpis_df = daily.rolling_daily_kpis(
        make_star(
            spark, facts, dim_date=make_date_rows(date(2024, 1, 1), date(2024, 12, 31))
        )
    )
    kpis_by_day = {row.full_date.timetuple().tm_yday: row for row in kpis_df.collect()}
    assert [kpis_by_day[day].revenue_7d for day in (7, 8)] == [13, 3]
    assert [kpis_by_day[day].revenue_28d for day in (28, 29, 30, 31)] == [13, 3, 2, 0]
    assert [kpis_by_day[day].customers_28d for day in (28, 29, 30, 31)] == [2, 2, 1, 0]
    assert [kpis_by_day[day].revenue_last_year for day in (364, 365, 366)] == [
        None,
        10,
        1,
    ]
