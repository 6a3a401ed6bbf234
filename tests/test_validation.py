"""Data quality check tests. A valid load passes every check, so these tests inject bad data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import make_date_rows, make_fact, make_star, values
from tillhouse.operators import reports, validation


@pytest.mark.parametrize(
    ("source", "stored", "matches"),
    [
        (100_000, 100_009, True),
        (100_000, 100_010, False),
        (-100_000, -99_991, True),
        (0, 0, True),
        (0, 1, False),
    ],
)
def test_revenue_reconciles_only_within_tolerance(spark, source, stored, matches):
    source_df, stored_df = (
        make_star(spark, [make_fact(total_amount=Decimal(amount))]).facts
        for amount in (source, stored)
    )
    assert (
        validation.reconcile_load(source_df, stored_df).first().revenue_matches
        is matches
    )


def test_counts_violations_per_constraint(spark):
    star = make_star(
        spark,
        [make_fact(invoice_no="9" * 50), make_fact(invoice_no="9" * 51)],
        dim_product=[
            {"product_key": 1, "stock_code": "\U0001f381" * 50},
            {"product_key": 1, "stock_code": "7" * 51},
        ],
        dim_date=make_date_rows(date(2024, 1, 1), date(2024, 1, 1)) * 3,
        dim_country=[
            {"country_name": name}
            for name in ("France", "FRANCE  ", " France", None, None)
        ],
    )
    failed_checks_df = validation.count_constraint_violations(star).filter("NOT passed")
    assert values(failed_checks_df, "column_name", "check_name", "violations") == [
        ("country_name", "unique", 1),
        ("date_key", "primary_key", 2),
        ("full_date", "unique", 2),
        ("invoice_no", "max_length", 1),
        ("product_key", "primary_key", 1),
        ("stock_code", "max_length", 1),
    ]


def test_fact_row_can_have_multiple_orphan_keys(spark):
    star = make_star(
        spark,
        [
            make_fact(),
            make_fact(customer_key=None),
            make_fact(customer_key=9, product_key=9),
            make_fact(date_key=9),
        ],
    )
    assert tuple(validation.count_orphan_keys(star).first()) == (2, 1, 1, 0, False)
    assert values(validation.find_orphan_facts(star), "sales_id") == [2, 3, 4]


def test_only_invoice_drilldown_includes_returns(spark):
    star = make_star(
        spark,
        [
            make_fact(),
            make_fact(is_return=True, total_amount=Decimal(-5)),
            make_fact(is_return=None),
        ],
    )
    assert values(reports.invoice_drilldown(star, "1001"), "total_revenue") == [-1]
    assert values(reports.monthly_revenue(star), "revenue") == [2]
    assert reports.invoice_drilldown(star, "unknown").isEmpty()
