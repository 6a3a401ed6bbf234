"""Test profiling, line checks and history tables on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import line, make_raw_df, values
from tests.comparison import assert_same_rows
from tillhouse.operators import history, line_checks, line_reports, profiling
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.queries.profiling import profile_top_share


def january(day: int, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


@pytest.fixture(scope="module")
def export(spark):
    return make_raw_df(
        spark,
        line(invoice_date=january(2)),
        line(invoice_date=january(2)),
        line(
            invoice_date=january(5, 9),
            invoice_no="C7",
            quantity=-2,
            country="Peru",
            description=" ",
        ),
        line(
            invoice_date=january(3),
            invoice_no="c8",
            quantity=0,
            country="Peru",
            unit_price=Decimal(0),
        ),
        line(
            invoice_date=january(2),
            quantity=10,
            country="peru",
            customer_id=None,
            description="ÉCLAIR TIN",
        ),
        line(
            invoice_date=None,
            quantity=None,
            country=None,
            customer_id=None,
            description=None,
            stock_code="10 ",
        ),
    )


def test_summary_counts_duplicates_and_overlapping_anomalies(export):
    assert profiling.summary(export).first().asDict() == {
        "total_rows": 6,
        "total_columns": 8,
        "null_customers": 2,
        "null_customers_pct": Decimal("33.3"),
        "null_descriptions": 1,
        "null_descriptions_pct": Decimal("16.7"),
        "negative_quantities": 1,
        "invalid_prices": 1,
        "cancelled_lines": 1,
        "duplicate_rows": 1,
        "unique_customers": 1,
        "unique_products": 2,
        "unique_invoices": 3,
        "unique_countries": 3,
        "first_time": january(2),
        "last_time": january(5, 9),
        "span_days": 2,
    }


def test_single_row_profiles(export):
    assert profiling.cardinality(export).first() == (1, 2, 3, 3)
    assert profiling.duplicates(export).first() == (1,)
    assert profiling.date_span(export).first() == (january(2), january(5, 9), 2)
    assert profiling.max_length(export).first() == (10,)


def test_column_profile_does_not_count_blanks_as_nulls(export):
    assert values(profiling.preview(export, 3), "source_order") == [1, 2, 3]
    assert_same_rows(
        profiling.column_profile(export, ["description", "customer_id"]).collect(),
        [
            ("description", 1, "string", 6, 5, 1, 100 / 6, 10),
            ("customer_id", 2, "bigint", 6, 4, 2, 100 / 3, None),
        ],
    )


def test_quartiles_are_interpolated(spark):
    raw_df = make_raw_df(
        spark, *[line(quantity=quantity) for quantity in (1, 2, 3, 10, None)]
    )
    expected = ("quantity", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert_same_rows(
        profiling.numeric_profile(raw_df, ["quantity"]).collect(), [expected]
    )


def test_top_values_break_ties_by_name_and_ignore_nulls(export, tmp_path):
    assert profiling.top_values(export, count=2).collect() == [
        ("France", 1, 2, 40.0),
        ("Peru", 2, 2, 40.0),
    ]
    export.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    assert profile_top_share(export.sparkSession, str(tmp_path)).collect() == [
        ("France", 40.0)
    ]


def test_profiles_anomalies_daily_counts_and_late_arrivals(export):
    expected = [
        (name, 1, Decimal("16.67"))
        for name in ("negative_quantity", "cancelled", "invalid_price")
    ]
    assert_same_rows(profiling.anomalies(export).collect(), expected)
    assert {
        day.day: line_count
        for day, line_count in profiling.count_lines_per_day(export).collect()
    } == {2: 3, 3: 1, 5: 1}
    assert profiling.profile_late_arrivals(export).collect() == [
        (0, 3, 60.0),
        (2, 1, 80.0),
        (3, 1, 100.0),
    ]


def test_invoice_consistency_compares_dates_and_ignores_whitespace_and_time_of_day(
    spark,
):
    raw_df = make_raw_df(
        spark,
        line(invoice_no="agrees"),
        line(invoice_no="agrees", country=" France", invoice_date=january(15, 23, 59)),
        line(invoice_no="agrees", country=None),
        line(invoice_no="differs", invoice_date=january(15, 23, 59)),
        line(invoice_no="differs", invoice_date=january(16, 0), customer_id=2),
    )
    assert line_checks.find_inconsistent_invoices(
        clean_transactions(raw_df)
    ).collect() == [("differs", 2, 2, 1, 2)]


def test_price_outliers_use_lower_median_and_inclusive_thresholds(spark):
    prices = ["0.2", "0.21", "2", "3", "19.99", "20", "20"]
    outliers_df = line_checks.price_outliers(
        make_raw_df(spark, *[line(unit_price=Decimal(price)) for price in prices])
    )
    assert values(outliers_df, "source_order", "unit_price", "median_price") == [
        (1, Decimal("0.2"), 2),
        (6, 20, 2),
    ]


def test_return_matches_latest_purchase_at_or_before_its_timestamp(spark):
    raw_df = make_raw_df(
        spark,
        line(invoice_no="C1", quantity=-1, invoice_date=january(1)),
        line(invoice_no="C2", quantity=-1, invoice_date=january(5)),
        line(invoice_no="first", invoice_date=january(5)),
        line(invoice_no="second", invoice_date=january(5)),
        line(invoice_no="later", invoice_date=january(5, 23, 59)),
        line(invoice_no="back", quantity=-3, invoice_date=january(6, 0)),
        line(
            invoice_no="guest", quantity=-1, invoice_date=january(9), customer_id=None
        ),
    )
    returns_df = history.match_returns_to_purchases(raw_df)
    assert values(
        returns_df,
        "source_order",
        "kind",
        "amount",
        "purchase_invoice_no",
        "days_since_purchase",
    ) == [
        (1, "cancellation", -2, None, None),
        (2, "cancellation", -2, "second", 0),
        (6, "return", -6, "later", 1),
        (7, "return", -2, None, None),
    ]


def test_reverted_description_starts_new_version(spark):
    descriptions = ["mug", "MUG ", "", "CUP", "MUG"]
    raw_df = make_raw_df(
        spark,
        *[
            line(description=text, invoice_date=january(day))
            for day, text in enumerate(descriptions, 1)
        ],
    )
    assert sorted(
        history.build_description_history(clean_transactions(raw_df)).collect()
    ) == [
        ("10", 1, "MUG", january(1), january(4), 2),
        ("10", 2, "CUP", january(4), january(5), 1),
        ("10", 3, "MUG", january(5), None, 1),
    ]


def test_segment_history_uses_inclusive_thresholds_and_can_skip_segments(spark):
    spend_by_day = {1: "100", 2: "99.99", 3: "0.01", 4: "4800"}
    raw_df = make_raw_df(
        spark,
        *[
            line(unit_price=Decimal(spend), invoice_date=january(day))
            for day, spend in spend_by_day.items()
        ],
    )
    assert sorted(
        history.build_segment_history(clean_transactions(raw_df)).collect()
    ) == [
        (1, date(2024, 1, 1), date(2024, 1, 3), "Low Value", 100),
        (1, date(2024, 1, 3), date(2024, 1, 4), "Mid Value", 200),
        (1, date(2024, 1, 4), None, "VIP", 5000),
    ]


def test_guest_sales_are_rounded_per_line_and_compared_with_known_customer_sales(spark):
    guest_line = line(customer_id=None, unit_price=Decimal("0.495"))
    raw_df = make_raw_df(
        spark,
        line(),
        guest_line,
        guest_line,
        guest_line | {"invoice_no": "1002"},
        guest_line | {"invoice_no": "C3"},
    )
    assert line_reports.summarize_unknown_customer_sales(raw_df).collect() == [
        (2024, 1, 2, 1, 1, 2, Decimal("33.33"))
    ]
