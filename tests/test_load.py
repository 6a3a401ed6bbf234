"""Test error handling in full loads."""

from __future__ import annotations
from decimal import Decimal

import pytest

from tests.builders import CSV_HEADER, values
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.plans import load, sign_off
from tillhouse.sources.csv_export import read_records


def test_reconciliation_records_outcome_for_every_source_line(
    spark, tmp_path, warehouse
):
    # Synthetic records, most deliberately invalid.
    expected_outcomes = {
        CSV_HEADER: "skipped",
        "1,10,MUG,two,1/2/2024 9:00,1,7,France": "unreadable",
        "C2,10,MUG,-1,1/2/2024 9:00,1,7,France": "cancelled_orders",
        "3,10,MUG,1,,1,7,France": "unmatched",
        ",10,MUG,1,1/2/2024 9:00,1,7,France": "unfit",
        "5,10,MUG,3,1/2/2024 9:00,0.335,7,France": "stored",
        '"5",10,MUG,3,1/2/2024 9:00,0.335,7,France': "duplicates",
    }
    export_path = tmp_path / "export.csv"
    export_path.write_text("\n".join(expected_outcomes))
    load.build_warehouse(
        str(export_path), str(tmp_path / "snapshots"), warehouse, database=None
    )
    totals_df = sign_off.reconcile_export(
        read_records(spark, str(export_path)), warehouse
    )
    outcomes_df = warehouse.current().read(sign_off.LINE_OUTCOMES)
    assert values(outcomes_df, "line_number", "outcome") == list(
        enumerate(expected_outcomes.values(), 1)
    )
    stored_df = totals_df.filter("outcome = 'stored'")
    assert values(stored_df, "source_amount", "stored_amount") == [
        (Decimal("1.005"), Decimal("1.01"))
    ]
