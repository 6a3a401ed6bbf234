from __future__ import annotations

from datetime import datetime

import pytest

from tests.builders import CSV_HEADER, values
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.plans.clean_export import CLEANING_REPORT, clean_export
from tillhouse.sources.warehouse import Warehouse

MONDAY = datetime(2024, 1, 1, 2, 15)
TUESDAY = datetime(2024, 1, 2, 2, 15)


def test_cleaning_rerun_keeps_previous_snapshot_and_replaces_report(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    output_dir = str(tmp_path / "cleaned")
    runs = []
    for run_time, row_count in ((MONDAY, 1), (TUESDAY, 2)):
        export_path.write_text(
            "\n".join(
                [
                    CSV_HEADER,
                    *[
                        f"{n},10,MUG,1,1/2/2024 9:00,1,7,France"
                        for n in range(row_count)
                    ],
                ]
            )
        )
        runs.append(
            clean_export(spark, str(export_path), output_dir, run_time=run_time)
        )
    assert [run.snapshot.read(spark).count() for run in runs] == [1, 2]
    report_df = Warehouse(spark, output_dir).current().read(CLEANING_REPORT)
    assert values(report_df.filter("metric = 'final_rows'"), "row_count") == [2]
