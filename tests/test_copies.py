"""Check that large exports are repartitioned by size and deduplicate to the same rows as small exports."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import line, make_raw_df, values
from tests.comparison import assert_same_rows, collect_spark_result
from tillhouse.operators import cleaning, copies, profiling

LINES_PER_TASK = 200


@pytest.fixture(scope="module")
def export(scattered, tmp_path_factory):
    regular_lines = [
        line(invoice_no=str(i // 5), stock_code=str(i)) for i in range(3000)
    ]
    null_invoice_lines = [line(invoice_no=None, stock_code=str(i)) for i in range(2000)]
    near_duplicates = [
        line(stock_code="A", description=None),
        line(stock_code=None, description="A"),
        line(quantity=0),
    ]
    lines = [
        *regular_lines,
        *null_invoice_lines,
        *near_duplicates,
        *[line()] * 2000,
        *regular_lines[:10],
        *null_invoice_lines[:10],
        *near_duplicates,
    ]
    path = str(tmp_path_factory.mktemp("copies") / "the shop's export")
    make_raw_df(scattered, *lines).write.parquet(path)
    return scattered.read.parquet(path)


def lower_lines_per_task(monkeypatch) -> None:
    monkeypatch.setattr(copies, "_SMALL_EXPORT_BYTES", 0)
    monkeypatch.setattr(copies, "_LINES_PER_TASK", LINES_PER_TASK)


def test_deduplicating_large_export_avoids_partition_skew(export, monkeypatch):
    lower_lines_per_task(monkeypatch)
    deduplicated_df = cleaning.drop_duplicate_rows(export)
    assert values(deduplicated_df, "source_order") == list(range(1, 5005))
    assert (
        max(values(deduplicated_df.groupBy(spark_partition_id()).count(), "count"))
        < 1.5 * LINES_PER_TASK
    )
    assert "Union" in collect_spark_result(deduplicated_df).plan


@pytest.mark.parametrize(
    "operator",
    [cleaning.clean_transactions, cleaning.cleaning_funnel, cleaning.rejected_lines],
)
def test_cleaning_results_match_for_large_and_small_exports(
    export, monkeypatch, operator
):
    small_result = collect_spark_result(operator(export))
    lower_lines_per_task(monkeypatch)
    large_result = collect_spark_result(operator(export))
    assert (
        "REPARTITION_BY_NUM" in large_result.plan
        and "REPARTITION_BY_NUM" not in small_result.plan
    )
    assert_same_rows(large_result.rows, small_result.rows)


@pytest.mark.parametrize("operator", [profiling.duplicates, profiling.summary])
def test_profiling_results_match_for_large_and_small_exports(
    export, monkeypatch, operator
):
    expected_row = operator(export).first()
    lower_lines_per_task(monkeypatch)
    large_result = collect_spark_result(operator(export))
    assert (
        "REPARTITION_BY_NUM" in large_result.plan
        and expected_row.duplicate_rows == 2022
    )
    assert_same_rows(large_result.rows, [expected_row])


def test_counts_duplicates_in_large_export_when_key_excludes_invoice_no(
    export, monkeypatch
):
    lower_lines_per_task(monkeypatch)
    assert values(profiling.duplicates(export, ["stock_code"]), "duplicate_rows") == [
        7026 - 3002
    ]
