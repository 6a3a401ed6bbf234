"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import CSV_HEADER, make_fact, line, make_star, table, values
from tillhouse.cli import main
from tillhouse.plans.load import import_star
from tillhouse.queries import all_queries
from tillhouse.schemas import DELIVERED_LINES_SCHEMA


def test_clean_load_merge_check_and_report(spark, tmp_path, capsys):
    export_path, snapshots_dir, warehouse_dir, deliveries_path, output_dir = (
        str(tmp_path / name)
        for name in (
            "export.csv",
            "snapshots",
            "warehouse",
            "deliveries.parquet",
            "output",
        )
    )
    (tmp_path / "export.csv").write_text(
        f"{CSV_HEADER}\n1,10,MUG,3,2024-01-02 09:00,1.5,7,France\n"
    )
    pq.write_table(
        table([line(delivered_at=datetime(2024, 2, 1))], DELIVERED_LINES_SCHEMA),
        deliveries_path,
    )

    assert (
        main(["clean", export_path, snapshots_dir, "--time-format", "yyyy-MM-dd HH:mm"])
        == 0
    )
    assert main(["load-dimensions", snapshots_dir, warehouse_dir]) == 0
    assert main(["load-fact", snapshots_dir, warehouse_dir]) == 0
    assert main(["merge", deliveries_path, warehouse_dir]) == 0
    assert main(["check", warehouse_dir]) == 0
    assert (
        main(["report", "vw_monthly_revenue", warehouse_dir, "--output", output_dir])
        == 0
    )
    assert values(spark.read.parquet(output_dir), "revenue", "orders") == [(6.5, 2)]

    capsys.readouterr()
    assert main(["sql", "SELECT region FROM vw_country_revenue", warehouse_dir]) == 0
    assert "Western Europe" in capsys.readouterr().out


def test_stream_clean_applies_export_format_options(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "export.csv").write_text(
        "1,10,café mug,3,2024-01-02 09:00,1.5,7,France\n", "utf-8"
    )
    options = [
        "--encoding",
        "UTF-8",
        "--time-format",
        "yyyy-MM-dd HH:mm",
        "--state-partitions",
        "2",
    ]
    assert main(["stream", "clean", str(input_dir), warehouse.root, *options]) == 0
    assert values(warehouse.current().read("cleaned_lines"), "description") == [
        "CAFÉ MUG"
    ]


def test_check_exits_nonzero_until_warehouse_is_repaired(spark, warehouse):
    import_star(make_star(spark, [make_fact(), make_fact(product_key=9)]), warehouse)
    assert [
        main([command, warehouse.root]) for command in ("check", "repair", "check")
    ] == [1, 0, 0]


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "weather", "anywhere"])
    assert "monthly_revenue" in capsys.readouterr().err


def test_list_prints_description_for_every_query(spark, capsys):
    assert main(["list"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == len(all_queries()) and all(
        entry.endswith(".") for entry in output_lines
    )
