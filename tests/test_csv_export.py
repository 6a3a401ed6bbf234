from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import CSV_HEADER, make_df, values
from tillhouse.schemas import EXPORT_COLUMNS
from tillhouse.sources.csv_export import (
    ExportFormat,
    parse_records,
    read_records,
    filter_valid_records,
    restore_files,
    unreadable,
)
from tillhouse.streaming.arrivals import StreamOptions, read_csv_line_stream
from tillhouse.streaming.cleaning import (
    CLEANED_LINES_TABLE,
    INVALID_RECORDS_TABLE,
    clean_exports,
)


def parse_csv_records(spark, *records):
    rows = [{"raw_line": record.encode("latin-1")} for record in records]
    return parse_records(make_df(spark, rows, "source_order bigint, raw_line binary"))


def test_parses_quotes_accents_padding_and_float_ids(scattered):
    parsed_df = parse_csv_records(
        scattered,
        '1, 10a,"\t7"" CAFÉ FRAME, £2 ",-3.0,3/10/2024 2:30,0.0000005,17850.0,NA',
    )
    assert values(filter_valid_records(parsed_df), *EXPORT_COLUMNS) == [
        (
            "1",
            " 10a",
            '\t7" CAFÉ FRAME, £2 ',
            -3,
            datetime(2024, 3, 10, 2, 30),
            Decimal("0.000001"),
            17850,
            None,
        )
    ]


def test_quote_inside_unquoted_field_is_literal(spark):
    assert values(
        filter_valid_records(
            parse_csv_records(spark, '1,10,7" FRAME,1,1/2/2024 9:00,1,7,France')
        ),
        "description",
    ) == ['7" FRAME']


def test_very_long_field_is_not_truncated(spark):
    parsed_df = parse_csv_records(
        spark, '1,10,"' + '7"", ' * 30_000 + '",1,1/2/2024 9:00,1,7,France'
    )
    assert values(filter_valid_records(parsed_df), "description") == ['7", ' * 30_000]


def test_malformed_records_report_first_failure_reason(spark):
    # Synthetic malformed records.
    expected_reasons = {
        "1,10,MUG,1,1/2/2024 9:00,1,7": "field_count",
        '1,10,"MUG,1,1/2/2024 9:00,1,7,France': "field_count",
        "," * 30_000: "field_count",
        "1,10,MUG,two,never,tbc,guest,France": "bad_quantity",
        "1,10,MUG,1,31/1/2024 9:00,tbc,guest,France": "bad_date",
        '1,10,MUG,1,1/2/2024 9:00,"1,50",guest,France': "bad_price",
        "1,10,MUG,1,1/2/2024 9:00,999999999999.9999995,7,France": "bad_price",
        "1,10,MUG,1,1/2/2024 9:00,1,7.5,France": "bad_customer",
    }
    parsed_df = parse_csv_records(spark, *expected_reasons, "", CSV_HEADER)
    assert (
        dict(values(unreadable(parsed_df), "line_text", "reason")) == expected_reasons
    )
    assert filter_valid_records(parsed_df).isEmpty()


@pytest.mark.parametrize("length", [100, 30_000])
def test_quotes_and_carriage_returns_parse_consistently_across_lengths_and_readers(
    spark, tmp_path, warehouse, length
):
    # Synthetic records, some deliberately malformed.
    common_fields = f"10,{'X' * length},1,1/2/2024 9:00,1,7"
    valid_countries = {
        '"Korea, South"': "Korea, South",
        '"a\rb"': "a\rb",
        "a\rc": "a\rc",
        "Peru\r": "Peru\r",
    }
    malformed_records = [
        f"1,{common_fields},{country}"
        for country in ('"Korea, South', '"Korea" South', '"Korea""')
    ] + ["\r"]
    records = (
        [f"1,{common_fields},{country}" for country in valid_countries]
        + malformed_records
        + ["", CSV_HEADER]
    )
    rows = [{"raw_line": record.encode()} for record in records]
    archive_df = make_df(spark, rows, "source_order bigint, raw_line binary")
    export_dir = restore_files(archive_df, str(tmp_path / "exports"))

    for parsed_df in (parse_records(archive_df), read_records(spark, export_dir)):
        assert values(filter_valid_records(parsed_df), "country") == sorted(
            valid_countries.values()
        )
        assert values(unreadable(parsed_df), "line_text") == sorted(malformed_records)
        assert parsed_df.count() == len(records)
    clean_exports(
        read_csv_line_stream(spark, export_dir),
        warehouse,
        StreamOptions(state_partitions=1),
    ).awaitTermination()
    assert values(warehouse.current().read(CLEANED_LINES_TABLE), "country") == sorted(
        valid_countries.values()
    )
    assert values(
        warehouse.current().read(INVALID_RECORDS_TABLE), "line_text"
    ) == sorted(malformed_records)


@pytest.mark.parametrize("split_bytes", [400, 10**6])
def test_source_order_and_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    expected, line_offset = [], 0
    for filename, count in (("a.csv", 3), ("b.csv", 60), ("c.csv", 20)):
        records = [
            f"{filename}:{line_number},10,MUG,1,1/2/2024 9:00,1,7,France"
            for line_number in range(3, count + 3)
        ]
        (tmp_path / filename).write_bytes(
            "\r\n".join([CSV_HEADER, "", *records]).encode()
        )
        expected += [
            (line_offset + line_number, line_number, f"{filename}:{line_number}")
            for line_number in range(3, count + 3)
        ]
        line_offset += count + 2
    valid_df = filter_valid_records(read_records(session, str(tmp_path)))
    assert values(valid_df, "source_order", "line_number", "invoice_no") == expected


@pytest.mark.parametrize(
    ("time_format", "text"),
    [
        ("yyyy-MM-dd HH:mm:ss", "2024-01-02 09:00:05"),
        ("d MMM yyyy'T'H:mm:ss", "2 Jan 2024T9:00:05"),
    ],
)
def test_reads_custom_encoding_and_time_formats(spark, tmp_path, time_format, text):
    (tmp_path / "export.csv").write_text(f"1,10,ŁÓDŹ MUG,1,{text},1,7,Poland", "utf-8")
    valid_df = filter_valid_records(
        read_records(spark, str(tmp_path), ExportFormat("UTF-8", time_format))
    )
    assert values(valid_df, "description", "invoice_date") == [
        ("ŁÓDŹ MUG", datetime(2024, 1, 2, 9, 0, 5))
    ]


def test_missing_export_or_empty_directory_raises(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(FileNotFoundError):
            read_records(spark, str(path))
