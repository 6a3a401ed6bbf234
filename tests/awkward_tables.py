"""Generate a synthetic data directory with as many edge cases as the schemas allow.

Values are drawn from small pools so that duplicates, ties and near matches are common. The data covers nulls,
whitespace padding, decimal overflow, timestamps in a DST gap, negative keys, orphaned foreign keys and duplicate
dimension rows.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import CSV_HEADER, LOADED_AT, make_date_rows, to_date_key, table
from tillhouse.schemas import (
    ARCHIVED_CSV_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    RAW_LINES_SCHEMA,
    STAR_SCHEMAS,
)
from tillhouse.sources.tables import STORED_TABLE_NAMES, get_table_path

TABLE_SCHEMAS = {
    "invoice_lines": RAW_LINES_SCHEMA,
    "invoice_csv": ARCHIVED_CSV_SCHEMA,
    "delta_lines": DELIVERED_LINES_SCHEMA,
    **{
        stored_name: STAR_SCHEMAS[name]
        for name, stored_name in STORED_TABLE_NAMES.items()
    },
}

INVOICE_NUMBERS = [str(number) for number in range(581400, 581500)]
STOCK_CODES = [str(number) for number in range(10, 40)]
EDGE_CASE_STOCK_CODES = [
    None,
    "",
    " ",
    "10a",
    "10A",
    "10A ",
    "\t10",
    "POST",
    "post",
    "M",
    "m",
    "POST ",
    "é1",
    "🎁",
    "7" * 51,
]
DESCRIPTIONS = [
    f"{colour} {product}"
    for colour in ("RED", "JADE", "RUST")
    for product in ("MUG", "TIN", "DESIGN BAG")
]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    " \t",
    "\xa0red mug\N{EM SPACE}",
    "RED  MUG",
    '7" café frame, red',
    "X" * 501,
]
COUNTRIES = ["United Kingdom", "France", "Austria"]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    "France ",
    "\xa0France",
    "france",
    "Réunion",
    "Unspecified",
    "Z" * 101,
]
TIMESTAMPS = [
    datetime(2023, 12, 28, 9, 30) + timedelta(days=3 * step) for step in range(30)
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 3, 10, 3, 15, 59),
    datetime(2022, 6, 30, 23, 59, 59),
]
EDGE_CASE_PRICES = [
    None,
    *map(
        Decimal,
        (
            "0",
            "-1",
            "0.001",
            "0.005",
            "0.25",
            "25",
            "250",
            "99999999.994",
            "99999999.995",
        ),
    ),
]

# Synthetic test records: some are deliberately malformed, others look malformed but are valid.
EDGE_CASE_CSV_RECORDS = [
    "",
    " ",
    CSV_HEADER,
    ",,,,,,,",
    "1,2,3",
    "1,10,MUG,1,1/2/2024 9:00,1.5,7,France,extra",
    "#1,10,MUG,1,01/02/2024 09:00,1.5,7,France",
    '1,10,"NA",1.0,1/2/2024 9:00,1.2345675,7.0,""',
    "1,10,MUG,1.5,13/2/2024 9:00,£1,guest,France",
    "1,10,MUG,2147483648,1/2/2024 9:00,1,7,France",
    "1,10,MUG, 1,1/2/2024 9:00,1,7,France",
    "1,10,MUG,1,2/30/2024 9:00,1,7,France",
    "1,10,MUG,1,1/2/24 9:00,1,7,France",
    "1,10,MUG,1,001/2/2024 9:00,1,7,France",
    "1,10,MUG,1,1/2/2024 24:00,1,7,France",
    "1,10,MUG,1,1/2/2024 9:00,1e2,7,France",
    "1,10,MUG,1,1/2/2024 9:00,1234567890123,7,France",
    "1,10,MUG,1,1/2/2024 9:00,1,9223372036854775808,France",
    "1,10,C:\\MUG\\,NaN,NULL,N/A,null,nan",
]


def write_awkward_tables(output_dir: Path, seed: int = 11) -> str:
    rng = Random(seed)
    tables = {
        "invoice_lines": _generate_invoice_lines(rng, 1500),
        "invoice_csv": _generate_csv_archive(rng),
        "delta_lines": _generate_delta_lines(rng),
        **_generate_star_tables(rng),
    }
    for name, records in tables.items():
        pq.write_table(
            table(rng.sample(records, len(records)), TABLE_SCHEMAS[name]),
            get_table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(table([], schema), get_table_path(str(output_dir), name))
    return str(output_dir)


def _pick_value(rng: Random, typical_values, edge_cases):
    return rng.choice(edge_cases if rng.random() < 0.2 else typical_values)


def _generate_invoice_lines(rng: Random, count: int) -> list[dict]:
    lines: list[dict] = []
    for source_order in sorted(rng.sample(range(-(2**61), 2**61), count)):
        new_line = {
            "invoice_no": _pick_value(
                rng,
                INVOICE_NUMBERS,
                [None, "", "C1", "C2", "C3", "c1", " C1", "9" * 50, "9" * 51],
            ),
            "stock_code": _pick_value(rng, STOCK_CODES, EDGE_CASE_STOCK_CODES),
            "description": _pick_value(rng, DESCRIPTIONS, EDGE_CASE_DESCRIPTIONS),
            "quantity": _pick_value(rng, [1, 2, 10, 40], [None, 0, -1, -3, 5, 101]),
            "invoice_date": _pick_value(rng, TIMESTAMPS, EDGE_CASE_TIMESTAMPS),
            "unit_price": _pick_value(
                rng, [Decimal("2.5"), Decimal(5)], EDGE_CASE_PRICES
            ),
            "customer_id": _pick_value(rng, range(1, 120), [None, 0, -5, 7, 7, 2**40]),
            "country": _pick_value(rng, COUNTRIES, EDGE_CASE_COUNTRIES),
        }
        if lines and rng.random() < 0.4:
            base_line, changed_columns = rng.choice(lines), rng.sample(
                list(new_line), rng.randrange(4)
            )
            new_line = base_line | {name: new_line[name] for name in changed_columns}
        lines.append(new_line | {"source_order": source_order})
    return lines


def _generate_delta_lines(rng: Random) -> list[dict]:
    delivery_times = [
        datetime(2024, 3, 9, 2, 15),
        datetime(2024, 3, 10, 2, 15),
        datetime(2024, 3, 10, 2, 15, 0, 500),
    ]
    lines = [
        line | {"delivered_at": rng.choice(delivery_times)}
        for line in _generate_invoice_lines(rng, 250)
    ]
    return lines + rng.sample(lines, 20)


def _generate_csv_archive(rng: Random) -> list[dict]:
    buffer = io.StringIO()
    for line in _generate_invoice_lines(rng, 300):
        ts = line["invoice_date"]
        line["invoice_date"] = ts and f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M}"
        csv.writer(buffer, lineterminator="\n").writerow(
            line[name] for name in RAW_LINES_SCHEMA.names[1:]
        )
    records = [
        CSV_HEADER,
        *buffer.getvalue().split("\n"),
        *EDGE_CASE_CSV_RECORDS,
        *EDGE_CASE_CSV_RECORDS,
    ]
    return [
        {
            "source_order": 3 * index,
            "file_name": f"part {index // 200}.csv",
            "raw_line": record.encode("latin-1", "replace"),
        }
        for index, record in enumerate(records)
    ]


def _generate_star_tables(rng: Random) -> dict[str, list[dict]]:
    days = [date(2021, 11, 1) + timedelta(11 * step) for step in range(74)]
    amounts = [Decimal(amount) for amount in ("2.50", "5.00", "100.00", "199.99")]
    return {
        "wh_sales": [
            {
                "sales_id": 7 * index - 50,
                "invoice_no": _pick_value(
                    rng, INVOICE_NUMBERS, ["", "581483", "581483 ", "C1", "c1"]
                ),
                "customer_key": _pick_value(rng, range(-2, 70), [None, 999]),
                "product_key": _pick_value(rng, range(-1, 6), range(6, 60)),
                "date_key": to_date_key(
                    _pick_value(rng, days, [ts.date() for ts in TIMESTAMPS])
                ),
                "country_key": _pick_value(rng, range(3), range(3, 16)),
                "quantity": _pick_value(rng, [1, 2], [0, -1, 2**31 - 1]),
                "unit_price": rng.choice(amounts),
                "total_amount": _pick_value(
                    rng,
                    amounts,
                    [Decimal(0), Decimal("-2.50"), Decimal(-900), Decimal(5000)],
                ),
                "is_return": _pick_value(rng, [False], [None, True, False]),
            }
            for index in range(1500)
        ],
        "wh_customer": [
            {
                "customer_key": key,
                "customer_id": _pick_value(rng, range(1, 60), [None, 7]),
                "first_purchase_date": rng.choice(
                    [None, date(2021, 1, 1), date(2025, 1, 1)]
                ),
                "country": _pick_value(rng, COUNTRIES, EDGE_CASE_COUNTRIES),
                "customer_segment": rng.choice([None, "VIP", "Low Value"]),
                "created_at": LOADED_AT,
            }
            for key in range(-2, 65)
        ],
        "wh_product": [
            {
                "product_key": key,
                "stock_code": _pick_value(rng, STOCK_CODES[:5], EDGE_CASE_STOCK_CODES),
                "description": _pick_value(
                    rng, DESCRIPTIONS[:2], EDGE_CASE_DESCRIPTIONS
                ),
                "product_category": rng.choice([None, "Mugs", "Uncategorized"]),
            }
            for key in range(-1, 55)
        ],
        "wh_date": [
            row
            for row in make_date_rows(date(2021, 12, 15), date(2024, 1, 20))
            if rng.random() < 0.9
        ],
        "wh_country": [
            {
                "country_key": key,
                "country_name": name,
                "region": rng.choice([None, "Near"]),
            }
            for key, name in enumerate(
                [*COUNTRIES[:2], "France", "France", None, None, "France ", *"ABCDEFG"]
            )
        ],
    }
