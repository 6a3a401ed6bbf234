"""Test data builders. Tests override only the fields they care about; all other fields get default values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import DELIVERED_LINES_SCHEMA, RAW_LINES_SCHEMA, STAR_SCHEMAS
from tillhouse.star import Star

Record = Mapping[str, Any]

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
LOADED_AT = datetime(2020, 1, 1)


def create_shuffling_session(spark: SparkSession) -> SparkSession:
    """Create a session with partition coalescing and auto-broadcast joins disabled, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def line(**overrides: Any) -> dict[str, Any]:
    defaults = {
        "invoice_no": "1001",
        "stock_code": "10",
        "description": "RED MUG",
        "quantity": 1,
        "invoice_date": datetime(2024, 1, 15, 10, 0),
        "unit_price": Decimal(2),
        "customer_id": 1,
        "country": "France",
    }
    return defaults | overrides


def make_fact(**overrides: Any) -> dict[str, Any]:
    defaults = {
        "invoice_no": "1001",
        "customer_key": 1,
        "product_key": 1,
        "date_key": 20240115,
        "country_key": 1,
        "quantity": 1,
        "unit_price": Decimal(2),
        "total_amount": Decimal(2),
        "is_return": False,
        "created_at": LOADED_AT,
    }
    return defaults | overrides


def to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def make_date_rows(start_date: date, end_date: date) -> list[dict[str, Any]]:
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return [
        {
            "date_key": to_date_key(day),
            "full_date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%B}",
            "week": day.isocalendar().week,
            "day_of_month": day.day,
            "day_of_week": day.weekday(),
            "day_name": f"{day:%A}",
            "is_weekend": day.weekday() > 4,
            "is_holiday": False,
        }
        for day in days
    ]


def table(records: Iterable[Record], schema: StructType) -> pa.Table:
    """Build an Arrow table from records. The first column defaults to the 1-based row number."""
    numbered_records = [
        {schema.names[0]: row_number, **record}
        for row_number, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(numbered_records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(table(records, schema), schema)


def make_raw_df(spark: SparkSession, *lines: Record) -> DataFrame:
    return make_df(spark, lines, RAW_LINES_SCHEMA)


def make_delivered_df(spark: SparkSession, *lines: Record) -> DataFrame:
    return make_df(spark, lines, DELIVERED_LINES_SCHEMA)


def make_star(
    spark: SparkSession, facts: Iterable[Record], **dimensions: Iterable[Record]
) -> Star:
    """Build a star schema whose default dimensions cover the ``line`` and ``make_fact`` defaults and Q1 2024."""
    audit_columns = {"created_at": LOADED_AT, "updated_at": LOADED_AT}
    tables = {
        "fact_sales": list(facts),
        "dim_customer": [
            {
                "customer_id": 1,
                "country": "France",
                "customer_segment": "Low Value",
                **audit_columns,
            }
        ],
        "dim_product": [
            {
                "stock_code": "10",
                "description": "RED MUG",
                "product_category": "Mugs",
                **audit_columns,
            }
        ],
        "dim_date": make_date_rows(date(2024, 1, 1), date(2024, 3, 31)),
        "dim_country": [{"country_name": "France", "region": "Near"}],
        **dimensions,
    }
    return Star(lambda name: make_df(spark, tables[name], STAR_SCHEMAS[name]))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns. Nulls sort first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
