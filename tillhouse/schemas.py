"""Schema definitions for invoice lines and the five warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXPORT_SCHEMA = (
    StructType()
    .add("invoice_no", StringType())
    .add("stock_code", StringType())
    .add("description", StringType())
    .add("quantity", IntegerType())
    .add("invoice_date", TimestampNTZType())
    .add("unit_price", DecimalType(18, 6))
    .add("customer_id", LongType())
    .add("country", StringType())
)
EXPORT_COLUMNS = tuple(EXPORT_SCHEMA.names)

# A line's position in its export. Lines have no natural key, so this is the sort key that defines "first" and "last".
_SOURCE_ORDER_FIELD = StructField("source_order", LongType(), nullable=False)

RAW_LINES_SCHEMA = StructType([_SOURCE_ORDER_FIELD, *EXPORT_SCHEMA])
DELIVERED_LINES_SCHEMA = StructType(
    [
        _SOURCE_ORDER_FIELD,
        StructField("delivered_at", TimestampNTZType(), nullable=False),
        *EXPORT_SCHEMA,
    ]
)
CLEANED_LINES_SCHEMA = (
    StructType([*RAW_LINES_SCHEMA])
    .add("total_amount", DecimalType(29, 6))
    .add("is_return", BooleanType())
)
ARCHIVED_CSV_SCHEMA = (
    StructType([_SOURCE_ORDER_FIELD])
    .add("file_name", StringType(), nullable=False)
    .add("raw_line", BinaryType(), nullable=False)
)

FACT_SALES_SCHEMA = (
    StructType()
    .add("sales_id", LongType(), nullable=False)
    .add("invoice_no", StringType(), nullable=False)
    .add("customer_key", LongType())
    .add("product_key", LongType(), nullable=False)
    .add("date_key", LongType(), nullable=False)
    .add("country_key", LongType(), nullable=False)
    .add("quantity", IntegerType(), nullable=False)
    .add("unit_price", DecimalType(10, 2), nullable=False)
    .add("total_amount", DecimalType(12, 2), nullable=False)
    .add("is_return", BooleanType())
    .add("created_at", TimestampNTZType())
)
MAX_INVOICE_LENGTH = 50

DIM_CUSTOMER_SCHEMA = (
    StructType()
    .add("customer_key", LongType(), nullable=False)
    .add("customer_id", LongType())
    .add("first_purchase_date", DateType())
    .add("country", StringType())
    .add("customer_segment", StringType())
    .add("created_at", TimestampNTZType())
    .add("updated_at", TimestampNTZType())
)

DIM_PRODUCT_SCHEMA = (
    StructType()
    .add("product_key", LongType(), nullable=False)
    .add("stock_code", StringType())
    .add("description", StringType())
    .add("product_category", StringType())
    .add("created_at", TimestampNTZType())
    .add("updated_at", TimestampNTZType())
)

DIM_DATE_SCHEMA = (
    StructType()
    .add("date_key", LongType(), nullable=False)
    .add("full_date", DateType(), nullable=False)
    .add("year", IntegerType())
    .add("quarter", IntegerType())
    .add("month", IntegerType())
    .add("month_name", StringType())
    .add("week", IntegerType())
    .add("day_of_month", IntegerType())
    .add("day_of_week", IntegerType())
    .add("day_name", StringType())
    .add("is_weekend", BooleanType())
    .add("is_holiday", BooleanType())
)

DIM_COUNTRY_SCHEMA = (
    StructType()
    .add("country_key", LongType(), nullable=False)
    .add("country_name", StringType())
    .add("region", StringType())
    .add("created_at", TimestampNTZType())
)

# Each table's first column is its primary key.
STAR_SCHEMAS = {
    "fact_sales": FACT_SALES_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_country": DIM_COUNTRY_SCHEMA,
}
