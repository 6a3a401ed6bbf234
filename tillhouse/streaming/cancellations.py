"""Flag purchases that are cancelled within 24 hours, so that shipping can be stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import invoice_day, seconds_between
from tillhouse.functions.labels import is_cancellation
from tillhouse.operators.cleaning import normalize_text
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import DEFAULT_STREAM_OPTIONS, StreamOptions, start

ALERTS_TABLE = "cancellation_alerts"
_SALTS_METADATA_KEY = "cancellation_salts"
_ALERT_SCHEMA_DDL = """
    cancel_source_order bigint, purchase_source_order bigint, customer_id bigint, stock_code string, minutes_between int
"""


def flag_cancellations(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: BusinessRules = DEFAULT_RULES,
    salts: int = 8,
) -> StreamingQuery:
    """Append one alert per matching purchase and cancellation, regardless of arrival order.

    The salt is part of the state store key, so a resumed stream keeps its original ``salts`` value.
    """
    txn = warehouse.draft()
    if _SALTS_METADATA_KEY not in txn.notes:
        txn.notes[_SALTS_METADATA_KEY] = salts
        txn.publish()
    alerts_df = match_cancellations_to_purchases(
        lines, txn.notes[_SALTS_METADATA_KEY], rules
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "path", _get_alerts_path(warehouse)
    )
    return start(writer, warehouse, ALERTS_TABLE, options)


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Read all cancellation alerts written so far."""
    return warehouse.spark.read.schema(_ALERT_SCHEMA_DDL).parquet(
        _get_alerts_path(warehouse)
    )


def match_cancellations_to_purchases(
    lines: DataFrame, salts: int, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Join each cancellation to the same customer's purchases of that product in the preceding 24 hours.

    Only purchases from the same day or the previous day are candidates. They are salted into
    ``salts`` buckets because stream-stream joins do not handle skewed keys automatically.
    """
    lines = normalize_text(
        lines.dropna(subset=["customer_id", "stock_code", "invoice_date"])
    )
    purchases_df = lines.filter(
        ~is_cancellation(rules) & (col("quantity") > 0)
    ).withColumns({"day": invoice_day(), "salt": pmod(F.hash("source_order"), salts)})
    cancellations_df = (
        lines.filter(is_cancellation(rules))
        .withColumn("day", explode(array(date_sub(invoice_day(), 1), invoice_day())))
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    join_keys = ["customer_id", "stock_code", "day", "salt"]

    def select_join_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*join_keys, "source_order", "invoice_date").toDF(
            *join_keys, f"{prefix}_source_order", f"{prefix}_time"
        )

    purchase_time = col("purchase_time")
    cancel_time = col("cancel_time")
    return (
        select_join_columns(purchases_df, "purchase")
        .join(select_join_columns(cancellations_df, "cancel"), join_keys)
        .filter(
            cancel_time.between(
                purchase_time, purchase_time + expr("INTERVAL 24 HOURS")
            )
        )
        .select(
            "cancel_source_order",
            "purchase_source_order",
            "customer_id",
            "stock_code",
            (seconds_between(purchase_time, cancel_time) / 60)
            .cast("int")
            .alias("minutes_between"),
        )
    )


def _get_alerts_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{ALERTS_TABLE}"
