"""Incrementally maintain the revenue and customer tables from a stream of raw invoice lines.

The stream flags first-seen lines and orders. Each micro-batch merges only those into the stored aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import invoice_day
from tillhouse.functions.money import round_money, sum_or_zero
from tillhouse.functions.text import strip
from tillhouse.operators.cleaning import (
    derive_line_amount,
    filter_valid_lines,
    dedup_key,
)
from tillhouse.operators.dimensions import (
    build_customer_profiles,
    customer_tallies,
    merge_customer_aggregates,
)
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schemas import EXPORT_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, PartitionSpec, Release, Warehouse
from tillhouse.streaming.arrivals import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_batch_writer,
    count_arrivals_by_key,
)

DAILY_REVENUE = "daily_revenue"
CUSTOMER_SEGMENTS = "customer_segments"
CUSTOMER_TALLIES = "customer_tallies"

_BY_MONTH = PartitionSpec(
    "invoice_month", "year(invoice_day) * 100 + month(invoice_day)"
)
_BATCHES_PER_COMPACTION = 50


def track_daily_revenue(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: BusinessRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that maintains ``daily_revenue``: line count, revenue and order count per day and country.

    Late-arriving lines update the totals for their invoice day. Each micro-batch overwrites only the affected month
    partitions.
    """
    group_keys = ["invoice_day", "country"]
    # Emit two rows per line so lines and orders are deduplicated in one pass. The order row has a null ``line``.
    line_and_order_keys = (
        filter_valid_lines(lines, rules)
        .filter(col("invoice_date").isNotNull())
        .select(
            invoice_day().alias("invoice_day"),
            strip("country").alias("country"),
            "invoice_no",
            explode(array(dedup_key(), lit(None))).alias("line"),
        )
    )
    is_line = col("line").isNotNull()
    increments = (
        count_arrivals_by_key(line_and_order_keys, line_and_order_keys.columns)
        .filter("is_new")
        .select(
            *group_keys,
            is_line.cast("bigint").alias("line_count"),
            round_money(col("line.quantity") * col("line.unit_price")).alias("revenue"),
            (~is_line & col("invoice_no").isNotNull()).cast("bigint").alias("orders"),
        )
    )

    def upsert(batch: DataFrame, txn: Transaction) -> None:
        affected_months = _BY_MONTH.parts(batch)
        combined = (
            batch.unionByName(txn.read(DAILY_REVENUE, affected_months))
            if DAILY_REVENUE in txn.tables
            else batch
        )
        totals = combined.groupBy(*group_keys).agg(
            F.sum("line_count").alias("line_count"),
            round_money(sum_or_zero("revenue")).alias("revenue"),
            F.sum("orders").alias("orders"),
        )
        txn.replace_parts(DAILY_REVENUE, totals, _BY_MONTH, affected_months)

    return start_batch_writer(increments, warehouse, DAILY_REVENUE, upsert, options)


def track_customer_segments(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: BusinessRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that maintains ``customer_segments``: first purchase, main country, spend and segment per customer.

    Each micro-batch appends partial aggregates to ``customer_tallies`` and a new profile version for each affected
    customer. ``read_customer_segments`` returns the latest version per customer. Every fifty batches, both tables are
    compacted and their history is dropped.
    """
    new_lines = count_arrivals_by_key(
        filter_valid_lines(lines, rules), EXPORT_COLUMNS
    ).filter("is_new")
    increments = derive_line_amount(new_lines).select(
        "customer_id", "country", "invoice_date", "total_amount"
    )

    def upsert(batch: DataFrame, txn: Transaction) -> None:
        batch_aggregates = txn.append(CUSTOMER_TALLIES, customer_tallies(batch))
        affected_aggregates = txn.read(CUSTOMER_TALLIES).join(
            batch_aggregates, "customer_id", "left_semi"
        )
        profiles = build_customer_profiles(
            merge_customer_aggregates(affected_aggregates), rules
        )
        txn.append(
            CUSTOMER_SEGMENTS,
            profiles.withColumn("release", lit(txn.number).cast("bigint")),
        )
        if len(txn.tables[CUSTOMER_SEGMENTS]["folders"]) > _BATCHES_PER_COMPACTION:
            run_concurrently(
                warehouse.spark,
                lambda: txn.replace(
                    CUSTOMER_TALLIES,
                    merge_customer_aggregates(txn.read(CUSTOMER_TALLIES)),
                ),
                lambda: txn.replace(CUSTOMER_SEGMENTS, _get_latest_profiles(txn)),
            )

    return start_batch_writer(increments, warehouse, CUSTOMER_SEGMENTS, upsert, options)


def read_customer_segments(release: Release) -> DataFrame:
    """Return the latest profile for each customer processed by the stream."""
    return _get_latest_profiles(release).drop("release")


def _get_latest_profiles(release: Release) -> DataFrame:
    latest_profile = max_by(struct("*"), "release").alias("newest")
    return (
        release.read(CUSTOMER_SEGMENTS)
        .groupBy("customer_id")
        .agg(latest_profile)
        .select("newest.*")
    )
