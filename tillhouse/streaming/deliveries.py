"""Merge deliveries into the stored star schema as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.incremental import write_deliveries
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_batch_writer,
)


def merge_arriving_deliveries(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: BusinessRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Commit each batch's new dimension members and facts atomically. Batch order and boundaries do not matter."""
    return start_batch_writer(
        deliveries_df,
        warehouse,
        "deliveries",
        partial(write_deliveries, rules=rules),
        options,
    )
