"""Release retention: expire old releases and reclaim the storage that only they reference."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tillhouse.functions.money import MONEY_TYPE, round_money, sum_or_zero
from tillhouse.operators.validation import flag_orphans
from tillhouse.plans.incremental import merge_deliveries
from tillhouse.plans.load import import_star
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_delivered_lines, read_stored_star
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import DIMENSIONS

RETAINED_RELEASES = 3
_REPORT_SCHEMA = (
    "release_no int, delivered_at string, retained boolean, "
    f"fact_rows bigint, revenue {MONEY_TYPE}, orphan_rows bigint, removed_folders bigint"
)


def expire_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored star schema and then each delivery, and expire all but the latest three releases.

    Return one row per release, with totals read back from the retained ones.
    """
    warehouse = import_star(
        read_stored_star(spark, data_dir), Warehouse.in_scratch(spark)
    )
    delivered_lines = read_delivered_lines(spark, data_dir)
    delivered_at = col("delivered_at")
    # Collects only one row per delivery. Cast to string so the timestamps do not depend on the time zone.
    delivery_times = (
        delivered_lines.select(delivered_at)
        .dropna()
        .distinct()
        .orderBy(delivered_at)
        .select(delivered_at.cast("string"))
        .collect()
    )
    releases = {None: warehouse.current()}
    for (delivery_time,) in delivery_times:
        releases[delivery_time] = merge_deliveries(
            delivered_lines.filter(
                delivered_at == lit(delivery_time).cast("timestamp_ntz")
            ),
            warehouse,
        )

    removed_folders = warehouse.expire(RETAINED_RELEASES)
    retained_numbers = range(warehouse.oldest_number(), warehouse.current().number + 1)
    totals = dict(
        zip(
            retained_numbers,
            run_concurrently(
                spark,
                *[
                    partial(_summarize_release, warehouse, number)
                    for number in retained_numbers
                ],
            ),
        )
    )
    report_rows = []
    for index, (delivery_time, release) in enumerate(releases.items()):
        metrics = totals.get(release.number, (None, None, None))
        report_rows.append(
            (
                index,
                delivery_time,
                release.number in retained_numbers,
                *metrics,
                sum(map(release.uses, removed_folders)),
            )
        )
    return spark.createDataFrame(report_rows, _REPORT_SCHEMA).withColumn(
        "delivered_at", delivered_at.cast("timestamp_ntz")
    )


def _summarize_release(warehouse: Warehouse, number: int) -> tuple:
    """Return a release's fact row count, total revenue and count of orphan rows (facts missing a dimension member)."""
    is_orphan = greatest(*[f"no_{dimension.name}" for dimension in DIMENSIONS])
    facts = flag_orphans(warehouse.release(number).star())
    return facts.agg(
        count("*"), round_money(sum_or_zero("total_amount")), count_if(is_orphan)
    ).first()
