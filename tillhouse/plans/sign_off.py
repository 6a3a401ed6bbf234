"""Reconcile an export with the warehouse after a full load, by line count and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import line_amount, round_money, sum_or_zero
from tillhouse.operators.cleaning import rejected_lines
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans.load import REJECTED_LINES
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.sources.csv_export import filter_valid_records
from tillhouse.sources.scratch import job_scratch
from tillhouse.sources.warehouse import Release, Warehouse

LINE_OUTCOMES = "line_outcomes"
EXPORT_RECONCILIATION = "export_reconciliation"


def reconcile_export(
    records_df: DataFrame, warehouse: Warehouse, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Determine the outcome of each parsed record of the export just loaded, and aggregate by file and outcome.

    Writes the outcomes to ``line_outcomes`` and the totals to ``export_reconciliation``, and returns the totals.
    """
    txn = warehouse.draft()
    with job_scratch(warehouse.spark):
        txn.replace(LINE_OUTCOMES, line_outcomes(records_df, txn, rules))
    totals_df = (
        txn.read(LINE_OUTCOMES)
        .groupBy("file_name", "outcome")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("source_amount").cast("decimal(38,6)").alias("source_amount"),
            round_money(sum_or_zero("stored_amount")).alias("stored_amount"),
        )
    )
    txn.replace(EXPORT_RECONCILIATION, totals_df)
    return txn.publish().read(EXPORT_RECONCILIATION)


def line_outcomes(
    records_df: DataFrame, release: Release, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's file, line number, ``outcome`` and ``source_amount``.

    The outcome is ``skipped``, ``unreadable``, the name of a cleaning rule, ``unmatched``, ``unfit`` or ``stored``.
    Stored records also have the ``sales_id`` and ``stored_amount`` of their fact row.
    """
    reason = col("reason")
    load_rejection_outcome = when(reason.startswith("missing_"), "unmatched").otherwise(
        "unfit"
    )
    rejected_df = rejected_lines(filter_valid_records(records_df), rules).select(
        "source_order", reason.alias("removal")
    )
    rejected_df = rejected_df.union(
        release.read(REJECTED_LINES).select("source_order", load_rejection_outcome)
    )

    unparsed_outcome = first_matching_label(
        {"skipped": col("skipped"), "unreadable": reason.isNotNull()}
    )
    outcomes_df = records_df.join(rejected_df, "source_order", "left").select(
        "source_order",
        "file_name",
        "line_number",
        coalesce(unparsed_outcome, "removal", lit("stored")).alias("outcome"),
        when(unparsed_outcome.isNull(), line_amount()).alias("source_amount"),
    )
    # A full load assigns sales_id sequentially from 1 in source order.
    is_stored = col("outcome") == "stored"
    numbered_df = add_row_numbers(outcomes_df, [~is_stored, "source_order"], "number")
    stored_df = release.star().facts.select(
        "sales_id", col("total_amount").alias("stored_amount")
    )
    return numbered_df.join(
        stored_df, is_stored & (col("number") == col("sales_id")), "left"
    ).drop("number")
