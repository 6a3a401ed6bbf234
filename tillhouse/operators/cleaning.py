"""Clean raw invoice lines and report every rejected line.

Five rules are row-level filters; the sixth drops exact duplicates and is the only one that shuffles.
Text is normalized last, so code ``m`` is kept as ``M`` and lines that differ only in case are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, upper, when

from tillhouse.functions.labels import first_matching_label, is_cancellation
from tillhouse.functions.money import line_amount, percentage_of_rows, sum_or_zero
from tillhouse.functions.text import strip_upper
from tillhouse.operators.copies import aggregate_duplicates
from tillhouse.operators.frames import aggregate_by_label, null_safe_join, union_by_name
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.schemas import EXPORT_COLUMNS, RAW_LINES_SCHEMA

DUPLICATES = "duplicates"


def rejection_conditions(rules: BusinessRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the rejection conditions by reason, in order of precedence. No condition evaluates to null."""
    code = col("stock_code")
    quantity = col("quantity")
    price = col("unit_price")
    return {
        "null_customer_id": col("customer_id").isNull(),
        "cancelled_orders": is_cancellation(rules),
        "non_product_codes": code.isNotNull() & code.isin(*rules.non_product_codes),
        "invalid_quantity": quantity.isNull() | (quantity <= 0),
        "invalid_price": price.isNull() | (price <= 0),
    }


def first_rejection_reason(rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return the first rejection reason that applies to a line, or null if the line is valid."""
    return first_matching_label(rejection_conditions(rules))


def dedup_key() -> Column:
    """Return the deduplication key, a struct of all export columns. Null fields compare as equal."""
    return struct(*EXPORT_COLUMNS)


def drop_null_customers(lines: DataFrame) -> DataFrame:
    """Drop guest lines, which have a null customer ID."""
    return lines.filter(~rejection_conditions()["null_customer_id"])


def drop_cancelled(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Drop cancellations."""
    return lines.filter(~is_cancellation(rules))


def drop_non_products(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Drop postage, fees and adjustments by exact match on stock code."""
    return lines.filter(~rejection_conditions(rules)["non_product_codes"])


def drop_bad_quantity(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity."""
    return lines.filter(~rejection_conditions()["invalid_quantity"])


def drop_bad_price(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive price, including prices below a penny."""
    return lines.filter(~rejection_conditions()["invalid_price"])


def filter_valid_lines(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES, keep_guests: bool = False
) -> DataFrame:
    """Return the valid lines, including duplicates. The predicates are pushed down to the scan."""
    for reason, condition in rejection_conditions(rules).items():
        if not (keep_guests and reason == "null_customer_id"):
            lines = lines.filter(~condition)
    return lines


def drop_duplicate_rows(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all export columns, keeping the first occurrence. Hot keys are aggregated before the shuffle.

    ``within`` lists additional grouping columns; each group is deduplicated independently.
    """
    min_source_order = F.min("source_order").alias("source_order")
    deduplicated = aggregate_duplicates(
        lines.withColumn("line", dedup_key()), [min_source_order], *within
    )
    return deduplicated.select("source_order", "line.*", *within)


def normalize_text(lines: DataFrame) -> DataFrame:
    """Strip and uppercase descriptions. Stock codes are uppercased but not stripped."""
    return lines.withColumns(
        {"description": strip_upper("description"), "stock_code": upper("stock_code")}
    )


def derive_line_amount(lines: DataFrame) -> DataFrame:
    """Add the exact ``total_amount``, and ``is_return``, which is false for every cleaned line."""
    return lines.withColumns({"total_amount": line_amount(), "is_return": lit(False)})


def clean_transactions(
    lines: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
    *,
    keep_guests: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Filter, deduplicate and normalize raw lines, and add their amounts, for loading into the warehouse."""
    return derive_line_amount(
        normalize_text(
            drop_duplicate_rows(filter_valid_lines(lines, rules, keep_guests), within)
        )
    )


def clean_without_dedup(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Clean lines without deduplicating. This avoids a shuffle when only distinct or first values are needed."""
    return derive_line_amount(normalize_text(filter_valid_lines(lines, rules)))


def cleaning_funnel(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build the data quality report: initial row count, rows removed by each rule, and final row count."""
    is_valid = col("fault").isNull()
    # Invalid lines need no deduplication, so a null key pre-aggregates them to one row per reason before the shuffle.
    labeled = lines.withColumn("fault", first_rejection_reason(rules)).withColumn(
        "line", when(is_valid, dedup_key())
    )
    groups = aggregate_duplicates(labeled, [F.count("*").alias("count")], "fault")

    count = col("count")
    steps = {
        "initial_rows": sum_or_zero(count),
        **{
            reason: sum_or_zero(when(col("fault") == reason, count))
            for reason in rejection_conditions(rules)
        },
        DUPLICATES: sum_or_zero(when(is_valid, count - 1)),
        "total_removed": sum_or_zero(count) - count_if(is_valid),
        "final_rows": count_if(is_valid),
    }
    metrics = {
        name: {
            "step": lit(step),
            "row_count": row_count,
            "pct": percentage_of_rows(row_count, sum_or_zero(count)),
        }
        for step, (name, row_count) in enumerate(steps.items(), 1)
    }
    return aggregate_by_label(groups, "metric", metrics)


def rejected_lines(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Return every rejected line unmodified, with its ``reason`` and, for duplicates, the line it duplicates."""
    invalid = lines.withColumn("reason", first_rejection_reason(rules)).filter(
        col("reason").isNotNull()
    )
    valid = filter_valid_lines(lines, rules)
    aggregations = [
        F.min("source_order").alias("duplicate_of"),
        F.count("*").alias("copies"),
    ]
    duplicate_groups = (
        aggregate_duplicates(valid.withColumn("line", dedup_key()), aggregations)
        .filter(col("copies") > 1)
        .select("line.*", "duplicate_of")
    )
    duplicates = (
        null_safe_join(valid, duplicate_groups, EXPORT_COLUMNS)
        .filter(col("source_order") > col("duplicate_of"))
        .withColumn("reason", lit(DUPLICATES))
    )
    return union_by_name([invalid, duplicates]).select(
        *RAW_LINES_SCHEMA.names, "reason", "duplicate_of"
    )
