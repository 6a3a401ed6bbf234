"""Monthly reports computed directly from invoice lines. Line amounts are rounded to match the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    make_date,
    month,
    when,
    year,
)

from tillhouse.functions.dates import invoice_day, month_name
from tillhouse.functions.money import round_money, rounded_percentage, sum_or_zero
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.operators.reports import with_avg_order_value
from tillhouse.rules import DEFAULT_RULES, BusinessRules


def monthly_revenue(cleaned_df: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value for each month that has lines."""
    totals_df = (
        _prepare_monthly_lines(cleaned_df.filter(col("invoice_no").isNotNull()))
        .groupBy("year", "month")
        .agg(
            round_money(F.sum("amount")).alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
        )
        .withColumn("month_name", month_name(make_date("year", "month", lit(1))))
        .select("year", "month", "month_name", "revenue", "orders")
    )
    return with_avg_order_value(totals_df).orderBy("year", "month")


def summarize_unknown_customer_sales(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly revenue and orders for known customers and for guests, whom the warehouse excludes."""
    invoices_df = (
        _prepare_monthly_lines(clean_transactions(lines, rules, keep_guests=True))
        .groupBy("year", "month", isnotnull("customer_id").alias("known"), "invoice_no")
        .agg(F.sum("amount").alias("amount"))
    )
    is_known = col("known")
    amount = col("amount")
    invoice_no = col("invoice_no")
    unknown_revenue = sum_or_zero(when(~is_known, amount))
    return invoices_df.groupBy("year", "month").agg(
        round_money(sum_or_zero(when(is_known, amount))).alias("known_revenue"),
        round_money(unknown_revenue).alias("unknown_revenue"),
        count(when(is_known, invoice_no)).alias("known_orders"),
        count(when(~is_known, invoice_no)).alias("unknown_orders"),
        rounded_percentage(unknown_revenue, F.sum(amount)).alias("unknown_pct"),
    )


def _prepare_monthly_lines(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.filter(col("invoice_date").isNotNull()).withColumns(
        {
            "year": year(invoice_day()),
            "month": month(invoice_day()),
            "amount": round_money(col("total_amount")),
        }
    )
