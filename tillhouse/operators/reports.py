"""Standard reports on revenue, products, customers and countries.

Unless noted otherwise, reports exclude returns and fact rows with no match in a dimension the report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, rank, row_number

from tillhouse.functions.money import WHOLE_POUNDS_TYPE, round_money
from tillhouse.operators import views
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.ranking import RankSpec, with_ranks
from tillhouse.star import Star

_PRODUCT_COLUMNS = ("stock_code", "description", "product_category")
_MAX_IN_LIST_KEYS = 1000


def monthly_revenue(star: Star) -> DataFrame:
    """Return revenue, order count and average order value for each month with sales."""
    return with_avg_order_value(star.sql(views.MONTHLY_TOTALS)).orderBy("year", "month")


def with_avg_order_value(totals_df: DataFrame) -> DataFrame:
    """Add ``avg_order_value``: revenue per order, rounded to two decimal places."""
    return totals_df.withColumn(
        "avg_order_value", round_money(col("revenue") / col("orders"))
    )


def mom_growth(star: Star) -> DataFrame:
    """Return month-over-month revenue growth, relative to the previous month with sales."""
    return star.sql(views.MONTHLY_VIEW).drop("orders", "cumulative_revenue")


def ytd_revenue(star: Star) -> DataFrame:
    """Return monthly revenue rounded to whole pounds, with the year-to-date total of the rounded values."""
    monthly_df = star.sql(views.MONTHLY_TOTALS).select(
        "year", "month", "month_name", col("revenue").cast(WHOLE_POUNDS_TYPE)
    )
    year_to_date = F.sum("revenue").over(Window.partitionBy("year").orderBy("month"))
    return monthly_df.withColumn(
        "cumulative_revenue", year_to_date.cast(WHOLE_POUNDS_TYPE)
    ).orderBy("year", "month")


def invoice_drilldown(star: Star, invoice_no: str) -> DataFrame:
    """Return an invoice's totals, including returns, with one row per distinct date, customer and country."""
    return (
        star.facts.filter(col("invoice_no") == invoice_no)
        .join(star.dates, "date_key")
        .join(star.countries, "country_key")
        .join(star.customers, "customer_key")
        .groupBy("invoice_no", "full_date", "customer_id", "country_name")
        .agg(
            F.sum("quantity").alias("total_units"),
            round_money(F.sum("total_amount")).alias("total_revenue"),
        )
    )


def country_revenue(star: Star) -> DataFrame:
    """Return revenue, order count and customer count per country of sale, sorted by revenue descending."""
    return star.sql(views.COUNTRY_VIEW).drop("avg_order_value")


def top_countries(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of the country view by revenue."""
    return star.sql(views.COUNTRY_VIEW).limit(count)


def top_products(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    top_products_df = _get_top_products(star, count)
    return top_products_df.select(
        "stock_code",
        "product_category",
        "description",
        "orders",
        "units_sold",
        "revenue",
    )


def top_ranked_products(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of the product view.

    Ranking after the limit is safe because every higher-ranked product is also in the result.
    """
    rank_columns = {
        "category_rank": _rank("revenue", "product_category"),
        "overall_rank": _rank("revenue"),
    }
    return (
        _get_top_products(star, count)
        .withColumns(rank_columns)
        .orderBy(*_ranking_order("revenue", *_PRODUCT_COLUMNS))
    )


def product_category_rank(star: Star) -> DataFrame:
    """Rank every product within its category by revenue rounded to whole pounds."""
    products_df = star.sql(views.PRODUCT_TOTALS).select(
        *_PRODUCT_COLUMNS, col("revenue").cast(WHOLE_POUNDS_TYPE), "units_sold"
    )
    ranked_df = with_ranks(
        products_df, category_rank=RankSpec("revenue", within=("product_category",))
    )
    return ranked_df.orderBy("product_category", "category_rank")


def top_products_per_category(star: Star, count: int = 3) -> DataFrame:
    """Return the top ``count`` products per category by revenue to two decimal places, including ties.

    Spark applies the rank limit in each task before the shuffle, so large categories do not cause skew.
    """
    return (
        star.sql(views.PRODUCT_TOTALS)
        .select(*_PRODUCT_COLUMNS, "revenue", "units_sold")
        .withColumn(
            "category_rank",
            rank().over(
                Window.partitionBy("product_category").orderBy(desc("revenue"))
            ),
        )
        .filter(col("category_rank") <= count)
        .withColumn("category_rank", col("category_rank").cast("bigint"))
        .orderBy("product_category", "category_rank")
    )


def top_customers_per_segment(star: Star, count: int = 5) -> DataFrame:
    """Return each segment's top ``count`` customers by revenue per country of sale, with ties broken."""
    # Unlike the customer view, this report does not group customers by first purchase date.
    customers_df = star.customers.withColumn(
        "first_purchase_date", lit(None).cast("date")
    )
    window = Window.partitionBy("customer_segment").orderBy(
        *_ranking_order("total_revenue", "customer_id", "country_name")
    )
    return (
        star.with_tables(dim_customer=customers_df)
        .sql(views.CUSTOMER_TOTALS)
        .drop("first_purchase_date", "customer_lifespan_days")
        .withColumn("segment_rank", row_number().over(window))
        .filter(col("segment_rank") <= count)
        .withColumn("segment_rank", col("segment_rank").cast("bigint"))
        .orderBy("customer_segment", "segment_rank")
    )


def top_ranked_customers(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of the customer view.

    Ranking after the limit is safe because every higher-ranked customer is also in the result.
    """
    sort_order = _ranking_order(
        "total_revenue",
        "customer_id",
        "country_name",
        "customer_segment",
        "first_purchase_date",
    )
    rank_columns = {
        "segment_rank": _rank("total_revenue", "customer_segment"),
        "overall_rank": _rank("total_revenue"),
    }
    return (
        star.sql(views.CUSTOMER_TOTALS)
        .orderBy(*sort_order)
        .limit(count)
        .withColumns(rank_columns)
        .orderBy(*sort_order)
    )


def _get_top_products(star: Star, count: int) -> DataFrame:
    """Find the top products by revenue first, so the expensive distinct order count runs only for them."""
    sort_order = _ranking_order("revenue", *_PRODUCT_COLUMNS)
    top_products_df = (
        star.sales.groupBy("product_key")
        .agg(F.sum("total_amount").alias("revenue"))
        .join(star.products, "product_key")
        .groupBy(*_PRODUCT_COLUMNS)
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(*sort_order)
        .limit(count)
    )
    key_rows = (
        null_safe_join(star.products, top_products_df, _PRODUCT_COLUMNS, "left_semi")
        .select("product_key")
        .take(_MAX_IN_LIST_KEYS + 1)
    )
    if len(key_rows) <= _MAX_IN_LIST_KEYS:
        # Literal keys are pushed down to the scans. Above the limit, all products are aggregated, with the same result.
        is_top_product = col("product_key").isin([key for (key,) in key_rows])
        star = star.with_tables(
            fact_sales=star.facts.filter(is_top_product),
            dim_product=star.products.filter(is_top_product),
        )
    return star.sql(views.PRODUCT_TOTALS).orderBy(*sort_order).limit(count)


def _ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    return [desc(measure), *map(asc_nulls_last, tie_breakers)]


def _rank(measure: str, *partition_columns: str) -> Column:
    return (
        rank()
        .over(Window.partitionBy(*partition_columns).orderBy(desc(measure)))
        .cast("bigint")
    )
