"""Product analytics: revenue net of returns, ABC classification, and entity resolution of stock codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import (
    MONEY_TYPE,
    round_money,
    percentage,
    rounded_percentage,
    sum_or_zero,
)
from tillhouse.functions.text import strip
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.graph import connected_components
from tillhouse.operators.ordering import running_sums
from tillhouse.operators.ranking import RankSpec, with_ranks
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star


def net_product_revenue(star: Star) -> DataFrame:
    """Return each product's revenue and rank before and after returns."""
    is_return = col("is_return")
    amount = col("total_amount")
    gross = round_money(sum_or_zero(when(~is_return, amount)))
    returned = round_money(sum_or_zero(when(is_return, F.abs(amount))))
    totals_df = (
        star.facts.filter(is_return.isNotNull())
        .groupBy("product_key")
        .agg(
            gross.alias("gross_revenue"),
            returned.alias("returned_amount"),
            round_money(gross - returned).alias("net_revenue"),
            rounded_percentage(returned, gross, MONEY_TYPE).alias("return_pct"),
        )
    )
    products_df = materialize(_with_stock_codes(totals_df, star), "net-revenue")
    return with_ranks(
        products_df,
        gross_rank=RankSpec("gross_revenue"),
        net_rank=RankSpec("net_revenue"),
    )


def product_abc(star: Star, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Classify products by descending revenue: A until the cumulative share reaches ``a_pct``, B until ``b_pct``, then C."""
    revenue_df = star.sales.groupBy("product_key").agg(
        round_money(F.sum("total_amount")).alias("revenue")
    )
    positive_revenue_df = _with_stock_codes(revenue_df.filter(col("revenue") > 0), star)
    ranked_df = running_sums(
        positive_revenue_df,
        [],
        [desc("revenue"), "product_key"],
        place=lit(1),
        reached=col("revenue"),
    )

    cumulative_revenue = col("reached")
    total_revenue = col("whole")
    prior_revenue_x100 = (cumulative_revenue - col("revenue")) * 100
    return ranked_df.withColumn(
        "whole", ranked_df.agg(F.sum("revenue")).scalar()
    ).select(
        *positive_revenue_df.columns,
        "place",
        round_money(cumulative_revenue).alias("cumulative_revenue"),
        percentage(cumulative_revenue, total_revenue).alias("cumulative_pct"),
        first_matching_label(
            {
                "A": prior_revenue_x100 < total_revenue * a_pct,
                "B": prior_revenue_x100 < total_revenue * b_pct,
            },
            "C",
        ).alias("abc_class"),
    )


def build_identity_groups(cleaned_df: DataFrame) -> DataFrame:
    """Group stock codes that are transitively linked by shared descriptions. Each group is keyed by its lowest code."""
    valid_df = cleaned_df.filter(col("stock_code").isNotNull())
    code_descriptions_df = materialize(
        valid_df.select(strip("stock_code").alias("node"), "description").distinct(),
        "wordings",
    )
    described_df = code_descriptions_df.filter(col("description") != "")
    # Linking each code to the lowest code with the same description connects them all without generating every pair.
    min_codes_df = described_df.groupBy("description").agg(
        F.min("node").alias("neighbour")
    )
    components_df = connected_components(
        null_safe_join(described_df, min_codes_df, ["description"]).select(
            "node", "neighbour"
        )
    )

    group_sizes_df = components_df.groupBy(col("root").alias("group_code")).agg(
        (count("*") + 1).alias("group_size")
    )
    codes_df = (
        code_descriptions_df.select("node")
        .distinct()
        .join(components_df, "node", "left")
    )
    grouped_df = codes_df.select(
        col("node").alias("stock_code"), coalesce("root", "node").alias("group_code")
    )
    return null_safe_join(grouped_df, group_sizes_df, ["group_code"], "left").fillna(
        {"group_size": 1}
    )


def _with_stock_codes(totals_df: DataFrame, star: Star) -> DataFrame:
    return star.products.select("product_key", "stock_code").join(
        totals_df, "product_key"
    )
