"""Recommend products that a customer has not bought yet, using association rules mined from co-purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.models.holdout import cutoff_day
from tillhouse.operators.baskets import find_basket_pairs
from tillhouse.operators.customers import get_customer_sales
from tillhouse.operators.frames import explode_records, null_safe_join, union_by_name
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.session import run_concurrently, compute_num_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star

# Partition sizing. These values affect performance only, never results.
_RANKS_PER_ROW = 10_000
_RANKS_PER_BAND = 250_000
_EVIDENCE_PER_TASK = 1_000_000


def product_recommendations(
    star: Star,
    count: int = 10,
    holdout_days: int = 90,
    min_baskets: int = 5,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer, training on all but the last ``holdout_days``.

    A candidate's score is the summed confidence of the association rules that lead to it from the customer's
    purchases. Popularity breaks ties and backfills the list when the rules yield too few candidates.
    """
    history = get_customer_sales(star).filter(
        col("full_date") <= cutoff_day(star, holdout_days)
    )

    def rank_products() -> tuple[DataFrame, DataFrame]:
        purchases_df = materialize(
            history.select("customer_key", "product_key").distinct(), "owned-products"
        )
        buyer_counts = purchases_df.groupBy("product_key").agg(
            F.count("*").alias("buyers")
        )
        return purchases_df, add_row_numbers(
            buyer_counts, [desc("buyers"), "product_key"], "popularity"
        )

    spark = history.sparkSession
    (purchases, ranks), pairs = run_concurrently(
        spark, rank_products, lambda: find_basket_pairs(history, min_baskets)
    )
    rules = materialize(_rules(pairs, ranks, min_confidence), "association-rules")

    # Each rule yields one row per buyer. Spark sizes tasks by their input and cannot anticipate this join fan-out.
    fanout_df = null_safe_join(
        ranks, rules.groupBy("product_key").count(), ["product_key"], "left"
    )
    vote_count = (col("buyers") * coalesce("count", lit(0))).alias("votes")
    fanout_df = materialize(
        fanout_df.select("product_key", "buyers", vote_count), "product-loads"
    )
    num_products, estimated_rows = fanout_df.agg(
        F.count("*"), F.sum(col("votes") + 2 * col("buyers"))
    ).first()
    num_partitions = compute_num_partitions(
        spark, estimated_rows or 0, _EVIDENCE_PER_TASK
    )

    # From here on, products are keyed by popularity rank.
    candidates = union_by_name(
        [
            _join_rule_votes(purchases, rules, fanout_df, num_partitions),
            _popular_candidates(purchases, num_products, count, num_partitions),
            null_safe_join(purchases, ranks, ["product_key"]).select(
                "customer_key", "popularity", lit(True).alias("owned")
            ),
        ]
    )

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc_nulls_last("score"), "popularity"
        )
        return df.withColumn("place", row_number().over(rank_window)).filter(
            col("place") <= count
        )

    # Two-stage top-N: a task scores one band of popularity ranks for a customer and emits only that band's top rows.
    scored_df = (
        candidates.withColumn("band", floor(col("popularity") / _RANKS_PER_BAND))
        .repartition(num_partitions, "customer_key", "band")
        .groupBy("customer_key", "band", "popularity")
        .agg(F.sum("confidence").alias("score"), bool_or("owned").alias("owned"))
        .filter(col("owned").isNull())
    )
    top_n_df = select_top_n(
        select_top_n(scored_df, "customer_key", "band"), "customer_key"
    )
    return null_safe_join(top_n_df, ranks, ["popularity"]).select(
        "customer_key", "place", "product_key"
    )


def _join_rule_votes(
    purchases: DataFrame, rules: DataFrame, fanout_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each rule to the buyers of its antecedent, salting high-fan-out products to mitigate skew."""
    num_salts = least("buyers", ceil(4 * col("votes") / _EVIDENCE_PER_TASK)).alias(
        "salts"
    )
    salt_counts = fanout_df.filter(col("votes") > 0).select("product_key", num_salts)
    join_keys = ["product_key", "salt"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, salt_counts, ["product_key"])
            .withColumn("salt", salt)
            .repartition(num_partitions, *join_keys)
        )

    salted_purchases = salt_and_repartition(
        purchases, pmod(xxhash64("customer_key"), col("salts"))
    )
    replicated_rules = salt_and_repartition(
        rules, explode(sequence(lit(0), col("salts") - 1))
    )
    return salted_purchases.join(replicated_rules.hint("merge"), join_keys).select(
        "customer_key", "popularity", "confidence"
    )


def _rules(pairs: DataFrame, ranks: DataFrame, min_confidence: float) -> DataFrame:
    """Build association rules from an antecedent ``product_key`` to the consequent's ``popularity`` rank.

    Confidence is cast to decimal so that sums, and hence ties, are exact.
    """
    a, b = col("product_a"), col("product_b")
    directed_pairs = pairs.select(
        explode_records(
            [
                {"given": a, "product_key": b, "confidence": col("confidence_a_b")},
                {"given": b, "product_key": a, "confidence": col("confidence_b_a")},
            ]
        )
    )
    return null_safe_join(
        directed_pairs.filter(col("confidence") >= min_confidence),
        ranks,
        ["product_key"],
    ).select(
        col("given").alias("product_key"),
        "popularity",
        col("confidence").cast("decimal(7,6)"),
    )


def _popular_candidates(
    purchases: DataFrame, num_products: int, count: int, num_partitions: int
) -> DataFrame:
    """Return the n + ``count`` most popular products for a customer who bought n, so that ``count`` are unpurchased."""
    first_rank = col("first")
    last_rank = col("last")
    return (
        purchases.groupBy("customer_key")
        .agg(least(F.count("*") + count, lit(num_products)).alias("last"))
        .withColumn("first", explode(sequence(lit(1), last_rank, lit(_RANKS_PER_ROW))))
        .repartition(num_partitions, "customer_key", "first")
        .withColumn("last", least(first_rank + _RANKS_PER_ROW - 1, last_rank))
        .select(
            "customer_key", explode(sequence(first_rank, last_rank)).alias("popularity")
        )
    )
