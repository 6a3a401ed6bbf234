"""Product classifier trained on staff-assigned labels, for products that the keyword rules miss or misclassify.

Each word in a description casts a weighted vote for the categories it co-occurs with in the training data. The
model is a DataFrame that is joined and never collected to the driver, so the vocabulary can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from tillhouse.operators.frames import null_safe_join
from tillhouse.rules import DEFAULT_RULES, BusinessRules
from tillhouse.sources.scratch import materialize


def classify_products(
    products: DataFrame, holdout_modulus: int = 5, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Predict a category for every product that has a description.

    Products whose key is a multiple of ``holdout_modulus`` are held out from training to measure accuracy.
    """
    described_df = products.filter(col("description").isNotNull()).select(
        "product_key",
        "description",
        col("product_category").alias("stored_category"),
        (col("product_key") % holdout_modulus == 0).alias("held_out"),
    )
    is_labelled = col("stored_category") != rules.category_without_description
    train_df = described_df.filter(is_labelled & ~col("held_out")).withColumnRenamed(
        "stored_category", "label"
    )

    # Spark underestimates the size of exploded rows. A left join prevents it from broadcasting them.
    words = described_df.repartition("product_key").select("product_key", _words())
    predictions = (
        null_safe_join(
            words, materialize(word_votes(train_df), "word-votes"), ["word"], "left"
        )
        .groupBy("product_key", "label")
        .agg(F.sum("vote").alias("score"))
        .groupBy("product_key")
        .agg(_best_label("score").alias("label"))
    )
    majority_label = (
        train_df.groupBy("label").count().agg(_best_label("count")).scalar()
    )
    return described_df.join(predictions, "product_key", "left").select(
        "product_key",
        "stored_category",
        "held_out",
        coalesce("label", majority_label).alias("predicted_category"),
    )


def word_votes(train_df: DataFrame) -> DataFrame:
    """Train the model by computing a ``vote`` weight for each ``word`` and ``label`` pair.

    The weight is the square of the label's share of the word's examples, smoothed by adding one to the denominator.
    A noun that nearly always has one label therefore outweighs both colours, which occur with every label, and
    words seen only once. Weights are decimals so that sums, and hence ties, do not depend on summation order.
    """
    counts = train_df.select(_words(), "label").groupBy("word", "label").count()
    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return counts.select(
        "word", "label", (share * share).cast("decimal(8,7)").alias("vote")
    )


def _words() -> Column:
    case_folded = upper(lower("description"))
    return explode(
        array_distinct(regexp_extract_all(case_folded, lit(r"[\p{L}\p{N}]+"), 0))
    ).alias("word")


def _best_label(score_col: str) -> Column:
    return F.min(when(isnotnull("label"), struct(-col(score_col), "label")))["label"]
