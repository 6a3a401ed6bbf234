"""Predict which customers will buy again soon, to identify those at risk of churn."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from tillhouse.models.holdout import cutoff_day
from tillhouse.operators.customers import get_customer_sales
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star


def repeat_purchase_model(
    star: Star, horizon_days: int = 90, training_periods: int = 4
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the calendar's last ``horizon_days``.

    A logistic regression is trained on snapshots taken 1 to ``training_periods`` horizons before the cutoff, so
    no data after the cutoff leaks into the features or training labels.
    """
    examples = materialize(
        _build_examples(
            star, cutoff_day(star, horizon_days), horizon_days, training_periods
        ),
        "repeat-cases",
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("bought_again").cast("double"),
        }
    )
    train_df = examples.filter(col("periods_back") > 0)
    test_df = examples.filter(col("periods_back") == 0)

    num_examples, num_positives = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        scored_df = (
            LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored_df = test_df
        probability = lit((num_positives + 1) / (num_examples + 2))
    return scored_df.select(
        "customer_key", "bought_again", probability.alias("probability")
    )


def _build_examples(
    star: Star, cutoff: Column, horizon_days: int, training_periods: int
) -> DataFrame:
    """Build point-in-time features and next-horizon labels per customer, at the cutoff and each earlier horizon."""
    age = col("age")
    is_observed = age >= 0
    feature_exprs = [
        F.min(when(is_observed, age)),
        F.max(age),
        count_if(is_observed),
        count_if(age.between(0, horizon_days - 1)),
        count_if(age.between(0, 364)),
        greatest(F.sum(when(is_observed, col("amount"))), lit(0)),
    ]
    return (
        get_customer_sales(star)
        .groupBy("customer_key", "full_date")
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn("periods_back", explode(sequence(lit(0), lit(training_periods))))
        .withColumn(
            "age", datediff(cutoff, "full_date") - col("periods_back") * horizon_days
        )
        .groupBy("customer_key", "periods_back")
        .agg(
            bool_or(is_observed).alias("is_customer"),
            bool_or(age.between(-horizon_days, -1)).alias("bought_again"),
            array(*map(log1p, feature_exprs)).alias("features"),
        )
        .filter("is_customer")
    )
