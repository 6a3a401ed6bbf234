"""Test holdout accuracy on sample data, and edge cases and data leakage on small synthetic star schemas."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice
from random import Random

import numpy as np
import pytest

from tests.builders import make_date_rows, make_fact, to_date_key, make_star, values
from tests.comparison import assert_same_rows, collect_spark_result, run_duckdb_query
from tillhouse.models.categories import classify_products
from tillhouse.models.clusters import customer_clusters
from tillhouse.models.forecast import daily_revenue_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.repeat_purchase import repeat_purchase_model
from tillhouse.queries.sql_parts import DATED_SALES
from tillhouse.sources.tables import read_stored_star

LAST_DAY = date(2024, 12, 31)
SALES_WITH_AGE_SQL = f"(SELECT *, (SELECT max(full_date) FROM wh_date) - full_date AS age FROM {DATED_SALES})"


def make_2024_star(spark, facts, **dimensions):
    return make_star(
        spark, facts, dim_date=make_date_rows(date(2024, 1, 1), LAST_DAY), **dimensions
    )


def make_sale(days_before_end, **columns):
    return make_fact(
        date_key=to_date_key(LAST_DAY - timedelta(days_before_end)), **columns
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_ordered_by_spend(spark, data_root, size):
    customers = customer_clusters(
        read_stored_star(spark, f"{data_root}/{size}")
    ).collect()
    features = np.array(
        [(row.recency_days, row.frequency, row.monetary) for row in customers], float
    )
    labels = np.array([row.cluster_id for row in customers])
    log_features = np.log1p(features.clip(0))
    scaled = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array(
        [scaled[labels == cluster_id].mean(0) for cluster_id in range(4)]
    )

    assert np.all(
        np.diff([features[labels == cluster_id, 2].mean() for cluster_id in range(4)])
        > 0
    )
    assert (
        np.mean(((scaled[:, None] - centroids) ** 2).sum(2).argmin(1) == labels) >= 0.9
    )
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.45 * (scaled**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [-5, 900]])
def test_clustering_handles_fewer_distinct_customers_than_clusters(spark, amounts):
    facts = [
        make_fact(customer_key=key, total_amount=Decimal(amount))
        for key, amount in enumerate(amounts)
    ]
    result_df = customer_clusters(
        make_star(spark, [*facts, make_fact(customer_key=None)])
    )
    sorted_amounts = sorted(set(amounts))
    assert values(result_df, "monetary", "cluster_id") == [
        (amount, sorted_amounts.index(amount)) for amount in amounts
    ]


@pytest.mark.parametrize(("size", "accuracy"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_classifier_meets_holdout_accuracy(spark, data_root, size, accuracy):
    predictions_df = classify_products(
        read_stored_star(spark, f"{data_root}/{size}").products
    )
    holdout_rows = predictions_df.filter(
        "held_out AND stored_category != 'Uncategorized'"
    ).collect()
    assert (
        np.mean([row.stored_category == row.predicted_category for row in holdout_rows])
        >= accuracy
    )


def test_classifier_predicts_only_training_labels(spark):
    products = {
        1: ("RED VASE", "Decor", "Decor"),
        2: ("RED SPADE", "Garden", "Garden"),
        3: ("JADE SPADE", "Garden", "Garden"),
        4: ("\xa0vase ", "Uncategorized", "Decor"),
        5: ("VASE", "Held out", "Decor"),
        6: ("", None, "Garden"),
        10: ("NEVER SEEN", "Held out", "Garden"),
    }
    product_rows = [
        {"product_key": key, "description": text, "product_category": label}
        for key, (text, label, _) in products.items()
    ]
    star = make_star(
        spark,
        [],
        dim_product=[
            *product_rows,
            {"product_key": 7, "product_category": "Undescribed"},
        ],
    )
    predictions = dict(
        values(classify_products(star.products), "product_key", "predicted_category")
    )
    assert predictions == {key: expected for key, (*_, expected) in products.items()}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_repeat_purchase_model_meets_auc_threshold(spark, data_root, size):
    customers = repeat_purchase_model(
        read_stored_star(spark, f"{data_root}/{size}")
    ).collect()
    positive_scores = np.array(
        [row.probability for row in customers if row.bought_again]
    )
    negative_scores = np.array(
        [row.probability for row in customers if not row.bought_again]
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5
    assert auc >= 0.72


def test_holdout_sales_change_label_but_not_probability(spark):
    rng = Random(2)
    history = [
        make_sale(rng.randrange(90, 365), customer_key=rng.randrange(30))
        for _ in range(90)
    ]
    holdout = [make_sale(89, customer_key=key) for key in range(20, 40)]
    baseline_df, with_holdout_df = (
        repeat_purchase_model(make_2024_star(spark, facts))
        for facts in (history, history + holdout)
    )
    assert_same_rows(
        with_holdout_df.drop("bought_again").collect(),
        baseline_df.drop("bought_again").collect(),
    )
    assert all(
        row.bought_again == (row.customer_key >= 20)
        for row in with_holdout_df.collect()
    )


def test_probability_defaults_to_half_with_insufficient_history(spark):
    assert values(
        repeat_purchase_model(make_2024_star(spark, [make_sale(90)])), "probability"
    ) == [0.5]


def test_recommendations_beat_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = f"SELECT DISTINCT customer_key, product_key, age < 90 FROM {SALES_WITH_AGE_SQL} WHERE customer_key IS NOT NULL"
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for customer, product, is_holdout in run_duckdb_query(sql, data_dir).rows:
        (holdout_items if is_holdout else train_items)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in product_recommendations(
        read_stored_star(spark, data_dir)
    ).collect():
        recommendations[customer][rank] = product
    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for customer, items_by_rank in recommendations.items():
        assert (
            sorted(items_by_rank) == list(range(1, 11))
            and len(set(items_by_rank.values()) - train_items[customer]) == 10
        )
        baseline = islice(
            (
                product
                for product in best_sellers
                if product not in train_items[customer]
            ),
            10,
        )
        hits += len(holdout_items[customer].intersection(items_by_rank.values()))
        baseline_hits += len(holdout_items[customer].intersection(baseline))
    assert hits > 1.2 * baseline_hits


def test_recommendations_backfill_from_full_history_and_exclude_holdout(spark):
    purchases = {1: range(30), 2: range(28), 3: [29]}
    history = [
        make_sale(
            90,
            customer_key=customer,
            product_key=product,
            invoice_no=f"{customer}-{product}",
        )
        for customer, products in purchases.items()
        for product in products
    ]
    excluded_sales = [
        make_sale(89, customer_key=3, product_key=99),
        make_sale(89, customer_key=4),
        make_sale(90, customer_key=None, product_key=98),
    ]
    result_df = product_recommendations(make_2024_star(spark, history + excluded_sales))
    assert values(result_df, *result_df.columns) == [
        (2, 1, 29),
        (2, 2, 28),
        *[(3, key + 1, key) for key in range(10)],
    ]


def test_forecast_beats_trailing_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = f"""
        SELECT product_category, sum(total_amount) / 28 FROM {SALES_WITH_AGE_SQL} JOIN wh_product USING (product_key)
        WHERE age BETWEEN 28 AND 55 GROUP BY 1
    """
    baseline = dict(run_duckdb_query(sql, data_dir).rows)
    rows = daily_revenue_forecast(read_stored_star(spark, data_dir)).collect()
    errors = [
        np.abs(np.array([forecast, baseline.get(category, 0)]) - float(actual))
        for category, _, actual, forecast in rows
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error <= 0.85 * baseline_error


def test_forecast_follows_weekly_seasonality_and_ignores_holdout(spark):
    history = [
        make_sale(age, total_amount=Decimal(10 * (age % 7)))
        for age in range(28, 28 * 12)
        if age % 7
    ]
    edge_case_sales = [
        make_sale(3, total_amount=Decimal(9999)),
        make_sale(360, product_key=2),
        make_sale(3, product_key=3),
        make_sale(350, product_key=4),
    ]
    products = [
        {"product_category": category}
        for category in ("Steady", "Discontinued", "New", None)
    ]
    result_df = daily_revenue_forecast(
        make_2024_star(spark, history + edge_case_sales, dim_product=products)
    ).drop("actual_revenue")
    expected = [
        (category, LAST_DAY - timedelta(age), level * (age % 7))
        for category, level in (("Steady", 10.0), ("Discontinued", 0.0))
        for age in range(28)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_forecast_uses_all_years_and_follows_annual_seasonality(spark):
    def run_forecast(history):
        star = make_star(
            spark,
            history,
            dim_date=make_date_rows(LAST_DAY - timedelta(1200), LAST_DAY),
        )
        return values(daily_revenue_forecast(star), "forecast_revenue")

    seasonal_sales = [
        make_sale(age, total_amount=Decimal(9 if age % 364 < 28 else 1))
        for age in range(28, 28 * 28)
    ]
    assert run_forecast(seasonal_sales) == pytest.approx([3] * 28)
    # In the most recent year only, most periods have sales on a single weekday.
    sparse_sales = [
        make_sale(age)
        for age in range(28, 28 * 42)
        if age % 7 == 0 or not 28 * 6 <= age < 28 * 13
    ]
    assert run_forecast(sparse_sales) == pytest.approx([2] * 28)


def test_recommendation_partitions_scale_with_data_without_changing_results(
    spark, monkeypatch
):
    history = [
        make_sale(
            90,
            customer_key=customer,
            product_key=(customer + step * step) % 12,
            invoice_no=str(customer),
        )
        for customer in range(100)
        for step in range(3)
    ]
    star = make_2024_star(spark, history)
    expected = product_recommendations(star, count=4).collect()

    monkeypatch.setattr("tillhouse.models.recommendations._EVIDENCE_PER_TASK", 100)
    monkeypatch.setattr("tillhouse.models.recommendations._RANKS_PER_BAND", 5)
    result = collect_spark_result(product_recommendations(star, count=4))
    # Each of the 300 purchases yields eight rows: six rules, one popularity candidate and one already-purchased flag.
    num_partitions = max(24, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"hashpartitioning\(customer_key#\w+, band#\w+, {num_partitions}\)",
        result.plan,
    )
    assert len(expected) == 400
    assert_same_rows(result.rows, expected)
