"""Compare market basket mining with brute-force subset counts under each way of partitioning the work."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark import cloudpickle

from tests.builders import make_df, create_shuffling_session
from tests.comparison import assert_same_rows
from tillhouse.operators import baskets as mining
from tillhouse.operators.baskets import (
    WorkSizes,
    _make_partner_counter,
    find_basket_pairs,
    find_frequent_itemsets,
)

TINY_WORK_SIZES = WorkSizes(products_per_block=3, baskets_per_task=10)


@pytest.fixture(scope="module")
def baskets():
    rng = Random(8)
    products = [-4, 0, 9, 10, 2**40, *range(100, 108)]
    basket_sizes = [13, 13, 12, 11, 11, 10, 9, 8] + [
        rng.randint(1, 4) for _ in range(92)
    ]
    return [sorted(rng.sample(products, size)) for size in basket_sizes]


@pytest.fixture(scope="module")
def sales(spark, baskets):
    session = create_shuffling_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lines = [
        {"invoice_no": str(i), "product_key": key}
        for i, basket in enumerate(baskets)
        for key in basket
    ]
    return make_df(session, lines + lines[::3], "invoice_no string, product_key bigint")


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "sizes"),
    [(9, WorkSizes()), (1, TINY_WORK_SIZES), (9, TINY_WORK_SIZES), (9, WorkSizes(7))],
)
def test_basket_pairs_match_brute_force(sales, baskets, min_baskets, sizes):
    item_counts = count_itemsets(baskets, 1)
    num_baskets = len(baskets)
    expected = [
        (
            a,
            b,
            count,
            count / num_baskets,
            count / item_counts[a,],
            count / item_counts[b,],
            count * num_baskets / item_counts[a,] / item_counts[b,],
        )
        for (a, b), count in count_itemsets(baskets, 2).items()
        if count >= min_baskets
    ]
    assert_same_rows(find_basket_pairs(sales, min_baskets, sizes).collect(), expected)


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "needed"), [(6, "0", 6), (2, "0.071", 8)]
)
def test_frequent_itemsets_match_brute_force(
    sales, baskets, min_baskets, min_share, needed
):
    expected = [
        (",".join(map(str, itemset)), size, support_count)
        for size in range(1, 14)
        for itemset, support_count in count_itemsets(baskets, size).items()
        if support_count >= needed
    ]
    assert max(size for _, size, _ in expected) >= 3
    assert_same_rows(
        find_frequent_itemsets(
            sales, min_baskets, Decimal(min_share), TINY_WORK_SIZES
        ).collect(),
        expected,
    )


def test_very_large_basket_counts_towards_every_pair(spark):
    large_basket_df = spark.range(20_000).selectExpr(
        "'all' AS invoice_no", "id AS product_key"
    )
    two_item_baskets_df = spark.range(20_000).selectExpr(
        "string(id DIV 2) AS invoice_no", "id AS product_key"
    )
    pairs_df = find_basket_pairs(
        large_basket_df.union(two_item_baskets_df), min_baskets=2
    ).select("product_a", "product_b", "baskets")
    assert_same_rows(
        pairs_df.collect(), [(key, key + 1, 2) for key in range(0, 20_000, 2)]
    )


def test_disjoint_large_baskets_require_linear_work(spark, monkeypatch):
    original_tally, partner_counts = mining._tally, []

    def tally_spy(partner_lists):
        partner_counts.append(
            partner_lists.selectExpr("sum(size(partners))").first()[0]
        )
        return original_tally(partner_lists)

    monkeypatch.setattr(mining, "_tally", tally_spy)
    products_df = spark.range(16 * 3000)
    large_baskets_df = products_df.selectExpr(
        "concat('long ', id DIV 3000) AS invoice_no", "id AS product_key"
    )
    two_item_baskets_df = products_df.selectExpr(
        "string(id DIV 2) AS invoice_no", "id AS product_key"
    )
    pairs_df = find_basket_pairs(
        large_baskets_df.union(two_item_baskets_df), min_baskets=2
    ).select("product_a", "product_b", "baskets")
    assert_same_rows(
        pairs_df.collect(), [(key, key + 1, 2) for key in range(0, 48_000, 2)]
    )
    assert partner_counts == [24_000]


def test_partner_counter_unpickles_on_executors_without_this_package():
    unpickle_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(_make_partner_counter()),
        check=True,
    )
