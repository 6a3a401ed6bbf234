"""Compare distributed ordering operators with plain Python on skewed data where one group spans all partitions."""

from __future__ import annotations

from bisect import bisect_right
from decimal import Decimal
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.builders import make_df, values
from tests.comparison import assert_same_rows
from tillhouse.operators import ordering
from tillhouse.operators.ranking import RankSpec, with_ranks

GROUPS = (None, "a", "hot", "z")


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    return [
        {
            "position": position,
            "kind": rng.choices(GROUPS, (1, 1, 12, 1))[0],
            "amount": rng.choice([None, *range(-9, 40)]),
            "colour": rng.choices(("red", "jade"), (9, 1))[0],
        }
        for position in sorted(rng.sample(range(-(2**62), 2**62, 3), 400))
    ]


@pytest.fixture(scope="module")
def rows(scattered, records):
    shuffled = Random(4).sample(records, len(records))
    return make_df(
        scattered, shuffled, "position bigint, kind string, amount int, colour string"
    )


def filter_by_group(records, group):
    return [record for record in records if record["kind"] == group]


def test_row_numbers_are_consecutive_from_offset(rows, records):
    numbered_df = ordering.add_row_numbers(rows, ["position"], "key", after=100)
    assert values(numbered_df, "key", "position") == [
        (key, record["position"]) for key, record in enumerate(records, 101)
    ]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_row_numbers_with_fewer_rows_than_partitions(scattered, count):
    assert (
        values(
            ordering.add_row_numbers(scattered.range(count), [desc("id")], "key"), "key"
        )
        == [1, 2][:count]
    )


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(ordering.running_sums, sum), (ordering.running_maxima, max)],
)
def test_running_aggregates_span_partitions(rows, records, operator, combine):
    expected = []
    for group in GROUPS:
        amounts = []
        for record in filter_by_group(records, group):
            amounts += [] if record["amount"] is None else [record["amount"]]
            expected.append((record["position"], combine(amounts) if amounts else None))
    result_df = operator(rows, ["kind"], ["position"], so_far=col("amount"))
    assert values(result_df, "position", "so_far") == sorted(expected)


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_quantiles_are_exact(rows, records, method):
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "most": 1.0}
    amounts = {
        group: [
            r["amount"]
            for r in filter_by_group(records, group)
            if r["amount"] is not None
        ]
        for group in GROUPS
    }
    expected = [
        (
            group,
            *np.quantile(amounts[group], list(probabilities.values()), method=method),
        )
        for group in GROUPS
    ]
    result_df = ordering.exact_quantiles(
        rows, ["kind"], "amount", probabilities, interpolate=method == "linear"
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("colours", [("red", "jade"), ("red",)])
def test_consecutive_runs_are_merged_across_partitions(rows, records, colours):
    expected = []
    for group in GROUPS:
        filtered = [
            record
            for record in filter_by_group(records, group)
            if record["colour"] in colours
        ]
        for run_number, (colour, run) in enumerate(
            groupby(filtered, lambda record: record["colour"]), 1
        ):
            positions = [record["position"] for record in run]
            expected.append((group, run_number, colour, positions[0], len(positions)))
    result_df = ordering.collapse_runs(
        rows.filter(col("colour").isin(*colours)), ["kind"], ["position"], "colour"
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("count", [0, 1, 8, 37])
def test_step_value_lookup_matches_bisect(rows, records, count):
    lower_bounds = sorted(
        record["position"] for record in Random(count).sample(records, count)
    )
    result_df = ordering.with_step_value(
        rows,
        "position",
        {bound: index for index, bound in enumerate(lower_bounds, 1)},
        "step",
    )
    expected = [
        (record["position"], bisect_right(lower_bounds, record["position"]) or None)
        for record in records
    ]
    assert values(result_df, "position", "step") == expected


def test_ranks_are_exact_for_ties_adjacent_and_extreme_values(scattered):
    rng = Random(5)
    extreme_values = [10**21, 10**21 + 1, -(10**21)]
    adjacent_values = range(99_990, 100_010)
    pence = [
        0,
        0,
        1,
        -1,
        *extreme_values,
        *adjacent_values,
        *rng.sample(range(-9999, 9999), 60),
    ]
    pairs = [(rng.choice(GROUPS), Decimal(rng.choice(pence)) / 100) for _ in range(300)]
    records = [{"kind": kind, "amount": amount} for kind, amount in pairs]
    df = make_df(scattered, records, "kind string, amount decimal(22,2)")
    expected = [
        (
            kind,
            amount,
            1 + sum(a > amount for _, a in pairs),
            1 + sum(a < amount and k == kind for k, a in pairs),
        )
        for kind, amount in pairs
    ]
    assert_same_rows(
        with_ranks(
            df, overall=RankSpec("amount"), lowest=RankSpec("-amount", ("kind",))
        ).collect(),
        expected,
    )
