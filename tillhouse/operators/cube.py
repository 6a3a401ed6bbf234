"""Build the revenue cube with exact distinct counts at every grouping level.

A plain ``cube`` with two distinct counts would shuffle 48 copies of the facts. However, the lines of an invoice
differ mainly by category. Encoding the categories as a bitmap reduces each invoice to one or a few rows,
and only those rows are expanded into grouping sets.

``slot`` is the 1-based category index, with 0 reserved for all categories. Each bitmap ``word`` holds 63 slots.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    grouping,
    isnull,
    lit,
    nullif,
    sequence,
)

from tillhouse.functions.money import round_money
from tillhouse.operators.frames import null_safe_join, salted_join, union_by_name
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.sources.scratch import materialize
from tillhouse.star import Star

# The bit that each attribute sets in the ``rolled_up`` grouping ID when it is rolled up.
_GROUPING_BIT_WEIGHTS = {"year": 8, "region": 4, "slot": 2, "customer_segment": 1}
_INVOICE_ATTRIBUTES = ("year", "region", "customer_segment")
_DISTINCT_COUNT_COLUMNS = ("invoice_no", "customer_key")
_SLOTS_PER_WORD = 63


def revenue_cube(star: Star) -> DataFrame:
    """Aggregate revenue, units, orders and customers by year, region, category and segment, with all subtotals.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up attributes, weighted 8, 4, 2 and 1 in that order.
    """
    category_slots = add_row_numbers(
        star.products.select("product_category").distinct(),
        ["product_category"],
        "slot",
    )
    sales = star.dated_sales.join(star.countries, "country_key")
    for dim_table, join_key in (
        (star.products, "product_key"),
        (star.customers, "customer_key"),
    ):
        sales = salted_join(
            sales, dim_table, [join_key], spread_by="sales_id", counted_in=star.facts
        )
    preaggregated = materialize(
        _aggregate_cells_and_invoices(
            null_safe_join(sales, category_slots, ["product_category"])
        ),
        "cube-base",
    )
    is_cell = col("slot").isNotNull()
    metrics = (
        union_by_name(
            [
                _cube_sums(preaggregated.filter(is_cell)),
                _cube_distinct_counts(preaggregated.filter(~is_cell)),
            ]
        )
        .groupBy("rolled_up", *_GROUPING_BIT_WEIGHTS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("revenue", "units_sold", "orders", "customers")
            ]
        )
    )
    return null_safe_join(metrics, category_slots, ["slot"], "left").select(
        "rolled_up",
        "year",
        "region",
        "product_category",
        "customer_segment",
        round_money(col("revenue")),
        "units_sold",
        "orders",
        "customers",
    )


def _aggregate_cells_and_invoices(sales: DataFrame) -> DataFrame:
    """Compute the sums of each finest-grain cell and the category bitmap of each invoice in a single scan."""
    cell_keys = [*_INVOICE_ATTRIBUTES, "slot"]
    invoice_keys = [*_INVOICE_ATTRIBUTES, *_DISTINCT_COUNT_COLUMNS, "word"]
    return (
        sales.withColumn("word", expr(f"slot DIV {_SLOTS_PER_WORD}"))
        .withColumn("bit", expr(f"shiftleft(1L, int(slot % {_SLOTS_PER_WORD}))"))
        .groupingSets([cell_keys, invoice_keys], *invoice_keys, "slot")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
            bit_or("bit").alias("bits"),
        )
    )


def _cube_sums(cells: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("revenue", "units_sold")]
    return cells.cube(*_GROUPING_BIT_WEIGHTS).agg(
        _grouping_id(*_GROUPING_BIT_WEIGHTS).alias("rolled_up"), *sums
    )


def _cube_distinct_counts(invoices: DataFrame) -> DataFrame:
    """Count distinct orders and customers per grouping set, aggregating by bitmap before exploding it into slots."""
    word, bits = col("word"), col("bits")
    # Every invoice must set slot 0 (all categories), even if all its categories fall in later words.
    first_word_rows = invoices.filter(word > 0).withColumns(
        {"word": lit(0), "bits": lit(0)}
    )
    invoices = invoices.unionByName(first_word_rows).withColumn(
        "bits", bits + (word == 0).cast("int")
    )

    attribute_subsets = [
        subset
        for size in range(len(_INVOICE_ATTRIBUTES) + 1)
        for subset in combinations(_INVOICE_ATTRIBUTES, size)
    ]
    grouping_sets = [
        [*subset, distinct_col, "word"]
        for subset in attribute_subsets
        for distinct_col in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        invoices.groupingSets(
            grouping_sets, *_INVOICE_ATTRIBUTES, *_DISTINCT_COUNT_COLUMNS, "word"
        )
        .agg(
            _grouping_id(*_INVOICE_ATTRIBUTES).alias("level"),
            bit_or(bits).alias("bits"),
        )
        .groupBy("level", *_INVOICE_ATTRIBUTES, word, bits)
        .agg(
            count("invoice_no").alias("orders"),
            count("customer_key").alias("customers"),
        )
        .withColumn("place", explode(sequence(lit(0), lit(_SLOTS_PER_WORD - 1))))
        .filter(getbit(bits, "place") == 1)
        .withColumn("slot", nullif(word * _SLOTS_PER_WORD + col("place"), lit(0)))
        .withColumn(
            "rolled_up",
            col("level") + isnull("slot").cast("int") * _GROUPING_BIT_WEIGHTS["slot"],
        )
    )


def _grouping_id(*attributes: str) -> Column:
    return sum(
        grouping(name).cast("int") * _GROUPING_BIT_WEIGHTS[name] for name in attributes
    )
