"""Market basket analysis. A basket is the set of distinct products on one invoice.

All counts are exact, but the pairs within a basket are never exploded into rows:

- Products are numbered by ascending frequency. Each is shuffled with arrays of its partners, the more frequent
  products in its baskets. A task counts them in a streaming pass and emits only partners that meet minimum support.
- A product in very many baskets is salted across several tasks, whose partial counts are then summed.
- A pair with a minimum support of n baskets must occur outside the n - 1 longest baskets of its rarer product. Those
  are deferred, then counted only for the remaining candidate pairs. Other long baskets are split into blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.frames import null_safe_join, union_by_name
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class WorkSizes:
    """Block and task sizing. These values affect performance only, never results."""

    products_per_block: int = 1024
    baskets_per_task: int = 200_000


@dataclass(frozen=True)
class _FilteredBaskets:
    """Baskets filtered to the products that appear in at least ``min_baskets`` baskets."""

    count: int
    min_baskets: int
    long_ones: DataFrame | None
    products: DataFrame
    items: DataFrame


def find_basket_pairs(
    sales: DataFrame, min_baskets: int = 5, sizes: WorkSizes = WorkSizes()
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with support, confidence and lift."""
    baskets = _build_baskets(sales, min_baskets, Decimal(0), sizes)
    a = least("rarer", "commoner")
    b = greatest("rarer", "commoner")
    pair_count = col("baskets")
    return _find_frequent_pairs(baskets, sizes).select(
        a["product_key"].alias("product_a"),
        b["product_key"].alias("product_b"),
        pair_count,
        (pair_count / baskets.count).alias("support"),
        (pair_count / a["baskets"]).alias("confidence_a_b"),
        (pair_count / b["baskets"]).alias("confidence_b_a"),
        (pair_count / a["baskets"] / (b["baskets"] / baskets.count)).alias("lift"),
    )


def find_frequent_itemsets(
    sales: DataFrame,
    min_baskets: int = 20,
    min_support: Decimal = Decimal("0.0001"),
    sizes: WorkSizes = WorkSizes(),
) -> DataFrame:
    """Return itemsets of any size that occur in at least ``min_baskets`` and a ``min_support`` fraction of baskets.

    Itemsets grow by one product per pass. Each occurrence of an itemset carries its candidate extensions from
    that basket; identical occurrences are merged, and each pass prunes the candidates further.
    """
    baskets = _build_baskets(sales, min_baskets, min_support, sizes)
    pairs = materialize(_find_frequent_pairs(baskets, sizes), "frequent-pairs")
    itemset_dfs = [
        baskets.products.select(array("product_key").alias("itemset"), "baskets"),
        pairs.select(
            array("rarer.product_key", "commoner.product_key").alias("itemset"),
            "baskets",
        ),
    ]

    occurrences = _occurrences_with_partners(baskets.items, pairs)
    while True:
        occurrences = materialize(_extend_itemsets(occurrences), "occurrences")
        extensions = materialize(
            occurrences.select(
                "itemset", explode("rest").alias("product_key"), "baskets"
            )
            .groupBy("itemset", "product_key")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= baskets.min_baskets),
            "extensions",
        )
        itemset_dfs.append(
            extensions.select(
                array_append("itemset", col("product_key")).alias("itemset"), "baskets"
            )
        )
        extendable_df = extensions.groupBy("itemset").agg(
            collect_list("product_key").alias("frequent")
        )
        extendable_df = extendable_df.filter(size("frequent") > 1)
        if extendable_df.isEmpty():
            break
        pruned_candidates = array_intersect("rest", "frequent")
        occurrences = null_safe_join(
            occurrences, extendable_df, ["itemset"]
        ).withColumn("rest", pruned_candidates)

    keys = array_join(sort_array("itemset").cast("array<string>"), ",")
    return union_by_name(itemset_dfs).select(
        keys.alias("product_keys"), size("itemset").alias("set_size"), "baskets"
    )


def _build_baskets(
    sales: DataFrame, min_baskets: int, min_support: Decimal, sizes: WorkSizes
) -> _FilteredBaskets:
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    basket_items = materialize(
        sales.select("invoice_no", "product_key").distinct(), "baskets"
    )
    basket_lengths = basket_items.groupBy("invoice_no").agg(
        F.count("*").alias("length")
    )
    is_long = col("length") > sizes.products_per_block
    num_baskets, num_long_baskets = basket_lengths.agg(
        F.count("*"), count_if(is_long)
    ).first()
    min_baskets = max(min_baskets, ceil(min_support * num_baskets))
    long_baskets = (
        materialize(basket_lengths.filter(is_long), "long-baskets")
        if num_long_baskets
        else None
    )

    frequent_df = (
        basket_items.groupBy("product_key")
        .agg(F.count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    products = add_row_numbers(
        frequent_df, ["baskets", "product_key"], "item"
    ).withColumn("item", col("item").cast("int"))
    return _FilteredBaskets(
        num_baskets,
        min_baskets,
        long_baskets,
        products,
        null_safe_join(basket_items, products, ["product_key"]),
    )


def _find_frequent_pairs(baskets: _FilteredBaskets, sizes: WorkSizes) -> DataFrame:
    """Return frequent pairs with their co-occurrence count in ``baskets``.

    ``rarer`` and ``commoner`` are structs of each product's key and its own basket count.
    """
    if baskets.long_ones is None:
        counts = _tally(
            _partners_in_basket(
                _assign_items_to_tasks(baskets.items, lit(baskets.min_baskets), sizes)
            )
        )
    else:
        counts = _count_pairs_with_long_baskets(baskets, sizes)

    def build_lookup(key_col: str, struct_col: str) -> DataFrame:
        return baskets.products.select(
            col("item").alias(key_col),
            struct("product_key", "baskets").alias(struct_col),
        )

    pairs = counts.filter(col("shared") >= baskets.min_baskets)
    pairs = null_safe_join(
        null_safe_join(pairs, build_lookup("item", "rarer"), ["item"]),
        build_lookup("partner", "commoner"),
        ["partner"],
    )
    return pairs.select("rarer", "commoner", col("shared").alias("baskets"))


def _count_pairs_with_long_baskets(
    baskets: _FilteredBaskets, sizes: WorkSizes
) -> DataFrame:
    """Count pairs without each item's longest baskets, then add those baskets back for the remaining candidates."""
    entry_keys = ["invoice_no", "item"]
    long_items = materialize(
        null_safe_join(
            baskets.items.select(*entry_keys), baskets.long_ones, ["invoice_no"]
        ),
        "long-entries",
    )
    length_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("length"), "invoice_no")
    )
    deferred = (
        long_items.withColumn("place", length_rank)
        .filter(col("place") < baskets.min_baskets)
        .select(*entry_keys)
    )
    deferred = materialize(deferred, "spared-entries")

    items = null_safe_join(
        baskets.items, deferred.groupBy("item").count(), ["item"], "left"
    )
    entries = _assign_items_to_tasks(
        items, baskets.min_baskets - coalesce("count", lit(0)), sizes
    )
    short_df = null_safe_join(entries, baskets.long_ones, ["invoice_no"], "left_anti")
    long_df = null_safe_join(entries, baskets.long_ones, ["invoice_no"]).join(
        deferred, entry_keys, "left_anti"
    )
    partner_lists = union_by_name(
        [
            _partners_in_basket(short_df),
            _partners_by_block(long_df, long_items, sizes.products_per_block),
        ]
    )
    candidates = materialize(_tally(partner_lists), "candidate-pairs")

    basket_partners = long_items.select("invoice_no", col("item").alias("partner"))
    deferred_pairs = null_safe_join(candidates, deferred, ["item"]).join(
        basket_partners, ["invoice_no", "partner"], "left_semi"
    )
    return _sum_pair_counts(
        candidates.unionByName(
            deferred_pairs.select("item", "partner", lit(1).alias("shared"))
        )
    )


def _assign_items_to_tasks(
    items: DataFrame, min_count: Column, sizes: WorkSizes
) -> DataFrame:
    """Assign each basket item a salt (``task``) and the minimum count for that task to emit a partner (``needed``)."""
    num_tasks = F.ceil(col("baskets") / sizes.baskets_per_task)
    # Partial counts cannot be pruned, so a salted product emits all its partners. Being frequent, it has few.
    min_count = when(num_tasks > 1, 1).otherwise(min_count)
    return items.select(
        "invoice_no",
        "item",
        pmod(F.hash("invoice_no"), num_tasks).alias("task"),
        min_count.alias("needed"),
    )


def _partners_in_basket(entries: DataFrame) -> DataFrame:
    """For each entry in a short basket, list the more frequent items in the same basket."""
    sorted_entries = sort_array(collect_list(struct("item", "task", "needed"))).alias(
        "entries"
    )
    return (
        entries.groupBy("invoice_no")
        .agg(sorted_entries)
        .withColumn("partners", col("entries.item"))
        .select(posexplode("entries").alias("position", "entry"), "partners")
        .filter(col("position") < size("partners") - 1)
        .select("entry.*", _slice_after_position("partners").alias("partners"))
    )


def _partners_by_block(
    entries: DataFrame, basket_items: DataFrame, block_size: int
) -> DataFrame:
    """List partners for entries in long baskets, hashing items into blocks so that no task holds a whole basket."""
    num_blocks = F.ceil(col("length") / block_size)
    block = pmod(F.hash("item"), num_blocks).alias("block")
    blocks = basket_items.groupBy("invoice_no", block).agg(
        collect_list("item").alias("partners")
    )
    return (
        entries.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .repartition("invoice_no", "block")
        .join(blocks, ["invoice_no", "block"])
        .select(
            "item",
            "task",
            "needed",
            F.filter("partners", lambda x: x > col("item")).alias("partners"),
        )
    )


def _tally(partner_lists: DataFrame) -> DataFrame:
    sorted_df = partner_lists.repartition("item", "task").sortWithinPartitions("item")
    return _sum_pair_counts(
        sorted_df.mapInArrow(
            _make_partner_counter(), "item int, partner int, shared bigint"
        )
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))


def _make_partner_counter() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that counts partners in rows sorted by item.

    It holds only one batch and one item's running counts in memory. It is a closure so that Spark serializes it
    by value and executors do not need this package installed.
    """

    def count_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filter_frequent(
            pairs: np.ndarray, counts: np.ndarray, min_counts: np.ndarray
        ) -> pa.RecordBatch:
            pairs = pairs[counts >= min_counts]
            counts = counts[counts >= min_counts]
            item = (pairs >> 32).astype("i4")
            partner = pairs.astype("i4")
            return pa.record_batch({"item": item, "partner": partner, "shared": counts})

        pending_pairs = pending_counts = pending_min_counts = np.empty(0, "i8")
        for batch in batches:
            items = batch["item"].to_numpy().astype("i8")
            partners = batch["partners"]
            batch_pairs = (
                np.repeat(items << 32, partners.value_lengths().to_numpy())
                | partners.flatten().to_numpy()
            )
            pairs, counts = np.unique(
                np.concatenate([pending_pairs, batch_pairs]), return_counts=True
            )
            counts[np.searchsorted(pairs, pending_pairs)] += pending_counts - 1
            min_counts = batch["needed"].to_numpy()[np.searchsorted(items, pairs >> 32)]
            min_counts[np.searchsorted(pairs, pending_pairs)] = pending_min_counts

            # The last item may continue in the next batch, so carry its counts over.
            split_idx = np.searchsorted(pairs, items[-1] << 32)
            yield filter_frequent(
                pairs[:split_idx], counts[:split_idx], min_counts[:split_idx]
            )
            pending_pairs = pairs[split_idx:]
            pending_counts = counts[split_idx:]
            pending_min_counts = min_counts[split_idx:]
        yield filter_frequent(pending_pairs, pending_counts, pending_min_counts)

    return count_partners


def _occurrences_with_partners(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each product in each basket, list the more frequent products there that form a frequent pair with it."""
    basket_items = items.select("invoice_no", "product_key")
    partners = pairs.select(
        "rarer.product_key", col("commoner.product_key").alias("partner")
    )
    basket_partners = basket_items.withColumnRenamed("product_key", "partner")
    return (
        null_safe_join(basket_items, partners, ["product_key"])
        .join(basket_partners, ["invoice_no", "partner"], "left_semi")
        .groupBy("invoice_no", "product_key")
        .agg(sort_array(collect_list("partner")).alias("rest"))
        .select(array("product_key").alias("itemset"), "rest", lit(1).alias("baskets"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by each candidate in ``rest``, keeping the products after it as the new candidates."""
    return (
        occurrences.select(
            "itemset", "rest", "baskets", posexplode("rest").alias("position", "added")
        )
        .filter(col("position") < size("rest") - 1)
        .groupBy(
            array_append("itemset", col("added")).alias("itemset"),
            _slice_after_position("rest").alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, col("position") + 2, size(array_col))
