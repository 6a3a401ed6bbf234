"""Helpers for joining, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_HOT_KEY_THRESHOLD = 0.02


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. Join keys appear once in the result.

    Also use this for non-null keys that may be skewed. Adaptive query execution (AQE) splits a hot key
    across tasks only if both sides come directly from a shuffle and no later step relies on the join's
    partitioning. A plain join next to an aggregation on the same key meets neither condition;
    a null-safe join always meets both, because Spark partitions it by different expressions.
    """
    key_aliases = {key: f"_member_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join like ``null_safe_join``, salting hot keys across all partitions by the high-cardinality column ``spread_by``.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. Here an initial scan finds up
    to 50 candidate keys, including all that hold 2% of the rows, and their lookup rows are replicated for every salt.
    If ``df`` is expensive to compute, pass a stored table with the same keys as ``counted_in`` to scan that instead.
    """
    key_hash = xxhash64(*join_keys)
    hot_keys = (
        (counted_in or df)
        .select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_THRESHOLD)
        .first()[0]
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(key_hash.isin(hot_keys), 4 * num_partitions).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = union_by_name(summaries)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. A record maps column names to columns or literals."""
    return inline(_to_struct_array(records))


def aggregate_by_label(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one scan. Each set becomes a row, with its name in ``label_col``."""
    records = _to_struct_array(
        {label_col: name, **metrics} for name, metrics in aggregates.items()
    )
    return df.agg(records.alias("records")).select(inline("records"))


def _to_struct_array(records: Iterable[Mapping[str, Any]]) -> Column:
    return array(
        *[
            struct(*[lit(value).alias(name) for name, value in record.items()])
            for record in records
        ]
    )
