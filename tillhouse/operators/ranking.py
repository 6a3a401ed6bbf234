"""Exact ranks without sorting a whole table, or a whole group, in one task.

Rows are first counted per distinct value, so ties add no cost. Values are assigned to logarithmic buckets
about 0.4% wide. A rank is then 1, plus the rows in higher buckets, plus the higher rows in the same bucket.
Amounts below 10^20 span fewer than 24,000 buckets, which bounds how much of a group one task processes.

Nothing is sampled or materialized, so the ranking is plain SQL and can be used in a view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

_BUCKETS_PER_LOG_UNIT = 256


@dataclass(frozen=True)
class RankSpec:
    """A rank by descending ``measure``, partitioned by the ``within`` columns.

    ``measure`` is a non-null numeric SQL expression. Ties share a rank and leave a gap, as with SQL ``RANK()``.
    """

    measure: str
    within: tuple[str, ...] = ()


def with_ranks(rows: DataFrame, **ranks: RankSpec) -> DataFrame:
    """Add one bigint column per named rank."""
    return rows.sparkSession.sql(
        build_ranked_query("SELECT * FROM {rows}", **ranks), rows=rows
    )


def build_ranked_query(query: str, **ranks: RankSpec) -> str:
    """Build the Spark SQL that adds one column per named rank to the result of ``query``."""
    joins = "".join(_build_rank_join(name, spec) for name, spec in ranks.items())
    return f"WITH unranked AS ({query}) SELECT unranked.*, {', '.join(ranks)} FROM unranked {joins}"


def _build_rank_join(name: str, spec: RankSpec) -> str:
    """Build the LEFT JOIN clause that computes one rank column.

    The rollup adds a subtotal row with a null value for each bucket (``_band``). Subtotals are accumulated across
    buckets, and value counts within their own bucket.

    Counting whole rows prevents column pruning, which would give each rank a different plan and recompute the query.
    This way, every rank reuses the shuffles of the first.

    The final GROUP BY merges no rows, but tells Spark that the join keys are unique, so it can eliminate the join when
    the rank is not selected. The extra hash comparison gives the join its own shuffle, where Spark can split a
    partition skewed by a large tie.
    """
    partition_key = f"struct({', '.join(spec.within)})" if spec.within else "true"
    return f"""
        LEFT JOIN (
            WITH banded AS (
                SELECT {partition_key} AS _scope, {spec.measure} AS _value,
                       if({spec.measure} IS NULL, NULL, struct(unranked.*)) AS _row,
                       floor(signum({spec.measure}) * log1p(abs({spec.measure})) * {_BUCKETS_PER_LOG_UNIT}) AS _band
                FROM unranked
            ), tallies AS (
                SELECT _scope, _band, _value,
                       sum(count(_row)) OVER (
                           PARTITION BY _scope, if(_value IS NULL, NULL, _band) ORDER BY _band DESC, _value DESC
                       ) - count(_row) AS _above
                FROM banded
                GROUP BY _scope, _band, ROLLUP(_value)
            ), places AS (
                SELECT _scope, _value,
                       1 + _above + max(if(_value IS NULL, _above, NULL)) OVER (PARTITION BY _scope, _band) AS _place
                FROM tallies
            )
            SELECT _scope, _value, min(_place) AS {name} FROM places WHERE _value IS NOT NULL GROUP BY _scope, _value
        ) AS {name}_of
          ON {name}_of._scope = {partition_key} AND {name}_of._value = {spec.measure}
         AND hash({name}_of._value) = hash({spec.measure})
    """
