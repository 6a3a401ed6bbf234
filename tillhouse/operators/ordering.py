"""Row numbers, running totals, quantiles and runs over data too large to sort in a single task.

A window function sorts each group in one task. These operators range-partition the rows instead,
so a large group spans many partitions of similar size. Each partition is processed independently,
and one summary row per partition carries state across partition boundaries.

Spark chooses range boundaries by sampling, so two evaluations may partition differently. Partitioned
rows are therefore materialized before they are read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tillhouse.functions.arrays import constant_array
from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at ``after + 1``. ``order`` must have no ties."""
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_place", monotonically_increasing_id()),
        output_col,
    )
    row_number = col("_place").bitwiseAND(2**_ROW_BITS - 1) + after + 1
    if len(sorted_df.inputFiles()) > 1:
        partition_id = shiftright("_place", _ROW_BITS).cast("int")
        # Collects only one row per shuffle partition.
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        partition_offsets = accumulate(
            (partition_sizes.get(index, 0) for index in range(max(partition_sizes))),
            initial=0,
        )
        row_number += constant_array(partition_offsets)[partition_id]
    return sorted_df.select(row_number.alias(output_col), *rows.columns)


def running_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column per named value with its running sum within each group, including the current row."""
    return _with_running_aggregates(
        rows,
        group_cols,
        order,
        values,
        F.sum,
        lambda offset, local: coalesce(offset + local, offset, local),
    )


def running_maxima(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column per named value with its running maximum within each group, including the current row."""
    return _with_running_aggregates(rows, group_cols, order, values, F.max, greatest)


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group, with one column per named quantile of its non-null values.

    A quantile between two values is linearly interpolated if ``interpolate`` is set; otherwise the lower value is used.
    """
    value_counts_df = materialize(
        rows.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count(),
        "tallies",
    )
    last_positions_df = value_counts_df.groupBy(*group_cols).agg(
        (F.sum("count") - 1).alias("_last")
    )
    cumulative_df = null_safe_join(
        running_sums(value_counts_df, group_cols, [value_col], _reached=col("count")),
        last_positions_df,
        group_cols,
    )

    def quantile_expr(probability: float) -> Column:
        position = col("_last") * probability
        lower = F.min(when(col("_reached") > floor(position), col(value_col)))
        upper = F.min(when(col("_reached") > ceil(position), col(value_col)))
        return (
            lower + (upper - lower) * F.max(position - floor(position))
            if interpolate
            else lower
        )

    return cumulative_df.groupBy(*group_cols).agg(
        *[
            quantile_expr(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def collapse_runs(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows in a group that have the same non-null ``value_col`` (gaps and islands).

    Returns the group columns, ``run`` (1-based), the value, ``run_start`` (the first column of
    ``order`` in the run's first row) and ``run_rows``.
    """
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    partial_runs_df = materialize(
        _range_partition(
            rows.select(*group_cols, *order, value_col), [*group_cols, *order]
        )
        .withColumn(
            "_starts", ~col(value_col).eqNullSafe(lag(value_col).over(partition_window))
        )
        .withColumn(
            "_piece",
            count_if("_starts").over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*group_cols, "_slice", "_piece", value_col)
        .agg(F.min(order[0]).alias("run_start"), count("*").alias("run_rows")),
        "run-pieces",
    )

    cross_partition_window = Window.partitionBy(*group_cols).orderBy("_slice")
    continues_previous_run = (
        col("_first").eqNullSafe(lag("_last").over(cross_partition_window)).cast("int")
    )
    offsets_df = (
        partial_runs_df.groupBy(*group_cols, "_slice")
        .agg(
            F.max("_piece").alias("_pieces"),
            min_by(value_col, "_piece").alias("_first"),
            max_by(value_col, "_piece").alias("_last"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_previous_run)
        .select(
            *group_cols,
            "_slice",
            (F.sum("_new_runs").over(cross_partition_window) - col("_pieces")).alias(
                "_carried"
            ),
        )
        .filter(col("_carried") > 0)
    )
    return (
        _join_partition_offsets(partial_runs_df, offsets_df, group_cols)
        .groupBy(
            *group_cols,
            (coalesce("_carried", lit(0)) + col("_piece")).alias("run"),
            value_col,
        )
        .agg(F.min("run_start").alias("run_start"), F.sum("run_rows").alias("run_rows"))
    )


def with_step_value(
    rows: DataFrame, position_col: str, steps: Mapping[int, int], output_col: str
) -> DataFrame:
    """Add the value of the last step that starts at or before each row's position, without a shuffle.

    ``steps`` maps start positions to values. It is embedded in the query plan and looked up by binary search.
    """
    starts = sorted(steps)
    starts_array = constant_array(starts)
    indexed_df = rows.withColumn("_step", lit(-1))
    for bit in reversed(range(len(starts).bit_length())):
        candidate_index = col("_step") + 2**bit
        should_advance = get(starts_array, candidate_index) <= col(position_col)
        indexed_df = indexed_df.withColumn(
            "_step", when(should_advance, candidate_index).otherwise(col("_step"))
        )
    return indexed_df.withColumn(
        output_col, get(constant_array(map(steps.get, starts)), "_step")
    ).drop("_step")


def _with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = materialize(
        _range_partition(rows, [*group_cols, *order]), "slices"
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = {
        f"_carried_{name}": aggregate(aggregate(value)).over(preceding_window)
        for name, value in values.items()
    }
    offsets_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *[expr.alias(name) for name, expr in offset_exprs.items()]
    )

    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggregates_df = partitioned_df.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )
    return (
        _join_partition_offsets(
            local_aggregates_df,
            offsets_df.dropna("all", subset=list(offset_exprs)),
            group_cols,
        )
        .withColumns(
            {
                name: combine(col(offset_col), col(name))
                for name, offset_col in zip(values, offset_exprs)
            }
        )
        .drop("_slice", *offset_exprs)
    )


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _join_partition_offsets(
    rows: DataFrame, offsets_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: only one group can span each boundary, so there are fewer offset rows than shuffle partitions.
    return null_safe_join(rows, broadcast(offsets_df), [*group_cols, "_slice"], "left")
