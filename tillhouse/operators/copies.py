"""Aggregate duplicate lines with bounded memory per task, regardless of export size.

A plain aggregate holds every distinct line of a scan task in memory, and nearly all lines are distinct. Large exports
are therefore repartitioned by size before aggregating. A sample determines the partitioning but not the result:

- Lines are partitioned by invoice. An invoice's lines share most values, so shuffles and files stay small.
- Skewed invoices (those with very many lines) are partitioned by line hash instead.
- The few heavily duplicated lines are aggregated map-side, so only their partial aggregates are shuffled.
"""

from __future__ import annotations

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64

from tillhouse.session import compute_num_partitions
from tillhouse.sources.files import FileSystemPath

_SMALL_EXPORT_BYTES = 32_000_000
_LINES_PER_TASK = 250_000
_SAMPLED_PER_TASK = 100
_HOT_IN_SAMPLE = 20


def aggregate_duplicates(
    lines: DataFrame, aggregations: list[Column], *extra_keys: str
) -> DataFrame:
    """Group by ``line`` (a struct of export columns) and ``extra_keys``, and apply ``aggregations``."""
    keys = ["line", *extra_keys]
    if not _has_large_input(lines):
        return lines.groupBy(*keys).agg(*aggregations)

    line_hash = xxhash64(*keys)
    invoice_hash = (
        xxhash64("line.invoice_no")
        if "invoice_no" in lines.schema["line"].dataType.names
        else line_hash
    )
    line_count, hot_invoices, hot_lines = _estimate_size_and_hot_keys(
        lines.select(invoice_hash.alias("invoice"), line_hash.alias("whole"))
    )
    aggregated = (
        lines.filter(~line_hash.isin(hot_lines))
        .withColumn(
            "_route",
            when(invoice_hash.isin(hot_invoices), line_hash).otherwise(invoice_hash),
        )
        .repartition(
            compute_num_partitions(lines.sparkSession, line_count, _LINES_PER_TASK),
            "_route",
        )
        .groupBy("_route", *keys)
        .agg(*aggregations)
        .drop("_route")
    )
    if not hot_lines:
        return aggregated
    return aggregated.unionByName(
        lines.filter(line_hash.isin(hot_lines)).groupBy(*keys).agg(*aggregations)
    )


def _has_large_input(lines: DataFrame) -> bool:
    file_sizes = (
        FileSystemPath(lines.sparkSession, unquote(uri)).size()
        for uri in lines.inputFiles()
    )
    return any(
        total_bytes > _SMALL_EXPORT_BYTES for total_bytes in accumulate(file_sizes)
    )


def _estimate_size_and_hot_keys(
    hashes: DataFrame,
) -> tuple[float, list[int], list[int]]:
    """Return the estimated line count and the hashes of hot invoices and lines (at least a fifth of a task's rows)."""
    fraction = _SAMPLED_PER_TASK / _LINES_PER_TASK
    sample_counts = (
        hashes.sample(fraction=fraction, seed=0).rollup("invoice", "whole").count()
    )
    # Collects only the grand total and at most five invoices and five lines per task.
    frequent_rows = sample_counts.filter(col("count") >= _HOT_IN_SAMPLE).collect()
    return (
        sum(count for invoice_hash, _, count in frequent_rows if invoice_hash is None)
        / fraction,
        [
            invoice_hash
            for invoice_hash, line_hash, _ in frequent_rows
            if invoice_hash is not None and line_hash is None
        ],
        [line_hash for _, line_hash, _ in frequent_rows if line_hash is not None],
    )
