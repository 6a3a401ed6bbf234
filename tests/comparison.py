"""Helpers for comparing a Spark query's result against the equivalent SQL run in DuckDB."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import isclose

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillhouse.sources.tables import STORED_TABLE_NAMES, get_table_path

TABLES = ("invoice_lines", "invoice_csv", "delta_lines", *STORED_TABLE_NAMES.values())
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@dataclass(frozen=True)
class QueryResult:
    """A query's column names and Spark types, its rows and, for Spark queries, the executed plan."""

    types: list[tuple[str, str]]
    rows: list[Sequence]
    plan: str = ""

    def column(self, name: str) -> list:
        index = list(dict(self.types)).index(name)
        return [row[index] for row in self.rows]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
    return connection


def collect_spark_result(df: DataFrame) -> QueryResult:
    return QueryResult(
        df.dtypes, df.collect(), df._jdf.queryExecution().executedPlan().toString()
    )


@contextmanager
def written_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture the physical plan of every DataFrame written inside the block, grouped by session."""
    plans: dict[SparkSession, list[str]] = defaultdict(list)
    original_write = ClassicDataFrame.write.fget

    def capture_plan(df: DataFrame):
        plans[df.sparkSession].append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(capture_plan))
        yield plans


def run_duckdb_query(sql: str, data_dir: str) -> QueryResult:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return QueryResult(list(zip(relation.columns, types)), relation.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    return tuple((0, 0) if value is None else (1, value) for value in row)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
