"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` over a directory of Parquet tables.

``tillhouse.sources.tables`` describes the directory layout. Queries never write to it: their output goes
to a scratch directory that exists for the lifetime of the Spark application.

Where a query ``name`` can be expressed in SQL, the adjacent ``NAME_SQL`` constant holds a reference query in
DuckDB's dialect. It is written for clarity rather than speed, and the tests compare the two results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, getmodule, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        module.name for module in iter_modules(__path__) if module.name != "sql_parts"
    ]
    modules = [import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if getmodule(function) is module and not name.startswith("_")
    }
