"""Register the star schema tables and report views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import round_money, sum_or_zero
from tillhouse.operators.frames import aggregate_by_label, union_by_name
from tillhouse.operators.views import REPORT_VIEWS
from tillhouse.schemas import STAR_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.files import FileSystemPath, ManagedDirectory
from tillhouse.star import DIMENSIONS, Star


def quoted(name: str) -> str:
    """Quote and escape a string as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    uri = FileSystemPath(spark, location).uri
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {{location}}",
        location=uri,
    )


def create_star_schema(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if needed, then drop and recreate the five star schema tables with no rows.

    The tables are external, each in a new directory under ``location``, so dropping them does not delete data files.
    """
    location = FileSystemPath(spark, location).uri
    create_database(spark, database, location)
    for table, schema in STAR_SCHEMAS.items():
        qualified_name = f"{quoted(database)}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(
            qualified_name,
            path=ManagedDirectory(spark, location, table).path,
            source="parquet",
            schema=schema,
        )


def insert_star(spark: SparkSession, database: str, star: Star) -> None:
    """Insert all rows of a star schema, unchanged, into the database's tables."""

    def insert_table(table: str) -> None:
        star.table(table).select(*STAR_SCHEMAS[table].names).write.insertInto(
            f"{quoted(database)}.{table}"
        )

    run_concurrently(spark, *[partial(insert_table, table) for table in STAR_SCHEMAS])


def describe_star(spark: SparkSession, database: str) -> DataFrame:
    """Profile each column of the database's five tables: ordinal position, constraints, row and non-null counts."""

    def describe_table(table: str) -> DataFrame:
        df = spark.table(f"{quoted(database)}.{table}")
        column_metrics = {
            name: {
                "ordinal": lit(ordinal),
                "is_primary": lit(ordinal == 1),
                "is_required": lit(not STAR_SCHEMAS[table][name].nullable),
                "row_count": count("*"),
                "filled_rows": count(name),
            }
            for ordinal, name in enumerate(df.columns, 1)
        }
        return aggregate_by_label(df, "column_name", column_metrics).select(
            lit(table).alias("table_name"), "*"
        )

    return union_by_name(map(describe_table, STAR_SCHEMAS))


def register_star_temp_views(star: Star) -> None:
    """Register each star schema table as a temp view. Existing views that reference these names see the new data."""
    for table in STAR_SCHEMAS:
        star.table(table).createOrReplaceTempView(table)


def publish_session_views(
    spark: SparkSession,
    table_names: Mapping[str, str] | None = None,
    views: Iterable[str] = tuple(REPORT_VIEWS),
) -> None:
    """Create or replace temporary report views. ``table_names`` optionally maps each table to its SQL name."""
    sql_names = table_names or {table: table for table in STAR_SCHEMAS}
    statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {REPORT_VIEWS[view].format(**sql_names)}"
        for view in views
    ]
    run_concurrently(
        spark, *[partial(spark.sql, statement) for statement in statements]
    )


def register_database_temp_views(spark: SparkSession, database: str) -> None:
    """Alias a database's five tables and four views as unqualified temp views that always read its current data."""
    names = [*STAR_SCHEMAS, *REPORT_VIEWS]
    statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {quoted(database)}.{name}"
        for name in names
    ]
    run_concurrently(
        spark, *[partial(spark.sql, statement) for statement in statements]
    )


def publish_database_views(spark: SparkSession, database: str) -> None:
    """Create or replace the report views in a database, defined over that database's tables."""
    qualified_names = {table: f"{quoted(database)}.{table}" for table in STAR_SCHEMAS}
    create_or_replace_views(
        spark,
        database,
        {view: query.format(**qualified_names) for view, query in REPORT_VIEWS.items()},
    )


def create_star_views(
    spark: SparkSession, database: str, location: str, table_queries: Mapping[str, str]
) -> None:
    """Define the five star schema tables as views, creating the database and its report views if missing."""
    create_database(spark, database, location)
    create_or_replace_views(spark, database, table_queries)
    existing_views = spark.sql(f"SHOW VIEWS IN {quoted(database)}").collect()
    if REPORT_VIEWS.keys() - {
        view.viewName for view in existing_views if not view.isTemporary
    }:
        publish_database_views(spark, database)


def create_or_replace_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    """Create or replace views in a database. Every session re-resolves them on each read."""
    statements = [
        f"CREATE OR REPLACE VIEW {quoted(database)}.{view} AS {query}"
        for view, query in queries.items()
    ]
    run_concurrently(
        spark, *[partial(spark.sql, statement) for statement in statements]
    )


def compute_table_and_view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Query a database's five tables and four views by name, and return the row count and revenue of each.

    For a dimension, the totals cover the fact rows that have a matching key in that dimension.
    """
    quoted_database = quoted(database)
    fact_table = f"{quoted_database}.fact_sales"
    sources = {"fact_sales": (fact_table, "total_amount")}
    for dimension in DIMENSIONS:
        semi_join_sql = f"{fact_table} SEMI JOIN {quoted_database}.{dimension.table} USING ({dimension.key})"
        sources[dimension.table] = semi_join_sql, "total_amount"
    for view in REPORT_VIEWS:
        sources[view] = f"{quoted_database}.{view}", (
            "total_revenue" if view == "vw_customer_summary" else "revenue"
        )

    def compute_totals(name: str, source: str, amount_col: str) -> DataFrame:
        metrics = count("*").alias("row_count"), round_money(
            sum_or_zero(amount_col)
        ).alias("revenue")
        return spark.sql(f"SELECT {amount_col} FROM {source}").agg(
            lit(name).alias("object_name"), *metrics
        )

    return union_by_name(
        run_concurrently(
            spark,
            *[
                partial(compute_totals, name, *source)
                for name, source in sources.items()
            ],
        )
    )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Query each report view by name, and return its row count, total revenue and total orders."""

    def compute_totals(view: str) -> DataFrame:
        prefix = "total_" if view == "vw_customer_summary" else ""
        return spark.table(view).agg(
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            round_money(sum_or_zero(f"{prefix}revenue")).alias("revenue"),
            sum_or_zero(f"{prefix}orders").alias("orders"),
        )

    return union_by_name(
        run_concurrently(
            spark, *[partial(compute_totals, view) for view in REPORT_VIEWS]
        )
    )
