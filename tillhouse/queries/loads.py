"""Queries for warehouse setup and full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import utc_now
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators import validation
from tillhouse.operators.cleaning import clean_transactions, clean_without_dedup
from tillhouse.operators.dimensions import dim_product
from tillhouse.operators.facts import conform_to_schema
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans import load
from tillhouse.plans.sign_off import reconcile_export
from tillhouse.queries import sql_parts as sql
from tillhouse.schemas import DIM_PRODUCT_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.csv_export import (
    restore_archive_positions,
    read_records,
    restore_files,
)
from tillhouse.sources.scratch import job_scratch, new_scratch_path
from tillhouse.sources.snapshots import Snapshot, write_snapshot
from tillhouse.sources.tables import (
    STORED_TABLE_NAMES,
    read_archived_csv,
    extract_csv_archive,
    read_raw_lines,
    read_stored_star,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import COUNTRY_DIM, CUSTOMER_DIM, DATE_DIM, DIMENSIONS, PRODUCT_DIM

DATABASE = "tillhouse_star"

_MEMBER_LABEL_COLUMNS = {
    COUNTRY_DIM: "region",
    PRODUCT_DIM: "product_category",
    CUSTOMER_DIM: "customer_segment",
    DATE_DIM: "day_name",
}
_RECONCILIATION_COLUMN_TYPES = {
    "parsed_lines": "bigint",
    "cleaned_lines": "bigint",
    "country_rows": "bigint",
    "product_rows": "bigint",
    "customer_rows": "bigint",
    "date_rows": "bigint",
    "built_rows": "bigint",
    "stored_rows": "bigint",
    "rows_match": "boolean",
    "source_revenue": MONEY_TYPE,
    "stored_revenue": MONEY_TYPE,
    "diff_pct": "double",
    "revenue_matches": "boolean",
    "orphan_rows": "bigint",
}


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``tillhouse_star`` database, populate it from the stored star schema, and return column metadata."""
    catalog.create_star_schema(spark, DATABASE, new_scratch_path(spark, "database"))
    catalog.insert_star(spark, DATABASE, read_stored_star(spark, data_dir))
    return catalog.describe_star(spark, DATABASE)


CREATE_STAR_SCHEMA_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, ordinal, ordinal = 1 AS is_primary,
           ordinal = 1 OR column_name IN ('full_date', 'invoice_no', 'product_key', 'date_key', 'country_key',
                                          'quantity', 'unit_price', 'total_amount') AS is_required,
           (SELECT count(*) FROM {stored_table}) AS row_count, filled_rows
    FROM (SELECT column_name, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE {stored_table}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {stored_table}) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    USING (column_name)
    """ for table, stored_table in STORED_TABLE_NAMES.items())


def table_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite a copy of the stored product dimension with the export's products, and read it back."""
    warehouse = load.import_star(
        read_stored_star(spark, data_dir),
        Warehouse.in_scratch(spark),
        [PRODUCT_DIM.table],
    )
    products = dim_product(clean_without_dedup(read_raw_lines(spark, data_dir)))
    return warehouse.store(
        PRODUCT_DIM.table, conform_to_schema(products, DIM_PRODUCT_SCHEMA, utc_now())
    ).select(*products.columns)


TABLE_FULL_REFRESH_SQL = f"{sql.star_ctes()} SELECT * FROM dim_product"


def load_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension load on a snapshot of the typed export, and return the loaded dimension members."""
    warehouse = Warehouse.in_scratch(spark)
    load.load_dimensions(_write_cleaned_snapshot(spark, data_dir).folder, warehouse)
    release = warehouse.current()
    return union_by_name(
        release.read(dimension.table).select(
            lit(dimension.table).alias("table_name"),
            col(dimension.key).alias("member_key"),
            col(dimension.natural_key).cast("string").alias("natural_key"),
            col(label_column).alias("label"),
        )
        for dimension, label_column in _MEMBER_LABEL_COLUMNS.items()
    )


LOAD_DIMENSIONS_JOB_SQL = f"""
    {sql.star_ctes()}
    SELECT 'dim_country' AS table_name, country_key AS member_key, country_name AS natural_key, region AS label
    FROM dim_country
    UNION ALL SELECT 'dim_product', product_key, stock_code, product_category FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_key, customer_id::VARCHAR, customer_segment FROM dim_customer
    UNION ALL SELECT 'dim_date', date_key, full_date::VARCHAR, day_name FROM dim_date
"""


def load_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dimension load and then the fact load on a snapshot of the typed export, and return the fact table."""
    snapshot_dir = _write_cleaned_snapshot(spark, data_dir).folder
    warehouse = Warehouse.in_scratch(spark)
    load.load_dimensions(snapshot_dir, warehouse)
    load.load_fact(snapshot_dir, warehouse)
    return (
        warehouse.current()
        .star()
        .facts.withColumn("date_key", col("date_key").cast("int"))
        .drop("created_at")
    )


LOAD_FACT_JOB_SQL = f"{sql.star_ctes()} SELECT * FROM fact_sales"


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and its views from the CSV exports, and return the reconciliation report."""
    export_path = extract_csv_archive(spark, data_dir)
    snapshot_dir = new_scratch_path(spark, "snapshots")
    report = load.build_warehouse(
        export_path, snapshot_dir, Warehouse.in_scratch(spark)
    )
    metric_exprs = [
        lit(report[name]).cast(data_type).alias(name)
        for name, data_type in _RECONCILIATION_COLUMN_TYPES.items()
    ]
    return spark.range(1).select(*metric_exprs)


BUILD_WAREHOUSE_SQL = f"""
    {sql.star_ctes(sql.CSV_LINES)}, figures AS (
        SELECT (SELECT count(*) FROM {sql.CSV_LINES}) AS parsed_lines,
               (SELECT count(*) FROM cleaned) AS cleaned_lines,
               (SELECT count(*) FROM dim_country) AS country_rows,
               (SELECT count(*) FROM dim_product) AS product_rows,
               (SELECT count(*) FROM dim_customer) AS customer_rows,
               (SELECT count(*) FROM dim_date) AS date_rows,
               count(*) AS built_rows,
               (SELECT count(*) FROM fact_sales) AS stored_rows,
               true AS rows_match,
               round(coalesce(sum(total_amount), 0), 2)::DECIMAL(22, 2) AS source_revenue,
               (SELECT coalesce(sum(total_amount), 0)::DECIMAL(22, 2) FROM fact_sales) AS stored_revenue
        FROM keyed WHERE {sql.FITS_FACT_SCHEMA}
    )
    SELECT *, 100 * abs(source_revenue - stored_revenue) / nullif(source_revenue, 0) AS diff_pct,
           source_revenue = stored_revenue OR coalesce(diff_pct < 0.01, false) AS revenue_matches,
           0::BIGINT AS orphan_rows
    FROM figures
"""


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery on a copy of the stored star schema.

    Return the table totals visible to readers after an interrupted rebuild, a restart and a rerun.
    """
    warehouse = Warehouse.in_scratch(spark)
    snapshot, _ = run_concurrently(
        spark,
        lambda: _write_cleaned_snapshot(spark, data_dir),
        lambda: load.import_star(read_stored_star(spark, data_dir), warehouse),
    )
    with job_scratch(spark):
        load.FullLoad(snapshot, warehouse).write_dimensions()
    releases_by_phase = {"stopped": warehouse.current()}
    for phase in ("restarted", "rerun"):
        load.rebuild(snapshot, warehouse)
        releases_by_phase[phase] = warehouse.current()
    return union_by_name(
        validation.compute_table_totals(release.star()).select(
            lit(phase).alias("phase"), "*"
        )
        for phase, release in releases_by_phase.items()
    )


REBUILD_AFTER_STOP_SQL = sql.star_ctes() + " UNION ALL ".join(
    f"""
    SELECT '{phase}' AS phase, '{table}' AS table_name, count(*) AS row_count,
           {"coalesce(sum(total_amount), 0)" if table == "fact_sales" else "NULL"}::DECIMAL(22, 2) AS revenue
    FROM {stored_table if phase == "stopped" else table}
    """
    for phase in ("stopped", "restarted", "rerun")
    for table, stored_table in STORED_TABLE_NAMES.items()
)


def reconcile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored fact table into a new warehouse, and reconcile its row count and revenue against the source."""
    star = read_stored_star(spark, data_dir)
    warehouse = load.import_star(star, Warehouse.in_scratch(spark), ["fact_sales"])
    return validation.reconcile_load(star.facts, warehouse.current().star().facts)


RECONCILE_ROW_COUNT_SQL = """
    SELECT count(*) AS built_rows, count(*) AS stored_rows, true AS rows_match,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS source_revenue, source_revenue AS stored_revenue,
           0 / abs(nullif(source_revenue, 0)) AS diff_pct, true AS revenue_matches
    FROM wh_sales
"""


def checked_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed export over a copy of the stored star schema, validating in enforce mode and then report mode."""
    warehouse = Warehouse.in_scratch(spark)
    snapshot, _ = run_concurrently(
        spark,
        lambda: _write_cleaned_snapshot(spark, data_dir),
        lambda: load.import_star(read_stored_star(spark, data_dir), warehouse),
    )

    def load_and_summarize(mode: load.ValidationMode) -> DataFrame:
        report = load.rebuild(snapshot, warehouse, mode=mode)
        release = warehouse.current()
        row_counts = {"fact_sales": report.built_rows} | {
            dim.table: report[f"{dim.name}_rows"] for dim in DIMENSIONS
        }
        built_rows = coalesce(
            *[
                when(col("table_name") == table, count)
                for table, count in row_counts.items()
            ]
        )
        agg_exprs = *validation.violation_count_exprs(), F.min("row_key").alias(
            "first_offender"
        )
        violations = (
            release.read(load.VIOLATING_ROWS).groupBy("table_name").agg(*agg_exprs)
        )
        return (
            validation.compute_table_totals(release.star())
            .join(violations, "table_name", "left")
            .select(
                lit(mode).alias("mode"),
                "table_name",
                built_rows.cast("bigint").alias("built_rows"),
                *[
                    coalesce(name, lit(0)).alias(name)
                    for name in ("too_long_rows", "repeated_rows")
                ],
                "first_offender",
                lit(report.published).alias("published"),
                col("row_count").alias("live_rows"),
            )
        )

    return union_by_name([load_and_summarize("enforce"), load_and_summarize("report")])


CHECKED_LOAD_JOB_SQL = f"""
    {sql.star_ctes()}, checked (table_name, row_key, too_long, repeated) AS (
        SELECT 'fact_sales', sales_id, false, false FROM fact_sales
        UNION ALL SELECT 'dim_date', date_key, false, false FROM dim_date
        UNION ALL SELECT 'dim_customer', customer_key, length(country) > 100, false FROM dim_customer
        UNION ALL
        SELECT 'dim_product', product_key, length(stock_code) > 50 OR length(description) > 500, false FROM dim_product
        UNION ALL
        SELECT 'dim_country', country_key, length(country_name) > 100,
               country_key > min(country_key) OVER (PARTITION BY lower(rtrim(country_name, ' ')))
        FROM dim_country
    ), stored (table_name, stored_rows) AS (
        {" UNION ALL ".join(f"SELECT '{table}', count(*) FROM {stored_table}" for table, stored_table in STORED_TABLE_NAMES.items())}
    ), runs (mode, published) AS (
        SELECT 'report', true UNION ALL SELECT 'enforce', NOT EXISTS (FROM checked WHERE too_long OR repeated)
    )
    SELECT mode, table_name, count(row_key) AS built_rows, count(*) FILTER (too_long) AS too_long_rows,
           count(*) FILTER (repeated) AS repeated_rows, min(row_key) FILTER (too_long OR repeated) AS first_offender,
           published, if(published, built_rows, stored_rows) AS live_rows
    FROM runs, stored LEFT JOIN checked USING (table_name) GROUP BY mode, table_name, published, stored_rows
"""


def reconcile_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports, and reconcile line counts and amounts by source file and load outcome."""
    archive = read_archived_csv(spark, data_dir).withColumnRenamed(
        "source_order", "place"
    )
    archive = add_row_numbers(archive, ["file_name", "place"], "source_order")
    export_path = restore_files(archive, new_scratch_path(spark, "exports"))
    warehouse = Warehouse.in_scratch(spark)
    load.build_warehouse(
        export_path, new_scratch_path(spark, "snapshots"), warehouse, database=None
    )
    return reconcile_export(
        restore_archive_positions(read_records(spark, export_path), archive), warehouse
    )


_RECORDS_BY_FILE = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY file_name, source_order) AS source_order) FROM {sql.CSV_RECORDS}
)"""
_LINES_BY_FILE = (
    f"(SELECT * EXCLUDE (reason) FROM {_RECORDS_BY_FILE} WHERE reason IS NULL)"
)
RECONCILE_CSV_TO_WAREHOUSE_SQL = f"""
    {sql.star_ctes(_LINES_BY_FILE)}, outcomes AS (
        SELECT file_name, {sql.LINE_AMOUNT} AS amount,
               CASE WHEN reason IS NOT NULL THEN reason
                    WHEN source_order IN (SELECT source_order FROM keyed WHERE {sql.FITS_FACT_SCHEMA}) THEN 'stored'
                    WHEN source_order IN (SELECT source_order FROM keyed) THEN 'unfit' ELSE 'unmatched' END AS outcome
        FROM {sql.with_rejection_reason(_LINES_BY_FILE)}
        UNION ALL SELECT file_name, NULL, 'unreadable' FROM {sql.CSV_RECORDS} WHERE reason IS NOT NULL
        UNION ALL SELECT file_name, NULL, 'skipped' FROM invoice_csv ANTI JOIN {sql.CSV_RECORDS} USING (source_order)
    )
    SELECT file_name, outcome, count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(38, 6) AS source_amount,
           coalesce(sum(round(amount, 2)) FILTER (outcome = 'stored'), 0)::DECIMAL(22, 2) AS stored_amount
    FROM outcomes GROUP BY file_name, outcome
"""


def _write_cleaned_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return write_snapshot(
        clean_transactions(read_raw_lines(spark, data_dir)),
        new_scratch_path(spark, "snapshots"),
        utc_now(),
    )
