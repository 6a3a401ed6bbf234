"""Queries that read warehouse tables and views through the catalog from a separate Spark session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import utc_now
from tillhouse.operators.cleaning import clean_transactions
from tillhouse.plans import incremental, load
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.catalog import compute_table_and_view_totals
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.snapshots import write_snapshot
from tillhouse.sources.tables import (
    read_delivered_lines,
    read_raw_lines,
    read_stored_star,
)
from tillhouse.sources.warehouse import Warehouse

DATABASE = "tillhouse_live"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def live_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table and view totals that a new session reads through the catalog after each load phase.

    The phases run on a copy of the stored star schema: catalog registration, merge, repair and full load.
    """
    warehouse = load.import_star(
        read_stored_star(spark, data_dir), Warehouse.in_scratch(spark)
    )
    snapshots_dir = new_scratch_path(spark, "snapshots")
    totals_dir = new_scratch_path(spark, "readings")

    def run_full_load() -> None:
        write_snapshot(
            clean_transactions(read_raw_lines(spark, data_dir)),
            snapshots_dir,
            utc_now(),
        )
        load.load_dimensions(snapshots_dir, warehouse)
        load.load_fact(snapshots_dir, warehouse)

    phases = {
        "stored": lambda: warehouse.attach(DATABASE),
        "merged": lambda: incremental.merge_deliveries(
            read_delivered_lines(spark, data_dir), warehouse
        ),
        "repaired": lambda: incremental.repair_facts(
            warehouse.current().star(), warehouse
        ),
        "rebuilt": run_full_load,
    }
    for phase, run_phase in phases.items():
        run_phase()
        reader_session = spark.newSession()
        reader_session.conf.set(
            _SHUFFLE_PARTITIONS_CONF, spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        )
        compute_table_and_view_totals(reader_session, DATABASE).select(
            lit(phase).alias("phase"), "*"
        ).write.parquet(f"{totals_dir}/{phase}")
    return spark.read.parquet(*[f"{totals_dir}/{phase}" for phase in phases])


def _build_object_totals_sql(phase: str, fact_table: str, dim_prefix: str) -> str:
    view_grains = {
        "vw_monthly_revenue": (["date"], "year(full_date), month(full_date)"),
        "vw_product_performance": (
            ["product"],
            "stock_code, description, product_category",
        ),
        "vw_customer_summary": (
            ["date", "country", "customer"],
            "customer_id, customer_segment, first_purchase_date, country_name",
        ),
        "vw_country_revenue": (["country"], "country_name, region"),
    }

    def build_join_sql(*dimensions: str) -> str:
        return fact_table + "".join(
            f" JOIN {dim_prefix}{name} USING ({name}_key)" for name in dimensions
        )

    sources = {
        f"dim_{name}": build_join_sql(name)
        for name in ("customer", "product", "date", "country")
    }
    sources["fact_sales"] = fact_table
    for view, (dimensions, grain) in view_grains.items():
        totals_sql = f"SELECT sum(total_amount) AS total_amount FROM {build_join_sql(*dimensions)}"
        sources[view] = f"({totals_sql} WHERE NOT is_return GROUP BY {grain})"
    return " UNION ALL ".join(f"""
        SELECT '{phase}' AS phase, '{name}' AS object_name, count(*) AS row_count,
               coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
        FROM {source}
        """ for name, source in sources.items())


# A newly inserted dimension member has a unique natural key, so its other attributes do not affect the grouping.
LIVE_WAREHOUSE_CATALOG_SQL = f"""
    {sql.MERGED_STAR_CTES},
    live_customer AS (FROM merged_customer LEFT JOIN wh_customer USING (customer_key)),
    live_product AS (FROM merged_product LEFT JOIN wh_product USING (product_key)),
    live_country AS (FROM merged_country LEFT JOIN wh_country USING (country_key)),
    live_date AS (FROM merged_date),
    repaired_sales AS (
        FROM merged_sales SEMI JOIN live_product USING (product_key) SEMI JOIN live_date USING (date_key)
        SEMI JOIN live_country USING (country_key)
    )
    {_build_object_totals_sql("stored", "wh_sales", "wh_")}
    UNION ALL {_build_object_totals_sql("merged", "merged_sales", "live_")}
    UNION ALL {_build_object_totals_sql("repaired", "repaired_sales", "live_")}
    UNION ALL FROM ({sql.star_ctes()} {_build_object_totals_sql("rebuilt", "fact_sales", "dim_")})
"""
