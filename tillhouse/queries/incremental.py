"""Incremental updates to the stored star schema. Results are written to a separate scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.plans import incremental, summaries
from tillhouse.plans.load import import_star
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.tables import (
    read_delivered_lines,
    read_raw_lines,
    read_stored_star,
)
from tillhouse.sources.warehouse import Warehouse

_AUDIT_COLUMNS = ("created_at", "updated_at")


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed export's customers into the stored dimension, preserving the keys referenced by fact rows."""
    lines_df = read_raw_lines(spark, data_dir)
    star = read_stored_star(spark, data_dir)
    return incremental.upsert_customers(
        lines_df, star, Warehouse.in_scratch(spark)
    ).drop(*_AUDIT_COLUMNS)


UPSERT_DIM_CUSTOMER_SQL = f"""
    WITH incoming AS (
        FROM {sql.customers(sql.cleaned())} WHERE country IS NOT NULL
    ), stored_spend AS (
        SELECT customer_id, sum(total_amount) AS amount
        FROM {sql.SALES} JOIN wh_customer USING (customer_key) GROUP BY ALL
    ), merged AS (
        SELECT customer_key, customer_id, least(stored.first_purchase_date, incoming.first_purchase_date) AS first_day,
               coalesce(incoming.country, stored.country) AS new_country,
               CASE WHEN total_spend IS NULL THEN stored.customer_segment
                    ELSE {sql.segment("total_spend + coalesce(amount, 0)")} END AS new_segment,
               (first_day, new_country, new_segment)
                   IS DISTINCT FROM (stored.first_purchase_date, stored.country, stored.customer_segment) AS changed
        FROM wh_customer AS stored LEFT JOIN incoming USING (customer_id) LEFT JOIN stored_spend USING (customer_id)
    )
    SELECT (SELECT coalesce(max(customer_key), 0) FROM wh_customer) + row_number() OVER (ORDER BY customer_id)
               AS customer_key,
           * EXCLUDE (total_spend), 'inserted' AS action
    FROM incoming ANTI JOIN wh_customer USING (customer_id)
    UNION ALL SELECT * EXCLUDE (changed), CASE WHEN changed THEN 'updated' ELSE 'unchanged' END FROM merged
"""


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered products into the stored dimension: insert new codes, update descriptions, preserve keys."""
    lines_df = read_delivered_lines(spark, data_dir)
    star = read_stored_star(spark, data_dir)
    return incremental.upsert_products(
        lines_df, star, Warehouse.in_scratch(spark)
    ).drop(*_AUDIT_COLUMNS)


UPSERT_DIM_PRODUCT_SQL = f"""
    WITH incoming AS (
        SELECT {sql.strip("stock_code")} AS code,
               arg_max(description, source_order) FILTER (description <> '') AS wording
        FROM {sql.cleaned("delta_lines")} WHERE stock_code IS NOT NULL GROUP BY code
    ), stored AS (
        SELECT *, upper({sql.strip("stock_code")}) AS code FROM wh_product
    ), merged AS (
        SELECT *, wording IS NOT NULL AND wording IS DISTINCT FROM description AS changed
        FROM stored LEFT JOIN incoming USING (code)
    )
    SELECT product_key, stock_code, if(changed, wording, description) AS description,
           if(changed, {sql.category("wording")}, product_category) AS product_category,
           if(changed, 'updated', 'unchanged') AS action
    FROM merged
    UNION ALL
    SELECT (SELECT coalesce(max(product_key), 0) FROM stored) + row_number() OVER (ORDER BY code), code, wording,
           {sql.category("wording")}, 'inserted'
    FROM incoming ANTI JOIN stored USING (code)
"""


def merge_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a copy of the stored star schema and return the resulting fact table."""
    warehouse = import_star(
        read_stored_star(spark, data_dir), Warehouse.in_scratch(spark)
    )
    return (
        incremental.merge_deliveries(read_delivered_lines(spark, data_dir), warehouse)
        .star()
        .facts.drop(*_AUDIT_COLUMNS)
    )


MERGE_FACT_DELIVERIES_SQL = f"{sql.MERGED_STAR_CTES} SELECT * FROM merged_sales"


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer, product and country dimensions and return each fact row's resulting foreign keys."""
    star = read_stored_star(spark, data_dir)
    key_columns = ["customer_key", "product_key", "country_key"]
    merged_df = incremental.merge_twins(star, Warehouse.in_scratch(spark)).star().facts
    old_keys_df = star.facts.select("sales_id", struct(*key_columns).alias("old_keys"))
    is_rekeyed = struct(*key_columns) != col("old_keys")
    return merged_df.join(old_keys_df, "sales_id").select(
        "sales_id", *key_columns, "total_amount", is_rekeyed.alias("rekeyed")
    )


MERGE_DUPLICATE_MEMBERS_SQL = """
    SELECT sales_id, coalesce(customer, customer_key) AS customer_key, coalesce(product, product_key) AS product_key,
           coalesce(country, country_key) AS country_key, total_amount,
           coalesce(customer, product, country) IS NOT NULL AS rekeyed
    FROM wh_sales
""" + "".join(
    f"""
    LEFT JOIN (
        SELECT {name}_key, min({name}_key) OVER (PARTITION BY {natural_key}) AS {name}
        FROM wh_{name} WHERE {natural_key} IS NOT NULL
        QUALIFY {name}_key > min({name}_key) OVER (PARTITION BY {natural_key})
    ) USING ({name}_key)
    """
    for name, natural_key in (
        ("customer", "customer_id"),
        ("product", f"upper({sql.strip('stock_code')})"),
        ("country", sql.strip("country_name")),
    )
)


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly revenue table, refresh the months affected by the deliveries, and flag restatements."""
    warehouse = import_star(
        read_stored_star(spark, data_dir), Warehouse.in_scratch(spark)
    )
    summaries.refresh_monthly_revenue(warehouse)
    incremental.merge_deliveries(read_delivered_lines(spark, data_dir), warehouse)
    return summaries.refresh_monthly_revenue(warehouse)


REFRESH_MONTHLY_REVENUE_SQL = f"""
    {sql.MERGED_STAR_CTES}
    SELECT year(full_date)::INT AS year, month(full_date)::INT AS month,
           coalesce(sum(total_amount) FILTER (merged), 0)::DECIMAL(22, 2) AS revenue,
           count(DISTINCT invoice_no) FILTER (merged) AS orders,
           coalesce(sum(total_amount) FILTER (NOT merged), 0)::DECIMAL(22, 2) AS previous_revenue,
           count(DISTINCT invoice_no) FILTER (NOT merged) AS previous_orders,
           revenue <> previous_revenue OR orders <> previous_orders AS restated
    FROM (
        SELECT false AS merged, full_date, invoice_no, total_amount FROM {sql.DATED_SALES}
        UNION ALL
        SELECT true, full_date, invoice_no, total_amount
        FROM merged_sales JOIN merged_date USING (date_key) WHERE NOT is_return
    )
    GROUP BY 1, 2 ORDER BY 1, 2
"""
