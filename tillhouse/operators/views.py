"""Spark SQL definitions of the four report views and their underlying aggregates over the star schema.

They are defined as SQL because Spark resolves a view's query on every read, so a published view always
reflects the current tables. ``Star.sql`` runs the same queries against DataFrames.
"""

from __future__ import annotations

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.ranking import RankSpec, build_ranked_query

MONTHLY_TOTALS = f"""
    SELECT year, month, month_name,
           CAST(sum(total_amount) AS {MONEY_TYPE}) AS revenue,
           count(DISTINCT invoice_no) AS orders
    FROM {{fact_sales}} JOIN {{dim_date}} USING (date_key)
    WHERE NOT is_return
    GROUP BY year, month, month_name
"""

# Members with the same code, description and category are one product. Their sales are aggregated under the
# lowest key, so the string columns are joined after aggregation and never shuffled with the fact rows.
# The extra hash comparison gives the duplicates join its own shuffle, where Spark can split a skewed partition.
PRODUCT_TOTALS = f"""
    WITH products AS (
        SELECT product_key, struct(stock_code, description, product_category) AS product FROM {{dim_product}}
    ), repeated AS (
        SELECT product, min(product_key) AS first_key FROM products GROUP BY product HAVING count(*) > 1
    ), twins AS (
        SELECT product_key, first_key
        FROM products JOIN repeated
          ON products.product = repeated.product AND hash(products.product) = hash(repeated.product)
    ), totals AS (
        SELECT coalesce(first_key, product_key) AS product_key,
               CAST(sum(total_amount) AS {MONEY_TYPE}) AS revenue,
               sum(quantity) AS units_sold,
               count(DISTINCT invoice_no) AS orders,
               CAST(sum(unit_price) / count(*) AS {MONEY_TYPE}) AS avg_unit_price
        FROM {{fact_sales}} LEFT JOIN twins USING (product_key)
        WHERE NOT is_return
        GROUP BY coalesce(first_key, product_key)
    )
    SELECT product.*, revenue, units_sold, orders, avg_unit_price
    FROM totals JOIN products USING (product_key)
"""

# Pre-aggregate lines by invoice before joining the customer dimension, which may be too large to broadcast.
# avg_order_value is the mean per line here, but per invoice in the monthly and country reports.
CUSTOMER_TOTALS = f"""
    WITH invoices AS (
        SELECT customer_key, country_key, invoice_no, count(*) AS lines, sum(total_amount) AS amount,
               min(full_date) AS first_day, max(full_date) AS last_day
        FROM {{fact_sales}} JOIN {{dim_date}} USING (date_key)
        WHERE NOT is_return
        GROUP BY customer_key, country_key, invoice_no
    )
    SELECT customer_id, customer_segment, first_purchase_date, country_name,
           count(DISTINCT invoice_no) AS total_orders,
           CAST(sum(amount) AS {MONEY_TYPE}) AS total_revenue,
           CAST(CAST(sum(amount) AS {MONEY_TYPE}) / sum(lines) AS {MONEY_TYPE}) AS avg_order_value,
           min(first_day) AS first_order_date,
           max(last_day) AS last_order_date,
           datediff(max(last_day), min(first_day)) AS customer_lifespan_days
    FROM invoices JOIN {{dim_country}} USING (country_key) JOIN {{dim_customer}} USING (customer_key)
    GROUP BY customer_id, customer_segment, first_purchase_date, country_name
"""

COUNTRY_TOTALS = f"""
    WITH invoices AS (
        SELECT country_key, invoice_no, customer_key, sum(total_amount) AS amount
        FROM {{fact_sales}}
        WHERE NOT is_return
        GROUP BY country_key, invoice_no, customer_key
    )
    SELECT country_name, region,
           CAST(sum(amount) AS {MONEY_TYPE}) AS revenue,
           count(DISTINCT invoice_no) AS orders,
           count(DISTINCT customer_key) AS customers
    FROM invoices JOIN {{dim_country}} USING (country_key)
    GROUP BY country_name, region
"""

# The window functions process only one row per month, so the unpartitioned window is cheap.
MONTHLY_VIEW = f"""
    WITH months AS (
        SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM ({MONTHLY_TOTALS})
    )
    SELECT *,
           CAST(revenue - prev_month_revenue AS {MONEY_TYPE}) AS mom_change,
           CAST(try_divide((revenue - prev_month_revenue) * 100, prev_month_revenue) AS {MONEY_TYPE}) AS mom_growth_pct,
           CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month) AS {MONEY_TYPE}) AS cumulative_revenue
    FROM months
    ORDER BY year, month
"""

PRODUCT_VIEW = build_ranked_query(
    PRODUCT_TOTALS,
    category_rank=RankSpec("revenue", within=("product_category",)),
    overall_rank=RankSpec("revenue"),
)

CUSTOMER_VIEW = build_ranked_query(
    CUSTOMER_TOTALS,
    segment_rank=RankSpec("total_revenue", within=("customer_segment",)),
    overall_rank=RankSpec("total_revenue"),
)

COUNTRY_VIEW = f"""
    SELECT *, CAST(revenue / orders AS {MONEY_TYPE}) AS avg_order_value
    FROM ({COUNTRY_TOTALS})
    ORDER BY revenue DESC, country_name NULLS LAST, region NULLS LAST
"""

REPORT_VIEWS = {
    "vw_monthly_revenue": MONTHLY_VIEW,
    "vw_product_performance": PRODUCT_VIEW,
    "vw_customer_summary": CUSTOMER_VIEW,
    "vw_country_revenue": COUNTRY_VIEW,
}
