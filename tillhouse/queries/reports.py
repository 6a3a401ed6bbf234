"""Standard reports and the four reporting views over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import reports
from tillhouse.queries import sql_parts as sql
from tillhouse.sources import catalog
from tillhouse.sources.tables import read_stored_star, get_stored_star_sql_refs

_MONTHLY_TOTALS = f"""(
    SELECT year, month, month_name, sum(total_amount)::DECIMAL(22, 2) AS revenue, count(DISTINCT invoice_no) AS orders
    FROM {sql.DATED_SALES} GROUP BY ALL
)"""
_CUSTOMER_METRICS = f"""
    count(DISTINCT invoice_no) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
    {sql.ratio("sum(total_amount)", "count(*)")} AS avg_order_value,
    min(full_date) AS first_order_date, max(full_date) AS last_order_date
    FROM {sql.DATED_SALES} JOIN wh_customer USING (customer_key) JOIN wh_country USING (country_key) GROUP BY ALL
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per month."""
    return reports.monthly_revenue(read_stored_star(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
    SELECT *, {sql.ratio("revenue", "orders")} AS avg_order_value FROM {_MONTHLY_TOTALS} ORDER BY year, month
"""


def vw_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the monthly view: revenue, orders, growth and year-to-date total."""
    return _publish_and_read_view(spark, data_dir, "vw_monthly_revenue")


VW_MONTHLY_REVENUE_SQL = f"""
    SELECT *, (revenue - prev_month_revenue)::DECIMAL(22, 2) AS mom_change,
           {sql.ratio("100 * (revenue - prev_month_revenue)", "prev_month_revenue")} AS mom_growth_pct,
           (sum(revenue) OVER (PARTITION BY year ORDER BY month))::DECIMAL(22, 2) AS cumulative_revenue
    FROM (SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM {_MONTHLY_TOTALS})
    ORDER BY year, month
"""


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month revenue change and growth rate."""
    return reports.mom_growth(read_stored_star(spark, data_dir))


MOM_GROWTH_SQL = f"SELECT * EXCLUDE (orders, cumulative_revenue) FROM ({VW_MONTHLY_REVENUE_SQL}) ORDER BY year, month"


def ytd_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date running total of monthly revenue, in whole pounds."""
    return reports.ytd_revenue(read_stored_star(spark, data_dir))


YTD_REVENUE_SQL = f"""
    SELECT *, (sum(revenue) OVER (PARTITION BY year ORDER BY month))::DECIMAL(22, 0) AS cumulative_revenue
    FROM (SELECT year, month, month_name, round(revenue)::DECIMAL(22, 0) AS revenue FROM {_MONTHLY_TOTALS})
    ORDER BY year, month
"""


def invoice_drilldown(
    spark: SparkSession, data_dir: str, invoice_no: str = "581483"
) -> DataFrame:
    """Return the totals for a single invoice, for investigating a suspicious order."""
    return reports.invoice_drilldown(read_stored_star(spark, data_dir), invoice_no)


INVOICE_DRILLDOWN_SQL = """
    SELECT invoice_no, full_date, customer_id, country_name, sum(quantity)::BIGINT AS total_units,
           sum(total_amount)::DECIMAL(22, 2) AS total_revenue
    FROM wh_sales
    JOIN wh_date USING (date_key) JOIN wh_customer USING (customer_key) JOIN wh_country USING (country_key)
    WHERE invoice_no = '581483' GROUP BY ALL
"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and customer count per country of sale."""
    return reports.country_revenue(read_stored_star(spark, data_dir))


COUNTRY_REVENUE_SQL = f"""
    SELECT country_name, region, sum(total_amount)::DECIMAL(22, 2) AS revenue, count(DISTINCT invoice_no) AS orders,
           count(DISTINCT customer_key) AS customers
    FROM {sql.SALES} JOIN wh_country USING (country_key) GROUP BY ALL ORDER BY revenue DESC, country_name, region
"""


def vw_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the country view: revenue, orders, customers and average order value."""
    return _publish_and_read_view(spark, data_dir, "vw_country_revenue")


VW_COUNTRY_REVENUE_SQL = f"""
    SELECT *, {sql.ratio("revenue", "orders")} AS avg_order_value
    FROM ({COUNTRY_REVENUE_SQL}) ORDER BY revenue DESC, country_name, region
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return reports.top_countries(read_stored_star(spark, data_dir))


TOP_COUNTRIES_SQL = f"{VW_COUNTRY_REVENUE_SQL} LIMIT 10"


def vw_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the product view: sales, average price, category rank and overall rank."""
    return _publish_and_read_view(spark, data_dir, "vw_product_performance")


VW_PRODUCT_PERFORMANCE_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS category_rank,
           rank() OVER (ORDER BY revenue DESC) AS overall_rank
    FROM (
        SELECT stock_code, description, product_category, sum(total_amount)::DECIMAL(22, 2) AS revenue,
               sum(quantity)::BIGINT AS units_sold, count(DISTINCT invoice_no) AS orders,
               {sql.ratio("sum(unit_price)", "count(*)")} AS avg_unit_price
        FROM {sql.SALES} JOIN wh_product USING (product_key) GROUP BY ALL
    )
"""


def top_ranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the product view by overall rank."""
    return reports.top_ranked_products(read_stored_star(spark, data_dir))


TOP_RANKED_PRODUCTS_SQL = f"""
    {VW_PRODUCT_PERFORMANCE_SQL} ORDER BY overall_rank, stock_code, description, product_category LIMIT 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(read_stored_star(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
    SELECT stock_code, product_category, description, orders, units_sold, revenue FROM ({TOP_RANKED_PRODUCTS_SQL})
"""


def product_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product within its category by revenue rounded to whole pounds."""
    return reports.product_category_rank(read_stored_star(spark, data_dir))


PRODUCT_CATEGORY_RANK_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY product_category ORDER BY revenue DESC) AS category_rank
    FROM (
        SELECT stock_code, description, product_category, round(revenue)::DECIMAL(22, 0) AS revenue, units_sold
        FROM ({VW_PRODUCT_PERFORMANCE_SQL})
    )
    ORDER BY product_category NULLS FIRST, category_rank
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category, including ties."""
    return reports.top_products_per_category(read_stored_star(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
    SELECT stock_code, description, product_category, revenue, units_sold, category_rank
    FROM ({VW_PRODUCT_PERFORMANCE_SQL}) WHERE category_rank <= 3 ORDER BY product_category NULLS FIRST, category_rank
"""


def vw_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the customer view: orders, revenue, lifespan and ranks, per customer and country of sale."""
    return _publish_and_read_view(spark, data_dir, "vw_customer_summary")


VW_CUSTOMER_SUMMARY_SQL = f"""
    SELECT *, (last_order_date - first_order_date)::INT AS customer_lifespan_days,
           rank() OVER (PARTITION BY customer_segment ORDER BY total_revenue DESC) AS segment_rank,
           rank() OVER (ORDER BY total_revenue DESC) AS overall_rank
    FROM (SELECT customer_id, customer_segment, first_purchase_date, country_name, {_CUSTOMER_METRICS})
"""


def top_ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the customer view by overall rank."""
    return reports.top_ranked_customers(read_stored_star(spark, data_dir))


TOP_RANKED_CUSTOMERS_SQL = f"""
    {VW_CUSTOMER_SUMMARY_SQL}
    ORDER BY overall_rank, customer_id, country_name, customer_segment, first_purchase_date LIMIT 10
"""


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue in each segment."""
    return reports.top_customers_per_segment(read_stored_star(spark, data_dir))


TOP_CUSTOMERS_PER_SEGMENT_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY customer_segment ORDER BY total_revenue DESC, customer_id, country_name)
                  AS segment_rank
    FROM (SELECT customer_id, customer_segment, country_name, {_CUSTOMER_METRICS})
    QUALIFY segment_rank <= 5 ORDER BY customer_segment NULLS FIRST, segment_rank
"""


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four views, query each by name, and return its row count, total revenue and total orders."""
    catalog.publish_session_views(spark, get_stored_star_sql_refs(data_dir))
    return catalog.compute_view_totals(spark)


PUBLISH_REPORT_VIEWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{view_name}' AS view_name, count(*) AS row_count, coalesce(sum({prefix}revenue), 0)::DECIMAL(22, 2) AS revenue,
           coalesce(sum({prefix}orders), 0)::BIGINT AS orders
    FROM ({view_sql})
    """
    for view_name, view_sql, prefix in (
        ("vw_monthly_revenue", VW_MONTHLY_REVENUE_SQL, ""),
        ("vw_product_performance", VW_PRODUCT_PERFORMANCE_SQL, ""),
        ("vw_customer_summary", VW_CUSTOMER_SUMMARY_SQL, "total_"),
        ("vw_country_revenue", VW_COUNTRY_REVENUE_SQL, ""),
    )
)


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view_name: str
) -> DataFrame:
    catalog.publish_session_views(
        spark, get_stored_star_sql_refs(data_dir), [view_name]
    )
    return spark.table(view_name)
