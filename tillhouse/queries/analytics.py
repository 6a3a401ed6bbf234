"""Additional analytics queries for revenue, customers, products and market baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, cube, customers, daily, line_reports, products
from tillhouse.operators.cleaning import clean_transactions, clean_without_dedup
from tillhouse.queries import sql_parts as sql
from tillhouse.sources.tables import read_raw_lines, read_stored_star

_CUSTOMER_SALES = f"(FROM {sql.DATED_SALES} WHERE customer_key IS NOT NULL)"


def raw_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue report directly from the typed export, without a warehouse load."""
    return line_reports.monthly_revenue(
        clean_transactions(read_raw_lines(spark, data_dir))
    )


RAW_TO_MONTHLY_REVENUE_SQL = f"""
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, monthname(invoice_date) AS month_name,
           sum(round(total_amount, 2))::DECIMAL(22, 2) AS revenue, count(DISTINCT invoice_no) AS orders,
           {sql.ratio("revenue", "orders")} AS avg_order_value
    FROM {sql.cleaned()} WHERE invoice_date IS NOT NULL AND invoice_no IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def unknown_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue excluded from the warehouse because lines without a customer ID are dropped."""
    return line_reports.summarize_unknown_customer_sales(
        read_raw_lines(spark, data_dir)
    )


UNKNOWN_CUSTOMER_SALES_SQL = f"""
    WITH lines AS (SELECT * REPLACE (coalesce(customer_id::VARCHAR, 'guest') AS customer_id) FROM invoice_lines)
    SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
           coalesce(sum(round(total_amount, 2)) FILTER (customer_id <> 'guest'), 0)::DECIMAL(22, 2) AS known_revenue,
           coalesce(sum(round(total_amount, 2)) FILTER (customer_id = 'guest'), 0)::DECIMAL(22, 2) AS unknown_revenue,
           count(DISTINCT invoice_no) FILTER (customer_id <> 'guest') AS known_orders,
           count(DISTINCT invoice_no) FILTER (customer_id = 'guest') AS unknown_orders,
           {sql.ratio("100 * unknown_revenue", "known_revenue + unknown_revenue", 5)} AS unknown_pct
    FROM {sql.cleaned("lines")} WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""


def net_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product revenue net of returns, to identify best sellers whose large orders were cancelled."""
    return products.net_product_revenue(read_stored_star(spark, data_dir))


NET_PRODUCT_REVENUE_SQL = f"""
    SELECT *, rank() OVER (ORDER BY gross_revenue DESC) AS gross_rank,
           rank() OVER (ORDER BY net_revenue DESC) AS net_rank
    FROM (
        SELECT product_key, stock_code,
               coalesce(sum(total_amount) FILTER (NOT is_return), 0)::DECIMAL(22, 2) AS gross_revenue,
               coalesce(sum(abs(total_amount)) FILTER (is_return), 0)::DECIMAL(22, 2) AS returned_amount,
               (gross_revenue - returned_amount)::DECIMAL(22, 2) AS net_revenue,
               {sql.ratio("100 * returned_amount", "gross_revenue")} AS return_pct
        FROM wh_sales JOIN wh_product USING (product_key) WHERE is_return IS NOT NULL GROUP BY 1, 2
    )
"""


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue (ABC analysis)."""
    return products.product_abc(read_stored_star(spark, data_dir))


PRODUCT_ABC_SQL = f"""
    WITH earning AS (
        SELECT product_key, stock_code, sum(total_amount)::DECIMAL(22, 2) AS revenue
        FROM {sql.SALES} JOIN wh_product USING (product_key) GROUP BY 1, 2 HAVING revenue > 0
    ), placed AS (
        SELECT *, row_number() OVER best_first AS place,
               (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue, sum(revenue) OVER () AS whole
        FROM earning WINDOW best_first AS (ORDER BY revenue DESC, product_key)
    )
    SELECT * EXCLUDE (whole), 100 * cumulative_revenue / whole AS cumulative_pct,
           CASE WHEN (cumulative_revenue - revenue) * 100 < whole * 80 THEN 'A'
                WHEN (cumulative_revenue - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM placed
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that are likely the same product, as connected components linked by shared descriptions."""
    return products.build_identity_groups(
        clean_without_dedup(read_raw_lines(spark, data_dir))
    )


PRODUCT_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE wordings AS MATERIALIZED (
        SELECT DISTINCT {sql.strip("stock_code")} AS code, nullif(description, '') AS wording
        FROM {sql.cleaned()} WHERE stock_code IS NOT NULL
    ), reachable (stock_code, code) AS (
        SELECT code, code FROM wordings
        UNION
        SELECT stock_code, other.code FROM reachable JOIN wordings USING (code) JOIN wordings AS other USING (wording)
    )
    SELECT stock_code, min(code) AS group_code, count(*) AS group_size FROM reachable GROUP BY stock_code
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers over a cube of year, region, category and segment, with subtotals."""
    return cube.revenue_cube(read_stored_star(spark, data_dir))


REVENUE_CUBE_SQL = f"""
    SELECT grouping(year, region, product_category, customer_segment)::INT AS rolled_up,
           year, region, product_category, customer_segment, sum(total_amount)::DECIMAL(22, 2) AS revenue,
           sum(quantity)::BIGINT AS units_sold, count(DISTINCT invoice_no) AS orders,
           count(DISTINCT customer_key) AS customers
    FROM {sql.DATED_SALES}
    JOIN wh_country USING (country_key) JOIN wh_product USING (product_key) JOIN wh_customer USING (customer_key)
    GROUP BY CUBE (year, region, product_category, customer_segment) HAVING count(*) > 0
"""


def rolling_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, rolling totals, active customers and prior-year revenue for every calendar day."""
    return daily.rolling_daily_kpis(read_stored_star(spark, data_dir))


ROLLING_DAILY_KPIS_SQL = f"""
    WITH days AS (
        SELECT full_date, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
               count(DISTINCT invoice_no) AS orders
        FROM wh_date LEFT JOIN {sql.SALES} USING (date_key) GROUP BY full_date
    ), visits AS (
        SELECT DISTINCT full_date, customer_key FROM {_CUSTOMER_SALES}
    )
    SELECT *,
           (SELECT sum(revenue)::DECIMAL(22, 2) FROM days WHERE today.full_date - full_date BETWEEN 0 AND 6)
               AS revenue_7d,
           (SELECT sum(revenue)::DECIMAL(22, 2) FROM days WHERE today.full_date - full_date BETWEEN 0 AND 27)
               AS revenue_28d,
           (SELECT count(DISTINCT customer_key) FROM visits WHERE today.full_date - full_date BETWEEN 0 AND 27)
               AS customers_28d,
           (SELECT revenue FROM days WHERE full_date = today.full_date - 364) AS revenue_last_year
    FROM days AS today
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(read_stored_star(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH members AS (
        SELECT customer_key, date_trunc('month', min(full_date))::DATE AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM {_CUSTOMER_SALES} GROUP BY customer_key
    )
    SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
           count(DISTINCT customer_key) AS active_customers, sum(total_amount)::DECIMAL(22, 2) AS revenue,
           {sql.ratio("100 * active_customers", "cohort_size", 5)} AS retention_pct
    FROM {_CUSTOMER_SALES} JOIN members USING (customer_key) GROUP BY 1, 2, 3
"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_stored_star(spark, data_dir))


RFM_SCORES_SQL = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM (
        SELECT customer_key, ((SELECT max(full_date) FROM wh_date) - max(full_date))::INT AS recency_days,
               count(DISTINCT invoice_no) AS frequency, sum(total_amount)::DECIMAL(22, 2) AS monetary
        FROM {_CUSTOMER_SALES} GROUP BY customer_key
    )
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year-over-year transitions between spend segments, including new and churned customers."""
    return customers.segment_migration(read_stored_star(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""
    WITH yearly AS (
        SELECT customer_key, year, sum(total_amount) AS spend, {sql.segment("sum(total_amount)")} AS segment
        FROM {_CUSTOMER_SALES} GROUP BY 1, 2
    )
    SELECT year,
           coalesce(earlier.segment, 'Inactive') AS from_segment, coalesce(later.segment, 'Inactive') AS to_segment,
           count(*) AS customers, coalesce(sum(earlier.spend), 0)::DECIMAL(22, 2) AS previous_revenue,
           coalesce(sum(later.spend), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS earlier
    FULL JOIN yearly AS later USING (customer_key, year)
    WHERE year IN (SELECT year FROM wh_date) AND year - 1 IN (SELECT year FROM wh_date)
    GROUP BY 1, 2, 3
"""


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Find pairs of products that are bought together, with support, confidence and lift."""
    return baskets.find_basket_pairs(
        read_stored_star(spark, data_dir).sales, min_baskets
    )


BASKET_PAIRS_SQL = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS own, count(DISTINCT invoice_no) OVER () AS all_baskets
        FROM (SELECT DISTINCT invoice_no, product_key FROM {sql.SALES})
    )
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS baskets,
           baskets / a.all_baskets AS support, baskets / a.own AS confidence_a_b, baskets / b.own AS confidence_b_a,
           baskets / a.own / (b.own / a.all_baskets) AS lift
    FROM items AS a JOIN items AS b ON a.invoice_no = b.invoice_no AND a.product_key < b.product_key
    GROUP BY 1, 2, a.own, b.own, a.all_baskets HAVING baskets >= 5
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size across invoices, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(read_stored_star(spark, data_dir).sales)


FREQUENT_ITEMSETS_SQL = f"""
    WITH RECURSIVE items AS MATERIALIZED (
        SELECT *, greatest(20, count(DISTINCT invoice_no) OVER () / 10000) AS needed
        FROM (SELECT DISTINCT invoice_no, product_key FROM {sql.SALES})
    ), occurrences (invoice_no, itemset) AS (
        SELECT invoice_no, [product_key] FROM items QUALIFY count(*) OVER (PARTITION BY product_key) >= needed
        UNION ALL
        SELECT invoice_no, list_append(itemset, product_key)
        FROM occurrences JOIN items USING (invoice_no) WHERE product_key > itemset[-1]
        QUALIFY count(*) OVER (PARTITION BY itemset, product_key) >= needed
    )
    SELECT array_to_string(itemset, ',') AS product_keys, len(itemset)::INT AS set_size, count(*) AS baskets
    FROM occurrences GROUP BY itemset
"""
