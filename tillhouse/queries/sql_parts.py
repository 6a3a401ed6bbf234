"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

from tillhouse.functions.text import WHITE_SPACE
from tillhouse.rules import CATEGORY_KEYWORDS, REGION_COUNTRIES

EXPORT = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
LINE_AMOUNT = "quantity * unit_price::DECIMAL(28, 6)"
REJECTION_REASON = """
    CASE WHEN customer_id IS NULL THEN 'null_customer_id'
         WHEN starts_with(invoice_no, 'C') THEN 'cancelled_orders'
         WHEN stock_code IN ('POST', 'M', 'DOT', 'BANK CHARGES', 'AMAZONFEE') THEN 'non_product_codes'
         WHEN coalesce(quantity, 0) <= 0 THEN 'invalid_quantity'
         WHEN coalesce(unit_price, 0) <= 0 THEN 'invalid_price' END
"""
FITS_FACT_SCHEMA = "length(invoice_no) <= 50 AND round(unit_price, 2) < 100000000 AND round(total_amount, 2) < 10000000000"


def strip(expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace of any kind."""
    whitespace_chars = " || ".join(f"chr({ord(char)})" for char in WHITE_SPACE)
    return f"trim({expr}, {whitespace_chars})"


def ratio(dividend: str, divisor: str, precision: int = 22, scale: int = 2) -> str:
    """Build an expression that divides two amounts, rounding half away from zero.

    Uses integer arithmetic on pence because DuckDB would otherwise use floating-point division.
    """
    numerator = f"(({dividend}) * 100)::HUGEINT"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    rounded = f"sign({numerator}) * sign({denominator}) * ((2 * {10**scale} * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return (
        f"(({rounded})::DECIMAL(30, 0) * {10**-scale})::DECIMAL({precision}, {scale})"
    )


def segment(spend: str) -> str:
    """Build a CASE expression that maps spend to a customer segment."""
    return f"""
        CASE WHEN {spend} >= 5000 THEN 'VIP' WHEN {spend} >= 1000 THEN 'High Value'
             WHEN {spend} >= 200 THEN 'Mid Value' ELSE 'Low Value' END
    """


def category(description: str) -> str:
    """Build a CASE expression that maps an uppercase description to a product category."""
    when_clauses = " ".join(
        f"WHEN contains({description}, '{keyword}') THEN '{category_name}'"
        for category_name, keywords in CATEGORY_KEYWORDS.items()
        for keyword in keywords
    )
    return f"CASE WHEN {description} IS NULL THEN 'Uncategorized' {when_clauses} ELSE 'General Giftware' END"


def region(country: str) -> str:
    """Build a CASE expression that maps a country to its sales region."""
    when_clauses = " ".join(
        f"WHEN {country} IN {list(countries)} THEN '{region_name}'"
        for region_name, countries in REGION_COUNTRIES.items()
    )
    return f"CASE {when_clauses} ELSE 'Other' END"


def with_rejection_reason(lines: str = "invoice_lines") -> str:
    """Build a subquery that adds ``reason`` and ``first_copy`` to raw lines.

    ``reason`` is the rejection reason, or null for a valid line. ``first_copy`` is the ``source_order`` of the
    line's first occurrence.
    """
    return f"""(
        SELECT *, min(source_order) OVER copies AS first_copy,
               coalesce({REJECTION_REASON}, CASE WHEN row_number() OVER copies > 1 THEN 'duplicates' END) AS reason
        FROM {lines}
        WINDOW copies AS (PARTITION BY {EXPORT} ORDER BY source_order)
    )"""


def normalized(lines: str) -> str:
    """Build a subquery that normalizes text columns and adds ``total_amount`` and ``is_return``."""
    return f"""(
        SELECT source_order, invoice_no, upper(stock_code) AS stock_code, upper({strip("description")}) AS description,
               quantity, invoice_date, unit_price, customer_id, country,
               ({LINE_AMOUNT})::DECIMAL(29, 6) AS total_amount, false AS is_return
        FROM {lines}
    )"""


def cleaned(lines: str = "invoice_lines") -> str:
    """Build a subquery that drops invalid and duplicate lines and normalizes the rest."""
    return normalized(f"(FROM {with_rejection_reason(lines)} WHERE reason IS NULL)")


def customers(lines: str) -> str:
    """Build a subquery that aggregates cleaned lines into one profile per customer."""
    return f"""(
        WITH lines AS (FROM {lines}), main_countries AS (
            SELECT customer_id, country FROM lines WHERE country IS NOT NULL GROUP BY customer_id, country
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
        )
        SELECT customer_id, min(invoice_date)::DATE AS first_purchase_date, main_countries.country,
               sum(total_amount) AS total_spend, {segment("sum(total_amount)")} AS customer_segment
        FROM lines LEFT JOIN main_countries USING (customer_id)
        GROUP BY customer_id, main_countries.country
    )"""


def with_resolved_keys(lines: str, prefix: str) -> str:
    """Build a subquery that looks up surrogate keys for cleaned lines in the dimension tables named with ``prefix``."""
    return f"""(
        SELECT line.*, customer_key, product_key, date_key, country_key
        FROM {lines} AS line
        LEFT JOIN (SELECT customer_id AS id, min(customer_key) AS customer_key FROM {prefix}customer GROUP BY 1)
               ON id = line.customer_id
        LEFT JOIN (
            SELECT upper({strip("stock_code")}) AS code, min(product_key) AS product_key FROM {prefix}product GROUP BY 1
        ) ON code IS NOT DISTINCT FROM {strip("line.stock_code")}
        LEFT JOIN {prefix}date ON full_date = line.invoice_date::DATE
        LEFT JOIN (
            SELECT {strip("country_name")} AS spelling, min(country_key) AS country_key FROM {prefix}country GROUP BY 1
        ) ON spelling IS NOT DISTINCT FROM {strip("line.country")}
    )"""


def star_ctes(lines: str = "invoice_lines") -> str:
    """Build a WITH clause that defines ``cleaned``, the four dimensions, ``keyed`` and ``fact_sales``."""
    return f"""
        WITH cleaned AS {cleaned(lines)}, dim_country AS (
            SELECT row_number() OVER (ORDER BY country NULLS LAST) AS country_key, country AS country_name,
                   {region("country")} AS region
            FROM (SELECT DISTINCT country FROM cleaned)
        ), dim_product AS (
            SELECT row_number() OVER (ORDER BY stock_code NULLS LAST) AS product_key, *,
                   {category("description")} AS product_category
            FROM (
                SELECT stock_code, nullif(arg_min_null(description, source_order), '') AS description
                FROM cleaned GROUP BY stock_code
            )
        ), dim_customer AS (
            SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * EXCLUDE (total_spend)
            FROM {customers("cleaned")} WHERE country IS NOT NULL
        ), dim_date AS (
            SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
                   quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
                   weekofyear(d)::INT AS week, day(d)::INT AS day_of_month, (isodow(d) - 1)::INT AS day_of_week,
                   dayname(d) AS day_name, isodow(d) > 5 AS is_weekend, false AS is_holiday
            FROM (
                SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY)) AS d
                FROM cleaned
            )
        ), keyed AS (
            FROM {with_resolved_keys("cleaned", "dim_")} WHERE customer_key + product_key + date_key + country_key IS NOT NULL
        ), fact_sales AS (
            SELECT row_number() OVER (ORDER BY source_order) AS sales_id, invoice_no, customer_key, product_key,
                   date_key, country_key, quantity, round(unit_price, 2)::DECIMAL(10, 2) AS unit_price,
                   round(total_amount, 2)::DECIMAL(12, 2) AS total_amount, is_return
            FROM (FROM keyed WHERE {FITS_FACT_SCHEMA})
        )
    """


# Cleaned lines from each invoice's latest delivery. INCOMING_LINES is the subset loaded into the fact table.
LATEST_DELIVERIES = cleaned("""(
        FROM delta_lines WHERE invoice_no IS NOT NULL
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY invoice_no)
    )""")
INCOMING_LINES = (
    f"(FROM {LATEST_DELIVERIES} WHERE invoice_date IS NOT NULL AND {FITS_FACT_SCHEMA})"
)
RETAINED_FACTS = """(
    FROM wh_sales WHERE is_return OR invoice_no NOT IN (SELECT invoice_no FROM delta_lines WHERE invoice_no IS NOT NULL)
)"""


def _with_new_members(
    dimension: str, natural_key: str, source_key_expr: str, target_key_expr: str
) -> str:
    """Build a subquery of a stored dimension's keys, plus surrogate keys for new members found in ``incoming``."""
    return f"""(
        SELECT {dimension}_key, {natural_key} FROM wh_{dimension}
        UNION ALL
        SELECT (SELECT coalesce(max({dimension}_key), 0) FROM wh_{dimension}) + row_number() OVER (ORDER BY member),
               member
        FROM (SELECT {source_key_expr} AS member FROM incoming EXCEPT SELECT {target_key_expr} FROM wh_{dimension})
    )"""


# WITH clause that defines the keys of the four dimensions and ``merged_sales`` after the deliveries are merged.
MERGED_STAR_CTES = f"""
    WITH incoming AS {INCOMING_LINES},
    merged_customer AS {_with_new_members("customer", "customer_id", "customer_id", "customer_id")},
    merged_product AS {_with_new_members("product", "stock_code", strip("stock_code"), strip("upper(stock_code)"))},
    merged_country AS {_with_new_members("country", "country_name", strip("country"), strip("country_name"))},
    merged_date AS (
        SELECT date_key, full_date FROM wh_date
        UNION ALL
        SELECT strftime(new_day, '%Y%m%d')::BIGINT, new_day
        FROM (SELECT invoice_date::DATE AS new_day FROM incoming EXCEPT SELECT full_date FROM wh_date)
    ), merged_sales AS (
        SELECT * EXCLUDE (created_at) FROM {RETAINED_FACTS}
        UNION ALL
        SELECT (SELECT coalesce(max(sales_id), 0) FROM wh_sales) + row_number() OVER (ORDER BY source_order),
               invoice_no, customer_key, product_key, date_key, country_key, quantity,
               round(unit_price, 2)::DECIMAL(10, 2), round(total_amount, 2)::DECIMAL(12, 2), false
        FROM {with_resolved_keys("incoming", "merged_")}
    )
"""

SALES = "(FROM wh_sales WHERE NOT is_return)"
DATED_SALES = f"(FROM {SALES} JOIN wh_date USING (date_key))"

# Typed records parsed from the archived CSV files. ``reason`` holds the parse error, or null for a valid record.
CSV_RECORDS = r"""(
    WITH decoded AS (
        SELECT source_order, file_name,
               array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_line), '..')], '')
                   AS line_text
        FROM invoice_csv
    ), split AS (
        SELECT *, [
                   CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
               ] AS written
        FROM decoded WHERE line_text <> '' AND NOT starts_with(line_text, 'InvoiceNo,')
    ), fields AS (
        SELECT *, [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, field) FOR field IN written] AS f
        FROM split
    )
    SELECT source_order, file_name, line_text, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           try_cast(regexp_extract(f[4], '^(-?\d+)(\.0)?$', 1) AS INT) AS quantity,
           try_strptime(regexp_extract(f[5], '^\d\d?/\d\d?/\d{4} \d\d?:\d\d$'), '%m/%d/%Y %H:%M') AS invoice_date,
           try_cast(regexp_extract(f[6], '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 6)) AS unit_price,
           try_cast(regexp_extract(f[7], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
           f[8] AS country,
           CASE WHEN len(f) <> 8 THEN 'field_count'
                WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
                WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'bad_date'
                WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_price'
                WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer' END AS reason
    FROM fields
)"""
CSV_LINES = f"(SELECT source_order, {EXPORT} FROM {CSV_RECORDS} WHERE reason IS NULL)"
