"""DuckDB reference SQL for the warehouse queries, run against the input tables."""

from tallyhouse.queries.dashboard_sql import REVENUE, SALES

REVENUE_BY_HOME_AND_SALE_COUNTRY = f"""
    SELECT home.country AS home_country, sale.country AS sale_country, count(*) AS fact_rows,
           count(DISTINCT f.customer_id) AS unique_customers, {REVENUE} AS total_price
    FROM sales_fact f
    LEFT JOIN country_dimension sale ON sale.country_id = f.country_id
    LEFT JOIN customer_dimension buyer ON buyer.customer_id = f.customer_id
    LEFT JOIN country_dimension home ON home.country_id = buyer.country_id
    GROUP BY ALL
"""

_FAILED_CHECK_TOTALS = (
    f"count(*) AS fact_rows, {REVENUE} AS total_price FROM checked WHERE"
)

INTEGRITY_FINDINGS = f"""
    WITH checked AS (
        SELECT total_price,
               customer_id NOT IN (SELECT customer_id FROM customer_dimension) AS no_customer,
               country_id NOT IN (SELECT country_id FROM country_dimension) AS no_country,
               product_id NOT IN (SELECT product_id FROM product_dimension) AS no_product,
               time_id NOT IN (SELECT time_id FROM time_dimension) AS no_time,
               row_number() OVER same_row > 1 AS is_repeat,
               count(DISTINCT (quantity, total_price)) OVER same_key > 1 AS is_conflict
        FROM sales_fact
        WINDOW same_key AS (PARTITION BY customer_id, country_id, time_id, invoice_no, product_id),
               same_row AS (PARTITION BY customer_id, country_id, time_id, invoice_no, product_id,
                                         quantity, total_price)
    )
    SELECT 'unknown_customer' AS check_name, {_FAILED_CHECK_TOTALS} no_customer
    UNION ALL SELECT 'unknown_country', {_FAILED_CHECK_TOTALS} no_country
    UNION ALL SELECT 'unknown_product', {_FAILED_CHECK_TOTALS} no_product
    UNION ALL SELECT 'unknown_time', {_FAILED_CHECK_TOTALS} no_time
    UNION ALL SELECT 'missing_from_dashboard', {_FAILED_CHECK_TOTALS} no_country OR no_product OR no_time
    UNION ALL SELECT 'repeated_row', {_FAILED_CHECK_TOTALS} is_repeat
    UNION ALL SELECT 'conflicting_key', {_FAILED_CHECK_TOTALS} is_conflict
"""

FANNED_OUT_SALES = """
    WITH fanned AS (
        SELECT stock_code, customer_id, country_id, time_id, invoice_no, quantity, total_price,
               count(DISTINCT product_id) - 1 AS extra
        FROM sales_fact JOIN product_dimension USING (product_id)
        GROUP BY ALL HAVING extra > 0
    )
    SELECT stock_code,
           (SELECT count(*) FROM product_dimension p
            WHERE p.stock_code IS NOT DISTINCT FROM fanned.stock_code) AS variants,
           count(*) AS fanned_sales, sum(extra)::BIGINT AS extra_rows,
           sum(extra * total_price)::DECIMAL(28, 2) AS overstated_revenue
    FROM fanned GROUP BY stock_code
"""

BEST_MATCHING_VARIANTS = """
    WITH marked AS (
        SELECT *, first_value(product_id) OVER (
                      PARTITION BY customer_id, country_id, time_id, invoice_no, stock_code,
                                   quantity, total_price
                      ORDER BY abs(quantity * unit_price - total_price::DOUBLE), product_id) AS kept
        FROM sales_fact JOIN product_dimension USING (product_id)
    )
    SELECT customer_id, country_id, time_id, invoice_no, stock_code, quantity, total_price,
           kept AS product_id, count(*) AS removed
    FROM marked WHERE marked.product_id <> kept GROUP BY ALL
"""

DUPLICATE_FACTS = (
    "SELECT *, count(*) - 1 AS removed FROM sales_fact GROUP BY ALL HAVING removed > 0"
)

SALES_PER_MONTH = f"""
    WITH {SALES}
    SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS row_count,
           sum(quantity)::BIGINT AS quantity, {REVENUE} AS total_price,
           min(invoice_date) AS first_date, max(invoice_date) AS last_date
    FROM sales GROUP BY ALL
"""

CONTROL_TOTALS = f"""
    SELECT 'sales_fact' AS table_name, count(*) AS row_count,
           count(DISTINCT customer_id) AS distinct_keys, 0::BIGINT AS null_cells,
           coalesce(sum(strlen(invoice_no)), 0)::BIGINT AS text_bytes, {REVENUE} AS revenue
    FROM sales_fact
    UNION ALL
    SELECT 'country_dimension', count(*), count(DISTINCT country_id), count(*) - count(country),
           coalesce(sum(strlen(country)), 0)::BIGINT, NULL
    FROM country_dimension
    UNION ALL
    SELECT 'customer_dimension', count(*), count(DISTINCT customer_id),
           count(*) - count(country_id), 0, NULL
    FROM customer_dimension
    UNION ALL
    SELECT 'product_dimension', count(*), count(DISTINCT product_id),
           2 * count(*) - count(stock_code) - count(description),
           coalesce(sum(strlen(concat(stock_code, description))), 0)::BIGINT, NULL
    FROM product_dimension
    UNION ALL
    SELECT 'time_dimension', count(*), count(DISTINCT time_id), 0, 0, NULL FROM time_dimension
"""
