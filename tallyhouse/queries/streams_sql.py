"""DuckDB reference SQL for the output of the streaming jobs after all input is processed."""

from tallyhouse.queries.cleaning_sql import CLEANING_CTES, FIRST_LINE_PER_KEY
from tallyhouse.queries.dashboard_sql import REVENUE, SALES
from tallyhouse.queries.loading_sql import STAGED_BATCH_CTES
from tallyhouse.queries.mining_sql import CUSTOMER_FEATURES

LINE_STATUSES = f"""
    WITH {CLEANING_CTES},
    checked AS (
        SELECT *, CASE WHEN row_id NOT IN (SELECT row_id FROM keyed) THEN 'missing_key'
                       WHEN row_id NOT IN (SELECT row_id FROM positive) THEN 'not_positive'
                       WHEN moment IS NULL THEN 'invalid_date'
                       WHEN moment NOT BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2025-01-01'
                       THEN 'out_of_window' ELSE 'ok' END AS status
        FROM raw
    )
    SELECT row_id, status, customer_id, moment AS invoice_date, quantity * unit_price AS total_price
    FROM checked WHERE status = 'ok'
    UNION ALL BY NAME SELECT row_id, status FROM checked WHERE status <> 'ok'
"""

FIRST_DELIVERED_LINES = f"""
    SELECT row_id, customer_id, invoice_date, stock_code, invoice_no, quantity, unit_price
    FROM ({FIRST_LINE_PER_KEY})
"""

FACTS_BY_VARIANT = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT * REPLACE (total_price::DECIMAL(28, 2) AS total_price) FROM facts_by_variant
"""

STAGED_REVENUE_PER_DAY = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT invoice_date::DATE AS invoice_date, count(*) AS line_count,
           sum(booked)::DECIMAL(28, 2) AS total_price
    FROM lines WHERE invoice_no IS NOT NULL GROUP BY ALL
"""

STAGED_KPIS_PER_COUNTRY = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT country, sum(booked)::DECIMAL(28, 2) AS total_sales,
           count(DISTINCT invoice_no) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers
    FROM lines WHERE invoice_no IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS_PER_MONTH = f"""
    WITH {SALES}
    SELECT month,
           row_number() OVER (PARTITION BY month
                              ORDER BY total_price DESC, product_description)::INT AS place,
           product_description, total_price
    FROM (SELECT month, product_description, {REVENUE} AS total_price FROM sales
          WHERE product_description IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""

RUNNING_CUSTOMER_FEATURES = f"SELECT * EXCLUDE (month, year) FROM ({CUSTOMER_FEATURES})"
