"""DuckDB reference SQL for the dashboard queries with their default filters."""

from tallyhouse.queries.cleaning_sql import ORDER_SIZE

SALES_DETAIL = """
    SELECT customer_id::VARCHAR AS customer_id, description AS product_description, unit_price,
           quantity, total_price, invoice_no, time_id::VARCHAR AS time_id,
           invoice_date::DATE AS invoice_date, year, month, day, country
    FROM sales_fact JOIN product_dimension USING (product_id)
    JOIN time_dimension USING (time_id) JOIN country_dimension USING (country_id)
"""

SALES = f"""
    sales AS (
        SELECT * REPLACE (date_trunc('month', invoice_date)::DATE AS month) FROM ({SALES_DETAIL})
    )
"""
REVENUE = "coalesce(sum(total_price), 0)::DECIMAL(28, 2)"
_KPIS = f"""
    {REVENUE} AS total_sales, count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers
"""

NUMBERED_HOME_MARKET_SALES = f"""
    SELECT row_number() OVER (ORDER BY customer_id, invoice_date, invoice_no, time_id,
                                       product_description NULLS FIRST, unit_price, quantity,
                                       total_price) AS line_no, *
    FROM ({SALES_DETAIL}) WHERE country = 'Avelmark'
"""

FILTER_OPTIONS = f"""
    WITH {SALES}
    SELECT 'min_date' AS field, min(invoice_date)::VARCHAR AS value FROM sales
    UNION SELECT 'max_date', max(invoice_date)::VARCHAR FROM sales
    UNION SELECT 'country', country FROM sales
    UNION SELECT 'product', product_description FROM sales
"""

KPIS_PER_SELECTION = f"""
    WITH {SALES},
    ladles AS (FROM sales WHERE product_description = 'Two-Tone Heron Soup Ladle'),
    figures AS (
        SELECT 'all' AS selection, {_KPIS} FROM sales
        UNION ALL SELECT 'country', {_KPIS} FROM sales WHERE country = 'Borvenia'
        UNION ALL SELECT 'product', {_KPIS} FROM ladles
        UNION ALL SELECT 'both', {_KPIS} FROM ladles WHERE country = 'Avelmark'
        UNION ALL SELECT 'period', {_KPIS} FROM sales
                  WHERE invoice_date BETWEEN DATE '2021-01-01' AND DATE '2021-11-30'
        UNION ALL SELECT 'unknown', {_KPIS} FROM sales WHERE country = 'Nowhere'
    )
    SELECT *,
           if(total_sales < 0, '$-', '$') || format('{{:,}}', trunc(abs(total_sales))::BIGINT)
               || right(total_sales::VARCHAR, 3) AS sales_text,
           format('{{:,}}', total_orders) AS orders_text,
           format('{{:,}}', unique_customers) AS customers_text
    FROM figures
"""

REVENUE_BY_COUNTRY = f"""
    WITH {SALES}
    SELECT country, {REVENUE} AS total_price FROM sales WHERE country IS NOT NULL GROUP BY ALL
"""

_SHARE = """
    100 * total_price::DOUBLE / nullif(sum(total_price) OVER whole, 0)::DOUBLE AS pct,
    total_price * 20 < sum(total_price) OVER whole AS is_minor
"""

COUNTRY_SHARES = f"SELECT *, {_SHARE} FROM ({REVENUE_BY_COUNTRY}) WINDOW whole AS ()"

COUNTRY_SHARES_PER_PRODUCT = f"""
    WITH {SALES}
    SELECT *, {_SHARE}
    FROM (SELECT product_description, country, {REVENUE} AS total_price FROM sales
          WHERE country IS NOT NULL AND product_description IS NOT NULL GROUP BY ALL)
    WINDOW whole AS (PARTITION BY product_description)
"""

TOP_PRODUCTS = f"""
    WITH {SALES}
    SELECT row_number() OVER (ORDER BY total_price DESC, product_description)::INT AS place, *
    FROM (SELECT product_description, {REVENUE} AS total_price FROM sales
          WHERE product_description IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""

TOP_CUSTOMERS = f"""
    WITH {SALES}
    SELECT row_number() OVER (ORDER BY total_price DESC, customer_id)::INT AS place, *,
           total_price::VARCHAR AS total_text
    FROM (SELECT customer_id, {REVENUE} AS total_price FROM sales GROUP BY ALL)
    QUALIFY place <= 10
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
    WITH {SALES}
    SELECT country,
           row_number() OVER (PARTITION BY country
                              ORDER BY total_price DESC, product_description)::INT AS place,
           product_description, total_price
    FROM (SELECT country, product_description, {REVENUE} AS total_price FROM sales
          WHERE country IS NOT NULL AND product_description IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""

TOP_CUSTOMERS_PER_PRODUCT = f"""
    WITH {SALES}
    SELECT product_description,
           row_number() OVER (PARTITION BY product_description
                              ORDER BY total_price DESC, customer_id)::INT AS place,
           customer_id, total_price
    FROM (SELECT product_description, customer_id, {REVENUE} AS total_price FROM sales
          WHERE product_description IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""

DAILY_REVENUE = f"""
    WITH {SALES} SELECT invoice_date, {REVENUE} AS total_price FROM sales GROUP BY ALL
"""

FIRST_PURCHASES_OF_LEAD_PRODUCT = f"""
    WITH {SALES}
    SELECT customer_id, min(invoice_date) AS first_date, min(month) AS month
    FROM sales WHERE product_description = 'Ochre Otter Linen Apron' GROUP BY ALL
"""

MONTHLY_ACTIVITY = f"""
    WITH {SALES},
    marked AS (SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM sales)
    SELECT month, count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
           sum(total_price)::DOUBLE / active_customers AS clv,
           100 * new_customers / (SELECT count(DISTINCT customer_id) FROM sales) AS retention_rate
    FROM marked GROUP BY month
"""

MONTHLY_CURVES = f"""
    SELECT month, clv, retention_rate FROM ({MONTHLY_ACTIVITY}) WHERE new_customers > 0
"""

MONTHLY_CURVES_PER_COUNTRY = f"""
    WITH {SALES},
    spend AS (
        SELECT country, month, sum(total_price)::DOUBLE / count(DISTINCT customer_id) AS clv
        FROM sales GROUP BY ALL
    ),
    arrivals AS (SELECT country, customer_id, min(month) AS month FROM sales GROUP BY ALL),
    shares AS (
        SELECT country, month,
               100 * count(*) / sum(count(*)) OVER (PARTITION BY country) AS retention_rate
        FROM arrivals GROUP BY country, month
    )
    FROM spend JOIN shares USING (country, month)
"""

PANEL_METRICS = f"""
    WITH {SALES}, headline AS (SELECT {_KPIS} FROM sales), curves AS ({MONTHLY_CURVES})
    SELECT 'kpi' AS panel, 'total_sales' AS label, total_sales::DOUBLE AS value FROM headline
    UNION ALL SELECT 'kpi', 'total_orders', total_orders FROM headline
    UNION ALL SELECT 'kpi', 'unique_customers', unique_customers FROM headline
    UNION ALL SELECT 'country', country, total_price FROM ({REVENUE_BY_COUNTRY})
    UNION ALL SELECT 'top_product', product_description, total_price FROM ({TOP_PRODUCTS})
    UNION ALL SELECT 'top_customer', customer_id, total_price FROM ({TOP_CUSTOMERS})
    UNION ALL SELECT 'day', invoice_date::VARCHAR, total_price FROM ({DAILY_REVENUE})
    UNION ALL SELECT 'clv', strftime(month, '%Y-%m'), clv FROM curves
    UNION ALL SELECT 'retention', strftime(month, '%Y-%m'), retention_rate FROM curves
"""

KPI_CUBE = f"""
    WITH {SALES}
    SELECT country, product_description, {_KPIS}
    FROM sales GROUP BY CUBE (country, product_description)
    HAVING (grouping(country) = 1 OR country IS NOT NULL)
       AND (grouping(product_description) = 1 OR product_description IS NOT NULL)
"""

TREND_PER_COUNTRY = f"""
    WITH {SALES},
    spans AS (
        SELECT country, min(invoice_date) AS first_day, max(invoice_date) AS last_day
        FROM sales WHERE country IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT country,
               unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS invoice_date
        FROM spans
    ),
    days AS (
        SELECT country, invoice_date, {REVENUE} AS total_price
        FROM calendar LEFT JOIN sales USING (country, invoice_date) GROUP BY ALL
    )
    SELECT *, avg(total_price) OVER (in_order ROWS 6 PRECEDING) AS avg_7_days,
           (sum(total_price) OVER in_order)::DECIMAL(28, 2) AS running_total
    FROM days WINDOW in_order AS (PARTITION BY country ORDER BY invoice_date)
"""

COHORT_RETENTION = f"""
    WITH {SALES},
    marked AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM sales),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
               date_diff('month', cohort_month, (SELECT max(month) FROM sales)) AS age
        FROM marked GROUP BY cohort_month
    ),
    calendar AS (SELECT *, unnest(generate_series(0, age))::INT AS months_since FROM cohorts),
    cells AS (
        SELECT c.cohort_month, months_since, cohort_size,
               count(DISTINCT customer_id) AS active_customers, {REVENUE} AS spent
        FROM calendar c LEFT JOIN marked m
          ON m.cohort_month = c.cohort_month
         AND date_diff('month', m.cohort_month, m.month) = months_since
        GROUP BY ALL
    )
    SELECT * EXCLUDE (spent), 100 * active_customers / cohort_size AS retention_pct,
           (sum(spent) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
               AS lifetime_value
    FROM cells
"""

ORDER_SIZE_MIX = f"""
    WITH {SALES},
    orders AS (
        SELECT min(month) AS month, sum(total_price) AS total_price, count(*) AS lines
        FROM sales GROUP BY invoice_no
    )
    SELECT month, order_size, count(*) AS order_count, {REVENUE} AS total_price,
           avg(lines) AS avg_lines
    FROM (SELECT *, {ORDER_SIZE} AS order_size FROM orders)
    WHERE order_size IS NOT NULL GROUP BY ALL
"""

SEASONAL_PROFILE = f"""
    WITH {SALES}
    SELECT week(invoice_date)::INT AS week_of_year, (isodow(invoice_date) - 1)::INT AS day_of_week,
           {REVENUE} AS total_price, count(DISTINCT invoice_no) AS total_orders,
           count(DISTINCT invoice_date) AS trading_days,
           sum(total_price)::DOUBLE / count(DISTINCT invoice_date) AS avg_daily_sales
    FROM sales GROUP BY ALL
"""
