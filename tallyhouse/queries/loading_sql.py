"""DuckDB reference SQL for the loading queries, run against the input tables."""

from tallyhouse.queries.cleaning_sql import CLEANING_CTES

_LINE_COLUMNS = """
    row_id, nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description, quantity, invoice_date, unit_price, customer_id,
    nullif(country, '') AS country,
    round_even(quantity * unit_price * 100, 0)::BIGINT * 0.01 AS booked
"""
_SALE_COLUMNS = "customer_id, country, invoice_date, invoice_no, stock_code, description, unit_price"
_VARIANT_COLUMNS = "stock_code, description, unit_price"

# The records that a batch of ``lines`` adds to the warehouse. Set operations treat nulls as equal.
_NEW_RECORD_CTES = f"""
    new_countries AS (SELECT country FROM lines EXCEPT SELECT country FROM country_dimension),
    new_times AS (SELECT invoice_date FROM lines EXCEPT SELECT invoice_date FROM time_dimension),
    new_homes AS (
        SELECT customer_id, country, min(row_id) AS first_row
        FROM lines ANTI JOIN customer_dimension USING (customer_id) GROUP BY ALL
    ),
    new_variants AS (
        SELECT *, EXISTS (FROM product_dimension p
                          WHERE p.stock_code IS NOT DISTINCT FROM v.stock_code) AS known_code
        FROM (SELECT {_VARIANT_COLUMNS}, min(row_id) AS first_row FROM lines GROUP BY ALL) v
        WHERE NOT EXISTS (FROM product_dimension p
                          WHERE p.stock_code IS NOT DISTINCT FROM v.stock_code
                            AND p.description IS NOT DISTINCT FROM v.description
                            AND p.unit_price = v.unit_price)
    ),
    numbered_countries AS (
        SELECT (SELECT coalesce(max(country_id), 0) FROM country_dimension) AS highest_id,
               row_number() OVER (ORDER BY min(row_id)) AS number, n.country
        FROM new_countries n JOIN lines l ON l.country IS NOT DISTINCT FROM n.country
        GROUP BY n.country
    ),
    facts_by_variant AS (
        SELECT {_SALE_COLUMNS}, sum(quantity)::BIGINT AS quantity, sum(booked) AS total_price
        FROM lines WHERE invoice_no IS NOT NULL GROUP BY ALL
    ),
    facts_by_code AS (
        SELECT customer_id, country, invoice_date, invoice_no, p.*,
               sum(quantity)::BIGINT AS quantity, sum(booked)::DECIMAL(18, 2) AS total_price
        FROM lines
        JOIN (SELECT {_VARIANT_COLUMNS} FROM product_dimension
              UNION ALL SELECT {_VARIANT_COLUMNS} FROM new_variants WHERE NOT known_code) p
          ON p.stock_code IS NOT DISTINCT FROM lines.stock_code
        WHERE invoice_no IS NOT NULL GROUP BY ALL
    ),
    stored_sales AS (
        SELECT {_SALE_COLUMNS}, quantity, total_price
        FROM sales_fact JOIN country_dimension USING (country_id)
        JOIN time_dimension USING (time_id) JOIN product_dimension USING (product_id)
    ),
    compared AS (
        SELECT i.*, count(s.quantity) AS matched_rows,
               bool_and(s.quantity = i.quantity AND s.total_price = i.total_price) AS same_amounts
        FROM facts_by_variant i LEFT JOIN stored_sales s
          ON s.customer_id = i.customer_id AND s.invoice_date = i.invoice_date
         AND s.invoice_no = i.invoice_no AND s.unit_price = i.unit_price
         AND s.country IS NOT DISTINCT FROM i.country
         AND s.stock_code IS NOT DISTINCT FROM i.stock_code
         AND s.description IS NOT DISTINCT FROM i.description
        GROUP BY ALL
    ),
    sizes AS (
        SELECT 'sales_fact' AS table_name, count(*) AS size,
               coalesce(sum(total_price), 0) AS revenue
        FROM sales_fact
        UNION ALL SELECT 'country_dimension', count(*), NULL FROM country_dimension
        UNION ALL SELECT 'customer_dimension', count(*), NULL FROM customer_dimension
        UNION ALL SELECT 'product_dimension', count(*), NULL FROM product_dimension
        UNION ALL SELECT 'time_dimension', count(*), NULL FROM time_dimension
    )
"""
STAGED_BATCH_CTES = (
    f"lines AS (SELECT {_LINE_COLUMNS} FROM staged_lines), {_NEW_RECORD_CTES}"
)
CLEANED_BATCH_CTES = f"{CLEANING_CTES}, lines AS (SELECT {_LINE_COLUMNS} FROM cleaned), {_NEW_RECORD_CTES}"

TABLES_AFTER_APPEND = f"""
    WITH {STAGED_BATCH_CTES},
    added AS (
        SELECT 'sales_fact' AS table_name, count(*) AS inserted, 0::BIGINT AS rejected,
               coalesce(sum(total_price), 0) AS gain
        FROM facts_by_code
        UNION ALL SELECT 'country_dimension', count(*), 0, NULL FROM new_countries
        UNION ALL SELECT 'customer_dimension', count(DISTINCT customer_id),
                         count(*) - count(DISTINCT customer_id), NULL FROM new_homes
        UNION ALL SELECT 'product_dimension', count(*), 0, NULL
                  FROM new_variants WHERE NOT known_code
        UNION ALL SELECT 'time_dimension', count(*), 0, NULL FROM new_times
    )
    SELECT table_name, inserted, rejected, size + inserted AS rows_after,
           (revenue + gain)::DECIMAL(28, 2) AS revenue_after
    FROM sizes JOIN added USING (table_name)
"""

TABLES_AFTER_MERGE = f"""
    WITH {STAGED_BATCH_CTES},
    added AS (
        SELECT 'sales_fact' AS table_name, count(*) AS inserted,
               coalesce(sum(total_price), 0) AS gain
        FROM compared WHERE matched_rows = 0
        UNION ALL SELECT 'country_dimension', count(*), NULL FROM new_countries
        UNION ALL SELECT 'customer_dimension', count(DISTINCT customer_id), NULL FROM new_homes
        UNION ALL SELECT 'product_dimension', count(*), NULL FROM new_variants
        UNION ALL SELECT 'time_dimension', count(*), NULL FROM new_times
    )
    SELECT table_name, size AS rows_before, size + inserted AS rows_after,
           0::BIGINT AS inserted_by_replay, (revenue + gain)::DECIMAL(28, 2) AS revenue_after
    FROM sizes JOIN added USING (table_name)
"""

TABLES_AFTER_FIRST_LOAD = f"""
    WITH {STAGED_BATCH_CTES},
    added AS (
        SELECT 'sales_fact' AS table_name, count(*) AS inserted, 0::BIGINT AS rejected,
               coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue_after
        FROM facts_by_variant
        UNION ALL SELECT 'country_dimension', count(*), 0, NULL
                  FROM (SELECT DISTINCT country FROM lines)
        UNION ALL SELECT 'customer_dimension', count(DISTINCT customer_id),
                         count(*) - count(DISTINCT customer_id), NULL
                  FROM (SELECT DISTINCT customer_id, country FROM lines)
        UNION ALL SELECT 'product_dimension', count(*), 0, NULL
                  FROM (SELECT DISTINCT {_VARIANT_COLUMNS} FROM lines)
        UNION ALL SELECT 'time_dimension', count(DISTINCT invoice_date), 0, NULL FROM lines
    )
    SELECT table_name, inserted, rejected, inserted AS rows_after, revenue_after FROM added
"""

CLEANED_REVENUE_BY_COUNTRY = f"""
    WITH {CLEANED_BATCH_CTES}
    SELECT country, sum(booked)::DECIMAL(28, 2) AS total_price, count(*) AS fact_rows,
           count(DISTINCT invoice_no) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers
    FROM lines WHERE invoice_no IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

MONTHLY_KPIS_AFTER_MERGE = f"""
    WITH {CLEANED_BATCH_CTES}
    SELECT date_trunc('month', invoice_date)::DATE AS month,
           sum(total_price)::DECIMAL(28, 2) AS total_sales,
           count(DISTINCT invoice_no) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers
    FROM (FROM stored_sales UNION ALL BY NAME FROM compared WHERE matched_rows = 0)
    GROUP BY ALL
"""

NEW_COUNTRIES = f"""
    WITH {STAGED_BATCH_CTES} SELECT highest_id + number AS country_id, country FROM numbered_countries
"""

CUSTOMER_CANDIDATES = f"""
    WITH {STAGED_BATCH_CTES},
    countries AS (
        SELECT country_id, country FROM country_dimension
        UNION ALL
        SELECT greatest(highest_id, (SELECT max(country_id) FROM customer_dimension)) + number,
               country
        FROM numbered_countries
    )
    SELECT customer_id, h.country, country_id,
           CASE WHEN first_row = min(first_row) OVER (PARTITION BY customer_id)
                THEN 'inserted' ELSE 'rejected' END AS status
    FROM new_homes h JOIN countries c ON c.country IS NOT DISTINCT FROM h.country
"""

_NEXT_PRODUCT_ID = """
    (SELECT coalesce(max(product_id), 0) FROM product_dimension)
        + row_number() OVER (ORDER BY first_row) AS product_id
"""

VARIANTS_OF_NEW_CODES = f"""
    WITH {STAGED_BATCH_CTES} SELECT {_NEXT_PRODUCT_ID}, {_VARIANT_COLUMNS} FROM new_variants WHERE NOT known_code
"""

NEW_VARIANTS = f"""
    WITH {STAGED_BATCH_CTES} SELECT {_NEXT_PRODUCT_ID}, {_VARIANT_COLUMNS}, known_code FROM new_variants
"""

NEW_TIMESTAMPS = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT (SELECT coalesce(max(time_id), 0) FROM time_dimension)
               + row_number() OVER (ORDER BY min(row_id)) AS time_id,
           invoice_date, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
           day(invoice_date)::INT AS day
    FROM lines SEMI JOIN new_times USING (invoice_date) GROUP BY invoice_date
"""

FACTS_BY_STOCK_CODE = f"WITH {STAGED_BATCH_CTES} FROM facts_by_code"

UPSERTED_FACTS = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT {_SALE_COLUMNS}, quantity, total_price::DECIMAL(18, 2) AS total_price, matched_rows,
           CASE WHEN matched_rows = 0 THEN 'inserted'
                WHEN matched_rows = 1 AND same_amounts THEN 'unchanged' ELSE 'updated' END AS action
    FROM compared
"""

STAGED_KEYS = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT row_id,
           (SELECT country_id FROM country_dimension c
            WHERE c.country IS NOT DISTINCT FROM l.country) AS country_id,
           (SELECT time_id FROM time_dimension t WHERE t.invoice_date = l.invoice_date) AS time_id,
           (SELECT product_id FROM product_dimension p
            WHERE p.stock_code IS NOT DISTINCT FROM l.stock_code AND p.unit_price = l.unit_price
              AND p.description IS NOT DISTINCT FROM l.description) AS product_id,
           (SELECT count(*) FROM product_dimension p
            WHERE p.stock_code IS NOT DISTINCT FROM l.stock_code) AS code_matches,
           customer_id IN (SELECT customer_id FROM customer_dimension) AS known_customer
    FROM lines l
"""

FACTS_OF_KNOWN_MEMBERS = f"""
    WITH {STAGED_BATCH_CTES}
    SELECT customer_id, c.country_id, time_id, invoice_no, product_id,
           sum(quantity)::BIGINT AS quantity, sum(booked)::DECIMAL(18, 2) AS total_price
    FROM lines l SEMI JOIN customer_dimension USING (customer_id)
    JOIN time_dimension USING (invoice_date)
    JOIN country_dimension c ON c.country IS NOT DISTINCT FROM l.country
    JOIN product_dimension p ON p.stock_code IS NOT DISTINCT FROM l.stock_code
    WHERE invoice_no IS NOT NULL GROUP BY ALL
"""
