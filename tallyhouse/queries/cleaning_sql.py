"""DuckDB reference SQL for the cleaning queries, run against the input tables."""

_ISO_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DAY_FIRST_PATTERN = r"\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_SPACE = r"[\t-\r\x{85}\p{Z}]"

_ISO_DATE = f"""
    CASE WHEN regexp_full_match(invoice_date, '{_ISO_PATTERN}') AND invoice_date[:4] <> '0000'
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END
"""
_DAY_FIRST_DATE = f"""
    CASE WHEN regexp_full_match(invoice_date, '{_DAY_FIRST_PATTERN}')
              AND invoice_date[7:10] <> '0000'
         THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M') END
"""
_NORMALIZED_DESCRIPTION = f"""
    array_to_string(list_transform(
        regexp_extract_all(
            regexp_replace(description, '^{_SPACE}+|{_SPACE}+$', '', 'g'),
            '[{_CASED}]+|[^{_CASED}]+|^$'),
        lambda run: upper(run[1]) || lower(run[2:])), '')
"""
_CALENDAR_COLUMNS = """
    year(moment)::INT AS invoice_year, month(moment)::INT AS invoice_month,
    day(moment)::INT AS invoice_day, (isodow(moment) - 1)::INT AS day_of_week,
    week(moment)::INT AS week_of_year
"""
ORDER_SIZE = """
    CASE WHEN total_price <= 0 THEN NULL WHEN total_price <= 50 THEN 'Small'
         WHEN total_price <= 500 THEN 'Medium' WHEN total_price > 500 THEN 'Large' END
"""

# One common table expression per cleaning stage, ending in ``cleaned``.
CLEANING_CTES = f"""
    raw AS (
        SELECT * REPLACE (
            CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
            CASE WHEN customer_id >= -pow(2, 63) AND customer_id < pow(2, 63)
                      AND isfinite(customer_id)
                 THEN trunc(customer_id)::BIGINT END AS customer_id
        ), {_ISO_DATE} AS moment
        FROM invoice_lines
    ),
    keyed AS (FROM raw WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
    donors AS (SELECT stock_code, arg_min(description, row_id) AS donated FROM keyed GROUP BY 1),
    described AS (
        SELECT keyed.* REPLACE (coalesce(description, donated, 'Unknown Product') AS description),
               CASE WHEN keyed.description IS NOT NULL THEN 'own'
                    WHEN donated IS NOT NULL THEN 'donor' ELSE 'unknown' END AS origin
        FROM keyed LEFT JOIN donors ON donors.stock_code = keyed.stock_code
    ),
    positive AS (FROM described WHERE quantity > 0 AND unit_price > 0),
    quantity_range AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT count(*) AS row_count, quantile_cont(quantity::DOUBLE, 0.25) AS q1,
                     quantile_cont(quantity::DOUBLE, 0.75) AS q3 FROM positive)
    ),
    quantity_fence AS (
        FROM positive WHERE quantity BETWEEN (SELECT lower_fence FROM quantity_range)
                                         AND (SELECT upper_fence FROM quantity_range)
    ),
    price_range AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT count(*) AS row_count, quantile_cont(unit_price, 0.25) AS q1,
                     quantile_cont(unit_price, 0.75) AS q3 FROM quantity_fence)
    ),
    price_fence AS (
        FROM quantity_fence WHERE unit_price BETWEEN (SELECT lower_fence FROM price_range)
                                                 AND (SELECT upper_fence FROM price_range)
    ),
    valid_date AS (FROM price_fence WHERE moment IS NOT NULL),
    date_window AS (
        SELECT * EXCLUDE (origin) REPLACE ({_NORMALIZED_DESCRIPTION} AS description),
               quantity * unit_price AS total_price
        FROM valid_date WHERE moment BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2025-01-01'
    ),
    cleaned AS (
        SELECT row_id, invoice_no, stock_code, description, quantity, moment AS invoice_date,
               unit_price, customer_id, country, total_price, {_CALENDAR_COLUMNS},
               {ORDER_SIZE} AS order_size
        FROM date_window
        QUALIFY row_number() OVER (PARTITION BY customer_id, moment, stock_code ORDER BY row_id) = 1
    )
"""

CLEANED_LINES = f"WITH {CLEANING_CTES} FROM cleaned"

ROWS_PER_STAGE = f"""
    WITH {CLEANING_CTES}
    SELECT 'raw' AS stage, count(*) AS row_count FROM raw
    UNION ALL SELECT 'has_keys', count(*) FROM keyed
    UNION ALL SELECT 'positive', count(*) FROM positive
    UNION ALL SELECT 'quantity_fence', count(*) FROM quantity_fence
    UNION ALL SELECT 'price_fence', count(*) FROM price_fence
    UNION ALL SELECT 'valid_date', count(*) FROM valid_date
    UNION ALL SELECT 'date_window', count(*) FROM date_window
    UNION ALL SELECT 'cleaned', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM date_window)
    UNION ALL SELECT 'written', count(*) FROM cleaned
"""

REJECTED_LINES = f"""
    WITH {CLEANING_CTES}
    SELECT row_id,
           CASE WHEN row_id NOT IN (SELECT row_id FROM keyed) THEN 'missing_key'
                WHEN row_id NOT IN (SELECT row_id FROM positive) THEN 'not_positive'
                WHEN row_id NOT IN (SELECT row_id FROM quantity_fence) THEN 'quantity_outlier'
                WHEN row_id NOT IN (SELECT row_id FROM price_fence) THEN 'price_outlier'
                WHEN row_id NOT IN (SELECT row_id FROM valid_date) THEN 'invalid_date'
                WHEN row_id NOT IN (SELECT row_id FROM date_window) THEN 'out_of_window'
                ELSE 'duplicate' END AS reason
    FROM raw ANTI JOIN cleaned USING (row_id)
"""

IMPUTED_DESCRIPTIONS = f"""
    WITH {CLEANING_CTES} SELECT row_id, stock_code, description, origin FROM described
"""

CODES_WITHOUT_DESCRIPTION = f"""
    WITH {CLEANING_CTES}
    SELECT stock_code, count(*) AS line_count FROM described WHERE origin = 'unknown' GROUP BY 1
"""

OUTLIER_FENCES = f"""
    WITH {CLEANING_CTES}
    SELECT 'quantity' AS column_name, * FROM quantity_range
    UNION ALL SELECT 'unit_price', * FROM price_range
"""

LINES_WITHIN_FENCES = f"""
    WITH {CLEANING_CTES} FROM invoice_lines SEMI JOIN price_fence USING (row_id)
"""

NORMALIZED_DESCRIPTIONS = (
    f"SELECT row_id, {_NORMALIZED_DESCRIPTION} AS description FROM invoice_lines"
)

PARSED_DATES = f"""
    SELECT row_id, moment AS invoice_date,
           CASE WHEN written IS NULL THEN 'missing' WHEN moment IS NULL THEN 'invalid'
                WHEN moment < TIMESTAMP '2010-01-01' THEN 'too_old'
                WHEN moment > TIMESTAMP '2025-01-01' THEN 'future' ELSE 'ok' END AS status,
           {_CALENDAR_COLUMNS}
    FROM (SELECT row_id, invoice_date AS written, coalesce({_ISO_DATE}, {_DAY_FIRST_DATE}) AS moment
          FROM invoice_lines)
"""

LINE_TOTALS = f"""
    SELECT row_id, total_price,
           CASE WHEN abs(total_price * 100) < 1e18
                THEN round_even(total_price * 100, 0)::BIGINT * 0.01 END::DECIMAL(18, 2)
               AS booked_total,
           {ORDER_SIZE} AS order_size
    FROM (SELECT row_id, if(isfinite(unit_price), quantity * unit_price, NULL) AS total_price
          FROM invoice_lines)
"""

DISTINCT_RAW_LINES = """
    SELECT min(row_id) AS row_id, invoice_no, stock_code, description, quantity, invoice_date,
           CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
           CASE WHEN isfinite(customer_id) THEN customer_id END AS customer_id,
           country, count(*) AS copies
    FROM invoice_lines GROUP BY ALL
"""

FIRST_LINE_PER_KEY = """
    SELECT *, count(*) OVER same_key - 1 AS dropped_lines
    FROM staged_lines
    WINDOW same_key AS (PARTITION BY customer_id, invoice_date, stock_code)
    QUALIFY row_id = min(row_id) OVER same_key
"""
