"""DuckDB reference SQL for the mining queries. Model fits are tested against NumPy instead."""

CUSTOMER_FEATURES = """
    SELECT customer_id, sum(f.total_price)::DECIMAL(28, 2) AS total_price,
           avg(f.total_price) AS avg_sales, count(*) AS transaction_count,
           min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           month(first_purchase)::INT AS month, year(first_purchase)::INT AS year,
           greatest(date_sub('day', first_purchase, last_purchase), 1) AS customer_lifetime,
           transaction_count / customer_lifetime AS purchase_frequency
    FROM sales_fact f JOIN time_dimension USING (time_id)
    GROUP BY customer_id
"""

STANDARD_SCORES = f"""
    SELECT customer_id, total_price, transaction_count,
           coalesce((total_price - avg(total_price) OVER ())
                    / nullif(stddev_pop(total_price) OVER (), 0), 0) AS total_price_z,
           coalesce((transaction_count - avg(transaction_count) OVER ())
                    / nullif(stddev_pop(transaction_count) OVER (), 0), 0) AS transaction_count_z
    FROM ({CUSTOMER_FEATURES})
"""

SPEND_MODEL_INPUTS = f"""
    SELECT customer_id, total_price, avg_sales, transaction_count, purchase_frequency,
           year + (month - 1) / 12 AS fractional_year,
           round(sin(2 * pi() * month / 12), 12) AS month_sin,
           round(cos(2 * pi() * month / 12), 12) AS month_cos
    FROM ({CUSTOMER_FEATURES})
"""

HELD_OUT_CUSTOMERS = f"""
    SELECT customer_id,
           row_number() OVER (ORDER BY md5('42:' || customer_id), customer_id)
               <= (3 * count(*) OVER () + 9) // 10 AS is_test
    FROM ({CUSTOMER_FEATURES})
"""

FORECAST_BASELINE = f"""
    SELECT make_date(max(year), max(month), 1) AS first_month, avg(avg_sales) AS avg_sales,
           avg(transaction_count) AS transaction_count,
           avg(purchase_frequency) AS purchase_frequency
    FROM ({CUSTOMER_FEATURES})
"""
