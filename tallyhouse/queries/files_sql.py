"""DuckDB reference SQL for the CSV round trip. The file readers are tested against files."""

STAGED_LINES_WITHOUT_EMPTY_TEXT = """
    SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
                      nullif(description, '') AS description, nullif(country, '') AS country)
    FROM staged_lines
"""
