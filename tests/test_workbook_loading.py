"""Tests for batch and streaming loads of workbooks into the star schema."""

from datetime import datetime
from decimal import Decimal
from tallyhouse.plans.refresh import load_workbooks
from tallyhouse.queries import (
    cleaning_sql,
    files,
    inputs,
    loading_sql,
    streams,
    streams_sql,
)
from tallyhouse.sources.inbox import unpack_archive
from tallyhouse.sources.warehouse import STAR_TABLE_SCHEMAS, Warehouse
from tallyhouse.streaming.intake import load_arriving_workbooks
from tests import tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_sql,
    to_tuples,
)

NEW_FACTS_WITH_HOME_COUNTRY_SQL = f"""
    WITH {loading_sql.CLEANED_BATCH_CTES},
    homes AS (
        SELECT customer_id, country AS home_country
        FROM customer_dimension JOIN country_dimension USING (country_id)
        UNION ALL SELECT customer_id, first(country ORDER BY first_row) FROM new_homes GROUP BY ALL
    )
    SELECT * EXCLUDE (matched_rows, same_amounts)
           REPLACE (total_price::DECIMAL(18, 2) AS total_price)
    FROM compared LEFT JOIN homes USING (customer_id) WHERE matched_rows = 0
"""


def convert_workbooks_to_export(
    spark, data_dir: str, output_dir
) -> tuple[list[tuple], str]:
    """Write the workbook lines as a raw export and return the ordered lines and the new data directory."""
    lines = rows_of(files.scan_workbooks(spark, data_dir))
    star_tables = {name: tables.read(data_dir, name) for name in STAR_TABLE_SCHEMAS}
    export_rows = [(row_id, *line[2:]) for row_id, line in enumerate(lines)]
    return lines, tables.write(output_dir, invoice_lines=export_rows, **star_tables)


def reference_stream_output(
    lines: list[tuple], export_dir: str
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected facts (first valid line per key) and rejects (source position and reason)."""
    statuses = {
        row[0]: row[1]
        for row in to_tuples(run_sql(streams_sql.LINE_STATUSES, export_dir))
    }
    descriptions = dict(
        to_tuples(run_sql(cleaning_sql.NORMALIZED_DESCRIPTIONS, export_dir))
    )
    facts_by_key = {}
    for row_id, (
        *_,
        invoice,
        stock_code,
        _,
        quantity,
        invoice_date,
        price,
        customer_id,
        country,
    ) in enumerate(lines):
        if statuses[row_id] == "ok":
            sale = (
                int(customer_id),
                country,
                datetime.fromisoformat(invoice_date),
                invoice,
                stock_code,
            )
            values = (
                descriptions[row_id] or None,
                price,
                quantity,
                Decimal(round(quantity * price * 100)) / 100,
            )
            facts_by_key.setdefault(
                (int(customer_id), invoice_date, stock_code), (*sale, *values)
            )
    rejected = [
        (*line[:2], statuses[n]) for n, line in enumerate(lines) if statuses[n] != "ok"
    ]
    return [fact for fact in facts_by_key.values() if fact[3]], rejected


def test_batch_load_appends_cleaned_lines(spark, any_dir, tmp_path):
    _, export_dir = convert_workbooks_to_export(spark, any_dir, tmp_path)
    assert_matches_sql(
        files.load_workbooks_to_warehouse(spark, any_dir),
        NEW_FACTS_WITH_HOME_COUNTRY_SQL,
        export_dir,
    )


def test_batch_load_is_idempotent(spark, awkward_dir, tmp_path):
    inbox = unpack_archive(
        inputs.workbook_files(spark, awkward_dir), f"{tmp_path}/inbox"
    )
    warehouse = Warehouse.at(spark, f"{tmp_path}/warehouse")
    for expect_inserts in (True, False):
        results = load_workbooks(inbox, warehouse, f"{tmp_path}/unusable", inputs.RULES)
        assert [result.inserted > 0 for result in results] == [expect_inserts] * 5


def test_stream_loads_first_valid_line_per_key(spark, sample_dir, empty_dir, tmp_path):
    expected_facts, _ = reference_stream_output(
        *convert_workbooks_to_export(spark, sample_dir, tmp_path)
    )
    assert_same_rows(
        rows_of(streams.stream_workbooks_to_warehouse(spark, sample_dir)),
        expected_facts,
    )
    assert streams.stream_workbooks_to_warehouse(spark, empty_dir).isEmpty()
