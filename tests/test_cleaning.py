"""Test the cleaning rules on hand-written lines, and the cleaning job's output files."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import CleaningRules, clean_lines, fill_descriptions
from tallyhouse.plans.clean import clean_export, quarantine_rejects
from tallyhouse.queries.inputs import RULES, invoice_lines
from tallyhouse.sources.staging_csv import read_staging_csv
from tests import tables
from tests.compare import rows_of


def test_fills_only_missing_descriptions_with_first_non_null(spark):
    raw_df = tables.make_raw_df(
        spark, {"description": None}, {"description": "b"}, {"description": "a"}
    )
    filled = rows_of(fill_descriptions(raw_df), "row_id", "description", "origin")
    assert filled == [(1, "b", "donor"), (2, "b", "own"), (3, "a", "own")]


def test_fills_descriptions_from_cancellations_but_not_guest_lines(spark):
    raw_df = tables.make_raw_df(
        spark,
        {"stock_code": "A", "description": "from guest", "customer_id": None},
        {"stock_code": "B", "description": "from return", "quantity": -1},
        {"stock_code": "A", "description": None},
        {"stock_code": "B", "description": None},
    )
    cleaned = rows_of(clean_lines(raw_df, RULES), "row_id", "description")
    assert cleaned == [(3, "Unknown Product"), (4, "From Return")]


def test_computes_price_bounds_after_removing_quantity_outliers(spark):
    pairs = [(1, 1.0), (2, 1.0), (3, 1.0), (4, 2.0), (5, 10.0), (100, 10.0)]
    raw_df = tables.make_raw_df(
        spark, *[{"quantity": q, "unit_price": p, "customer_id": q} for q, p in pairs]
    )
    assert rows_of(clean_lines(raw_df, RULES), "quantity") == [(1,), (2,), (3,), (4,)]


def test_deduplication_keeps_first_line_without_summing_quantities(spark):
    raw_df = tables.make_raw_df(
        spark, {"quantity": 2}, {"quantity": 5, "invoice_no": "9", "customer_id": 1.5}
    )
    assert rows_of(clean_lines(raw_df, RULES), "row_id", "quantity") == [(1, 2)]


def test_accepts_parsed_timestamps_and_preserves_extra_columns(spark):
    raw_df = tables.make_staged_df(spark, {}).withColumn("till", F.lit("north"))
    assert rows_of(clean_lines(raw_df, RULES), "invoice_date", "till") == [
        (tables.NOON, "north")
    ]


def test_drops_future_dates_by_default(spark):
    now = datetime.now().replace(microsecond=0)
    raw_df = tables.make_raw_df(
        spark, *[{"invoice_date": str(now + timedelta(days))} for days in (-2, 2)]
    )
    assert rows_of(clean_lines(raw_df, CleaningRules()), "row_id") == [(1,)]


def test_each_line_is_cleaned_or_quarantined_unchanged(spark, awkward_dir, tmp_path):
    raw_df = invoice_lines(spark, awkward_dir)
    quarantine_rejects(raw_df, f"{tmp_path}/rejects", RULES)
    quarantined_df = spark.read.parquet(f"{tmp_path}/rejects").drop("reason")
    dropped_df = raw_df.join(clean_lines(raw_df, RULES), "row_id", "left_anti")
    assert (
        quarantined_df.exceptAll(dropped_df).isEmpty()
        and dropped_df.exceptAll(quarantined_df).isEmpty()
    )


def test_job_reports_row_counts_and_overwrites_csv(spark, tmp_path):
    output = f"{tmp_path}/cleaned"
    clean_export(tables.make_raw_df(spark, {"description": "old"}), output, RULES)
    batch = clean_export(
        tables.make_raw_df(spark, {"description": "new"}, {"quantity": 0}),
        output,
        RULES,
    )
    assert (batch.raw_rows, batch.cleaned_rows) == (2, 1)
    assert rows_of(read_staging_csv(spark, output, batch.lines.schema)) == rows_of(
        batch.lines
    )


def test_failed_job_preserves_existing_output(spark, tmp_path):
    output = tmp_path / "cleaned"
    raw_df = tables.make_raw_df(spark, {})
    clean_export(raw_df, str(output), RULES)
    before = {file.name: file.read_bytes() for file in output.iterdir()}

    with pytest.raises(ValueError, match="lacks the columns: quantity, country"):
        clean_export(raw_df.drop("country", "quantity"), str(output), RULES)
    with pytest.raises(PySparkException, match="unreadable"):
        clean_export(
            raw_df.withColumn("till", F.raise_error("unreadable").cast("int")),
            str(output),
        )
    assert {file.name: file.read_bytes() for file in output.iterdir()} == before
