"""Workbook and CSV queries. Archives are first unpacked to a directory, as the jobs expect."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.facts import spelt_out
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.clean import (
    WorkbookIngestResult,
    clean_workbook_folder,
    ingest_workbooks,
)
from tallyhouse.plans.deliveries import load_deliveries, ingest_deliveries
from tallyhouse.plans.refresh import load_workbooks
from tallyhouse.queries.inputs import (
    RULES,
    make_output_path,
    staged_lines,
    staging_files,
    create_warehouse_copy,
    workbook_files,
)
from tallyhouse.schemas import STAGED_LINES_SCHEMA
from tallyhouse.sources.inbox import Inbox, unpack_archive
from tallyhouse.sources.staging_csv import read_staging_csv, write_staging_csv


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of all valid workbooks, with their file name and row number."""
    return _ingest_workbook_archive(spark, data_dir).lines


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation result and record invalid files in quarantine."""
    return _ingest_workbook_archive(spark, data_dir).verdicts


def clean_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all workbooks as one batch, write it as CSV, and return the cleaned lines."""
    output_path = make_output_path(spark, "cleaned")
    quarantine_path = make_output_path(spark, "unusable")
    inbox = _workbooks(spark, data_dir)
    return clean_workbook_folder(
        spark, inbox, output_path, quarantine_path, RULES
    ).lines


def load_workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge all workbooks, and return the new facts with the customer's home country."""
    warehouse = create_warehouse_copy(spark, data_dir)
    load_workbooks(
        _workbooks(spark, data_dir),
        warehouse,
        make_output_path(spark, "unusable"),
        RULES,
    )
    tables = warehouse.read()
    facts = warehouse.facts.read_own()
    home_countries = lookup(tables.customers, tables.countries, ["country_id"]).drop(
        "country_id"
    )
    home_countries = home_countries.withColumnRenamed("country", "home_country")
    return spelt_out(
        lookup(facts, home_countries, ["customer_id"], "left"), tables, source=facts
    )


def scan_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines of all valid CSV deliveries. One bad record rejects its whole file."""
    ingest_result = ingest_deliveries(
        spark, _unpack_deliveries(spark, data_dir), make_output_path(spark, "refused")
    )
    return ingest_result.lines.drop("record_no")


def load_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV deliveries into an empty warehouse, and return the load log for all files."""
    load_log = load_deliveries(
        spark, _unpack_deliveries(spark, data_dir), make_output_path(spark, "warehouse")
    )
    return load_log.drop("reason", "digest")


def staging_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged lines to CSV and read them back as the loader would."""
    csv_dir = make_output_path(spark, "staged")
    write_staging_csv(staged_lines(spark, data_dir), csv_dir)
    return read_staging_csv(spark, csv_dir, STAGED_LINES_SCHEMA)


def _ingest_workbook_archive(
    spark: SparkSession, data_dir: str
) -> WorkbookIngestResult:
    return ingest_workbooks(
        spark, _workbooks(spark, data_dir), make_output_path(spark, "unusable")
    )


def _workbooks(spark: SparkSession, data_dir: str) -> Inbox:
    return unpack_archive(
        workbook_files(spark, data_dir), make_output_path(spark, "workbooks")
    )


def _unpack_deliveries(spark: SparkSession, data_dir: str) -> Inbox:
    return unpack_archive(
        staging_files(spark, data_dir), make_output_path(spark, "deliveries")
    )
