"""Cleaning jobs that convert a raw export or a folder of workbooks to CSV for the loader."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import CleaningRules, clean_lines, get_rejected_lines
from tallyhouse.operators.dedup import ROW_ORDER
from tallyhouse.schemas import INT, LONG, TEXT, TYPED_COLUMNS, build_schema
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.staging_csv import (
    read_staging_csv,
    read_staging_csv_header,
    write_staging_csv,
)
from tallyhouse.sources.tables import publish_table
from tallyhouse.sources.workbooks import (
    decode_workbooks,
    get_invalid_workbooks,
    get_workbook_lines,
    summarize_workbooks,
)

log = logging.getLogger(__name__)

WORKBOOK_ORDER = ("file_name", "sheet_row")


@dataclass(frozen=True)
class CleanedBatch:
    """Cleaned lines, their ordering columns, and the row counts before and after cleaning."""

    lines: DataFrame
    order: Sequence[str]
    raw_rows: int
    cleaned_rows: int


@dataclass(frozen=True)
class WorkbookIngestResult:
    """Raw lines from the valid workbooks in a folder, and one validation result per file."""

    lines: DataFrame
    verdicts: DataFrame


def clean_batch(
    raw_df: DataFrame,
    rules: CleaningRules | None = None,
    order_columns: Sequence[str] = ROW_ORDER,
) -> CleanedBatch:
    """Clean raw lines and stage them on shared storage. By default, dates up to now are kept."""
    lines = materialize(clean_lines(raw_df, rules or CleaningRules(), order_columns))
    raw_count, cleaned_count = run_concurrently(
        raw_df.sparkSession, raw_df.count, lines.count
    )
    log.info("%d raw rows, %d after cleaning", raw_count, cleaned_count)
    return CleanedBatch(lines, order_columns, raw_count, cleaned_count)


def clean_export(
    raw_df: DataFrame,
    output: str,
    rules: CleaningRules | None = None,
    order_columns: Sequence[str] = ROW_ORDER,
) -> CleanedBatch:
    """Clean raw lines and write them as CSV to ``output``. A failure preserves existing output."""
    batch = clean_batch(raw_df, rules, order_columns)
    write_staging_csv(batch.lines, output)
    return batch


def read_cleaned(spark: SparkSession, path: str) -> tuple[DataFrame, Sequence[str]]:
    """Read either cleaning job's CSV output, returning the lines and their ordering columns."""
    header = read_staging_csv_header(spark, path)
    column_types = TYPED_COLUMNS | {"row_id": LONG, "sheet_row": INT}
    schema = build_schema(**{name: column_types.get(name, TEXT) for name in header})
    lines = read_staging_csv(spark, path, schema)
    return lines, get_order_columns(lines)


def get_order_columns(lines: DataFrame) -> Sequence[str]:
    """Return the ordering columns: ``row_id`` if present, otherwise file name and sheet row."""
    return ROW_ORDER if "row_id" in lines.columns else WORKBOOK_ORDER


def quarantine_rejects(
    raw_df: DataFrame,
    quarantine: str,
    rules: CleaningRules | None = None,
    order_columns: Sequence[str] = ROW_ORDER,
) -> DataFrame:
    """Write and return the rejected lines, with their original values and rejection reason."""
    return publish_table(
        get_rejected_lines(raw_df, rules or CleaningRules(), order_columns), quarantine
    )


def ingest_workbooks(
    spark: SparkSession, inbox: Inbox, quarantine: str
) -> WorkbookIngestResult:
    """Read each workbook once, skipping invalid files and listing them in ``quarantine``."""
    decoded = materialize(decode_workbooks(inbox.read(spark)))
    invalid_count = publish_table(get_invalid_workbooks(decoded), quarantine).count()
    if invalid_count:
        log.warning("%d unusable workbooks are listed in %s", invalid_count, quarantine)
    return WorkbookIngestResult(
        get_workbook_lines(decoded), summarize_workbooks(decoded)
    )


def clean_workbook_folder(
    spark: SparkSession,
    inbox: Inbox,
    output: str,
    quarantine: str,
    rules: CleaningRules | None = None,
) -> CleanedBatch:
    """Clean all workbooks in a folder as one batch, ordered by file name and then sheet row."""
    raw_df = ingest_workbooks(spark, inbox, quarantine).lines
    return clean_export(raw_df, output, rules, WORKBOOK_ORDER)
