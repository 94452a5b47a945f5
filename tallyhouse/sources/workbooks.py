"""Decode spreadsheet exports into raw invoice lines and a validation status per file.

Decoding is parallelized by file, and large files are split across tasks to avoid stragglers. The
format limits a sheet to about a million rows, which bounds memory use per task. Python only
extracts the cell values; Spark handles type conversion.
"""

import math
from collections.abc import Iterator
from decimal import Decimal
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.numbers import finite_or_null, truncated
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import (
    DOUBLE,
    EXPORT_HEADERS,
    INT,
    TEXT,
    WORKBOOK_LINES_SCHEMA,
    build_schema,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import register_module_by_value
from tallyhouse.sources.xlsx import CORRUPT_FILE_ERRORS, Cell, iter_first_sheet_rows

register_module_by_value(__name__)

INVALID_FILES_SCHEMA = build_schema(file_name=TEXT, status=TEXT, missing_columns=TEXT)

_TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "invoice_date", "country")
_NUMERIC_COLUMNS = ("quantity", "invoice_date", "unit_price", "customer_id")
_CELLS_SCHEMA = build_schema(
    file_name=TEXT,
    status=TEXT,
    missing_columns=TEXT,
    sheet_row=INT,
    **dict.fromkeys(_TEXT_COLUMNS, TEXT),
    **{f"{name}_number": DOUBLE for name in _NUMERIC_COLUMNS},
)
_ROWS_PER_BATCH = 10_000

# A file is split only if it exceeds both this size in bytes and the batch's average bytes per task.
# Splitting does not affect the decoded lines or the file status.
SMALLEST_SHARE = 2**20
_MAX_SPLITS = 16

# Excel serial dates count days from this epoch. The range covers the years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30 00:00:00"
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode inbox files into one status row per file and one row per invoice line.

    Use :func:`get_workbook_lines` and :func:`summarize_workbooks` to separate the two.
    """
    num_tasks = files.sparkSession.sparkContext.defaultParallelism
    total_bytes, max_file_bytes = files.agg(
        sum_or_zero("length"), F.max("length")
    ).first()
    split_bytes = max(SMALLEST_SHARE, math.ceil(total_bytes / num_tasks))
    if not total_bytes or max_file_bytes <= split_bytes:
        return decode_small_workbooks(files)
    length = F.col("length")
    num_splits = F.least(F.ceil(length / split_bytes), F.lit(_MAX_SPLITS))
    decoded_large = _decode_in_splits(
        files.where(length > split_bytes), num_splits, num_tasks
    )
    return decode_small_workbooks(files.where(length <= split_bytes)).unionByName(
        decoded_large
    )


def decode_small_workbooks(files: DataFrame) -> DataFrame:
    """Decode files known to be small, like :func:`decode_workbooks` but without splitting."""
    return _decode(files.withColumns({"share": F.lit(0), "shares": F.lit(1)}))


def get_workbook_lines(decoded: DataFrame) -> DataFrame:
    """Return the lines with at least one non-null value, including file name and row number."""
    has_value = F.greatest(*[F.col(name).isNotNull() for name in EXPORT_HEADERS])
    return decoded.where(has_value).select(*WORKBOOK_LINES_SCHEMA.names)


def get_invalid_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the files with status ``unreadable`` or ``missing_columns``."""
    return decoded.where(F.col("status") != "ok").select(*INVALID_FILES_SCHEMA.names)


def summarize_workbooks(decoded: DataFrame) -> DataFrame:
    """Return each file's status and, for valid files, counts of total and missing-key lines."""
    is_line = F.col("sheet_row").isNotNull()
    has_null_key = F.col("customer_id").isNull() | F.col("invoice_date").isNull()
    is_valid = F.max("status") == "ok"
    return decoded.groupBy("file_name").agg(
        F.max("status").alias("status"),
        F.max("missing_columns").alias("missing_columns"),
        F.when(is_valid, F.count_if(is_line)).alias("line_count"),
        F.when(is_valid, F.count_if(is_line & has_null_key)).alias("keyless_lines"),
    )


def _decode_in_splits(
    files: DataFrame, num_splits: Column, num_tasks: int
) -> DataFrame:
    """Decode each file in parallel splits, dropping all its lines if any split is invalid."""
    splits = files.withColumn("shares", num_splits)
    splits = splits.withColumn("share", F.explode(F.sequence(F.lit(0), num_splits - 1)))
    decoded = materialize(_decode(splits.repartition(num_tasks)))
    # When splits report different statuses, max picks "unreadable" because it sorts after "ok".
    statuses = decoded.groupBy("file_name").agg(
        *[F.max(name).alias(name) for name in ("status", "missing_columns")]
    )
    invalid_files = get_invalid_workbooks(statuses)
    lines = lookup(
        decoded.dropna(subset="sheet_row"), invalid_files, ["file_name"], "left_anti"
    )
    return lines.unionByName(statuses, allowMissingColumns=True)


def _decode(files: DataFrame) -> DataFrame:
    splits = files.select("file_name", "content", "share", "shares")
    cells = splits.mapInArrow(_decode_batches, _CELLS_SCHEMA)
    quantity = F.col("quantity_number")
    date_from_serial = _serial_date_to_iso(F.col("invoice_date_number"))
    typed = cells.withColumns(
        {
            "quantity": F.when(quantity == F.rint(quantity), truncated(quantity)),
            "invoice_date": F.coalesce(date_from_serial, "invoice_date"),
            "unit_price": finite_or_null(F.col("unit_price_number")),
            "customer_id": finite_or_null(F.col("customer_id_number")),
        }
    )
    return typed.select(*WORKBOOK_LINES_SCHEMA.names, "status", "missing_columns")


def _serial_date_to_iso(days: Column) -> Column:
    """Convert an Excel serial date to an ISO string, rounded to the nearest second."""
    seconds = F.floor(days * 86_400 + 0.5)
    timestamp = F.lit(_EXCEL_EPOCH).cast("timestamp_ntz") + seconds.cast(
        "interval second"
    )
    return F.when(
        (days >= _FIRST_DAY) & (days < _LAST_DAY + 1), timestamp.cast("string")
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_CELLS_SCHEMA)
    buffer, buffered_rows = [], 0
    for batch in batches:
        for split in zip(*batch.columns):
            for decoded_batch in _decode_file_split(
                *[value.as_py() for value in split], schema
            ):
                buffer.append(decoded_batch)
                if (
                    buffered_rows := buffered_rows + len(decoded_batch)
                ) >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_file_split(
    file_name: str, content: bytes, split_index: int, num_splits: int, schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Return the status row for one file split, followed by its lines if the split is valid."""
    file_info = {"file_name": file_name}
    header_index = {}

    def iter_lines() -> Iterator[dict]:
        for sheet_row, cells in iter_first_sheet_rows(content, split_index, num_splits):
            if sheet_row == 1:
                header_index.update(
                    {header: column for column, header in reversed(cells.items())}
                )
                continue
            values = {
                name: cells.get(header_index.get(header))
                for name, header in EXPORT_HEADERS.items()
            }
            if any(value is not None for value in values.values()):
                yield file_info | {"sheet_row": sheet_row} | _split_by_type(values)

    def to_batch(*rows: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    try:
        line_batches = [
            to_batch(*chunk) for chunk in batched(iter_lines(), _ROWS_PER_BATCH)
        ]
    except CORRUPT_FILE_ERRORS:
        return [to_batch(file_info | {"status": "unreadable"})]
    missing = [
        header for header in EXPORT_HEADERS.values() if header not in header_index
    ]
    if missing:
        return [
            to_batch(
                file_info
                | {"status": "missing_columns", "missing_columns": ",".join(missing)}
            )
        ]
    return [to_batch(file_info | {"status": "ok"}), *line_batches]


def _split_by_type(values: dict[str, Cell]) -> dict[str, Cell]:
    numbers = {
        name: values[name]
        for name in _NUMERIC_COLUMNS
        if isinstance(values[name], float)
    }
    strings = {name: _cell_to_text(values[name]) for name in _TEXT_COLUMNS}
    return strings | {f"{name}_number": number for name, number in numbers.items()}


def _cell_to_text(value: Cell) -> str | None:
    """Return text unchanged and numbers in shortest decimal form (12, not 12.0 or 1.2E1)."""
    if not isinstance(value, float):
        return value
    return f"{Decimal(repr(value + 0)).normalize():f}" if math.isfinite(value) else None
