"""Streaming jobs that ingest invoice lines from spreadsheets, validate them and load the warehouse.

Writes are idempotent: each is tagged with its batch's load ID, so a retry adds no duplicates.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import line_total
from tallyhouse.functions.text import clean_text
from tallyhouse.operators.cleaning import CleaningRules, screen_lines, cast_line_types
from tallyhouse.operators.dimensions import ProductMatch, prepare_lines_for_load
from tallyhouse.operators.facts import resolved_facts
from tallyhouse.plans.load import get_max_used_ids, load_dimensions
from tallyhouse.schemas import (
    DOUBLE,
    INT,
    LINE_KEY,
    LONG,
    RAW_COLUMNS,
    TEXT,
    TYPED_COLUMNS,
    WORKBOOK_LINES_SCHEMA,
    build_schema,
)
from tallyhouse.scratch import staged
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import (
    INVALID_FILES_SCHEMA,
    decode_small_workbooks,
    decode_workbooks,
    get_invalid_workbooks,
    get_workbook_lines,
)
from tallyhouse.streaming.runner import (
    Batch,
    StreamChain,
    StreamRun,
    read_parquet_stream,
)
from tallyhouse.streaming.state import get_first_row_per_new_key, with_new_key_markers

# A line's source position is its row_id, or else its file name and sheet row. Tables of incoming
# lines have all three columns, so every stream can process lines from either source.
_POSITION_COLUMNS = {"row_id": LONG, "file_name": TEXT, "sheet_row": INT}
ARRIVAL_ORDER = tuple(_POSITION_COLUMNS)
INCOMING_LINES_SCHEMA = build_schema(**_POSITION_COLUMNS, **RAW_COLUMNS)
TYPED_LINES_SCHEMA = build_schema(**_POSITION_COLUMNS, **TYPED_COLUMNS)
ACCEPTED_LINES_SCHEMA = build_schema(
    **_POSITION_COLUMNS, **TYPED_COLUMNS, total_price=DOUBLE
)
QUARANTINED_LINES_SCHEMA = build_schema(**_POSITION_COLUMNS, **RAW_COLUMNS, reason=TEXT)

# Spark's streaming file source skips empty files, so finding them requires a full inbox listing.
BATCHES_PER_LISTING = 100


def watch_workbooks(
    inbox: Inbox, run: StreamRun, lines: ParquetTable, quarantine: ParquetTable
) -> StreamingQuery:
    """Append each new workbook's rows to ``lines`` and record invalid files in ``quarantine``.

    Empty files are detected in the first batch after each start and periodically after that.
    """
    spark, batch_counter = lines.spark, count()

    def quarantine_invalid_files(decoded: DataFrame, load_id: str) -> None:
        if next(batch_counter) % BATCHES_PER_LISTING == 0:
            empty_files = inbox.empty_files(spark).join(
                quarantine.read(), "file_name", "left_anti"
            )
            decoded = decoded.unionByName(decode_small_workbooks(empty_files))
        quarantine.append(get_invalid_workbooks(decoded), load_id)

    def write_batch(batch: Batch) -> None:
        with staged(decode_workbooks(batch.rows), spark) as decoded:
            run_concurrently(
                spark,
                lambda: lines.append(get_workbook_lines(decoded), batch.load_id),
                lambda: quarantine_invalid_files(decoded, batch.load_id),
            )

    return run.start(inbox.watch(spark), write_batch)


def validate_lines(
    raw: DataFrame,
    run: StreamRun,
    accepted: ParquetTable,
    quarantine: ParquetTable,
    rules: CleaningRules | None = None,
) -> StreamingQuery:
    """Apply row-level cleaning rules, cast the valid lines and quarantine the rest.

    Without ``rules``, each batch accepts dates up to its own processing time.
    """
    reason = F.col("reason")

    def write_batch(batch: Batch) -> None:
        typed = cast_line_types(batch.rows.filter(reason.isNull()))
        valid_lines = typed.withColumn("total_price", line_total())
        run_concurrently(
            accepted.spark,
            lambda: accepted.append(valid_lines, batch.load_id),
            lambda: quarantine.append(
                batch.rows.filter(reason.isNotNull()), batch.load_id
            ),
        )

    return run.start(
        screen_lines(_with_position_columns(raw), rules or CleaningRules()), write_batch
    )


def drop_repeated_lines(
    lines: DataFrame, run: StreamRun, output: ParquetTable
) -> StreamingQuery:
    """Append the first line per customer, time and stock code, dropping duplicates however late."""

    def write_batch(batch: Batch) -> None:
        with staged(batch.rows, output.spark) as batch_df:
            output.append(
                get_first_row_per_new_key(batch_df, LINE_KEY, ARRIVAL_ORDER),
                batch.load_id,
            )

    return run.start(
        with_new_key_markers(_with_position_columns(lines), LINE_KEY, F.lit(True)),
        write_batch,
        "update",
    )


def load_lines(lines: DataFrame, run: StreamRun, root: str) -> StreamingQuery:
    """Stream lines into the Parquet warehouse at ``root``, loading each exactly once.

    A sale whose lines span several batches produces separate, additive fact rows.
    """
    load_batch = _make_batch_loader(Warehouse.at(lines.sparkSession, root))
    return run.start(
        _with_position_columns(lines),
        lambda batch: load_batch(batch.rows, batch.load_id),
    )


def load_arriving_workbooks(
    inbox: Inbox,
    run: StreamRun,
    warehouse: Warehouse[ParquetTable],
    quarantine: str,
    rules: CleaningRules | None = None,
) -> StreamChain:
    """Validate, deduplicate and load lines from incoming workbooks into a warehouse.

    Descriptions are cleaned. Imputing them and removing outliers require a full export and are left
    to the batch job. Invalid ``files`` and ``lines`` go under ``quarantine`` with the reason.
    """
    spark = warehouse.spark
    load_batch = _make_batch_loader(warehouse)
    is_valid = F.col("reason").isNull()
    invalid_files = ParquetTable(spark, f"{quarantine}/files", INVALID_FILES_SCHEMA)
    invalid_lines = ParquetTable(spark, f"{quarantine}/lines", QUARANTINED_LINES_SCHEMA)
    raw_lines = ParquetTable(spark, f"{run.checkpoint}/decoded", WORKBOOK_LINES_SCHEMA)
    raw_lines.create()

    def write_batch(batch: Batch) -> None:
        with staged(batch.rows, spark) as batch_df:
            invalid_lines.append(
                batch_df.filter(~is_valid).select("original.*", "reason"), batch.load_id
            )
            deduplicated = get_first_row_per_new_key(
                batch_df.filter(is_valid).drop("original"), LINE_KEY, ARRIVAL_ORDER
            )
            load_batch(
                deduplicated.withColumn(
                    "description", clean_text(F.col("description"))
                ),
                batch.load_id,
            )

    raw_stream = read_parquet_stream(
        spark, raw_lines.folder.path, INCOMING_LINES_SCHEMA
    )
    screened = screen_lines(raw_stream, rules or CleaningRules())
    typed = cast_line_types(
        screened.withColumn(
            "original", F.when(~is_valid, F.struct(*raw_stream.columns))
        )
    )
    return StreamChain(
        run,
        files=lambda step: watch_workbooks(inbox, step, raw_lines, invalid_files),
        lines=lambda step: step.start(
            with_new_key_markers(typed, LINE_KEY, is_valid), write_batch, "update"
        ),
    )


def _with_position_columns(lines: DataFrame) -> DataFrame:
    """Add any missing ``ARRIVAL_ORDER`` columns. Fail the stream if a line has no position."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _POSITION_COLUMNS.items()
        if name not in lines.columns
    }
    has_position = F.isnotnull("row_id") | F.isnotnull("file_name") & F.isnotnull(
        "sheet_row"
    )
    error = F.raise_error(
        "an arriving line has neither a row_id nor a file_name and sheet_row"
    )
    row_id = F.when(has_position, F.col("row_id")).otherwise(error)
    return lines.withColumns(missing_columns).withColumn("row_id", row_id)


def _make_batch_loader(
    warehouse: Warehouse[ParquetTable],
) -> Callable[[DataFrame, str], None]:
    """Return a function that loads typed lines under a load ID, skipping IDs already committed."""
    warehouse.create()
    # This stream's facts only reference stored dimension rows, so scan existing facts just once.
    max_used_ids = get_max_used_ids(warehouse)

    def load_batch(lines: DataFrame, load_id: str) -> None:
        if warehouse.facts.has_load(load_id):
            return
        with staged(
            prepare_lines_for_load(lines, ARRIVAL_ORDER), warehouse.spark
        ) as staged_lines:
            load_dimensions(staged_lines, warehouse, ProductMatch.VARIANT, max_used_ids)
            facts = resolved_facts(staged_lines, warehouse.read(), ProductMatch.VARIANT)
            warehouse.facts.append(facts, load_id)

    return load_batch
