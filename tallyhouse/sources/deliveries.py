"""Parsing and file-level validation of CSV deliveries from upstream systems.

Each delivery is accepted or rejected as a whole. Spark's CSV reader cannot enforce this: it accepts
files truncated inside a quoted field, and it either skips header validation or fails the entire job
on a bad header. Records and fields are therefore parsed with regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import EXPORT_HEADERS, TYPED_COLUMNS
from tallyhouse.sources.csv_records import (
    split_fields,
    parse_split_files,
    parse_whole_files,
)
from tallyhouse.sources.inbox import Inbox

# Files larger than this many bytes are split across tasks. The threshold affects only the query
# plan, never the result.
LARGEST_UNSPLIT_FILE = 32 * 2**20

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def decode_deliveries(inbox: Inbox, files: DataFrame) -> DataFrame:
    """Parse the given inbox files into one row per record, with typed values or a ``problem``.

    Every file has a header row with ``record_no`` 0 that holds the file's ``digest``. Pass the
    result to :func:`validate_deliveries` and :func:`get_delivery_lines`.
    """
    is_large = F.col("length") > LARGEST_UNSPLIT_FILE
    records = parse_whole_files(files.filter(~is_large))
    if lines := inbox.read_lines(files.filter(is_large)):
        records = records.unionByName(parse_split_files(lines))
    return _validate_records(records)


def validate_deliveries(decoded_records: DataFrame) -> DataFrame:
    """Return each file's rejection ``reason``, or its content ``digest`` if it is valid."""
    record_error = F.when(
        F.col("problem").isNotNull(), F.struct("record_no", "problem")
    )
    headers_and_errors = decoded_records.filter(
        (F.col("record_no") == 0) | F.col("problem").isNotNull()
    )
    file_summaries = headers_and_errors.groupBy("file_name").agg(
        F.max("digest").alias("digest"), F.min(record_error).alias("first")
    )
    reason = F.concat(
        F.lit("record "), F.col("first.record_no") + 1, F.lit(": "), "first.problem"
    )
    digest = F.when(reason.isNull(), F.col("digest"))
    return file_summaries.select(
        "file_name", digest.alias("digest"), reason.alias("reason")
    )


def get_delivery_lines(
    decoded_records: DataFrame, excluded_files: DataFrame
) -> DataFrame:
    """Return the data rows whose ``file_name`` is not in ``excluded_files``."""
    lines = decoded_records.filter(F.col("record_no") > 0).select(
        "file_name", "record_no", *TYPED_COLUMNS
    )
    return lookup(lines, excluded_files.select("file_name"), ["file_name"], "left_anti")


def _validate_records(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    string_columns = {
        name: _unquote(F.get(fields, i)) for i, name in enumerate(EXPORT_HEADERS)
    }
    parsed_columns = {
        "quantity": _cast_if_matches("quantity", _INTEGER_PATTERN, "long"),
        "invoice_date": parse_timestamp(F.col("invoice_date")),
        "unit_price": finite_or_null(
            _cast_if_matches("unit_price", _NUMBER_PATTERN, "double")
        ),
        "customer_id": _cast_if_matches("customer_id", _INTEGER_PATTERN, "long"),
    }
    is_header = F.array(*EXPORT_HEADERS) == F.lit(list(EXPORT_HEADERS.values()))
    error = (
        F.when(F.col("record").isNull(), "no UTF-8 text")
        .when(fields.isNull(), "broken quoting")
        .when(F.size(fields) != len(EXPORT_HEADERS), "wrong number of fields")
        .when(F.col("record_no") == 0, F.when(~F.col("is_header"), "wrong header"))
    )
    for name in parsed_columns:
        error = error.when(F.col(name).isNull(), f"invalid {EXPORT_HEADERS[name]}")
    return (
        records.withColumn("fields", split_fields(F.col("record")))
        .withColumns(string_columns)
        .withColumns({name: empty_to_null(F.col(name)) for name in string_columns})
        .withColumns(
            parsed_columns | {"is_header": (F.col("record_no") == 0) & is_header}
        )
        .select(
            "file_name", "record_no", "digest", *TYPED_COLUMNS, error.alias("problem")
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _cast_if_matches(column_name: str, pattern: str, data_type: str) -> Column:
    return F.when(
        F.col(column_name).rlike(pattern), F.col(column_name).try_cast(data_type)
    )
