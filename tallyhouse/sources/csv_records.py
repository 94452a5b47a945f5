"""CSV record parsing, with the same rules for whole files and files split across tasks.

Both parsers return ``file_name``, ``record_no``, ``record`` and ``digest``. Empty lines are skipped
and records are numbered from 0. Every file has a record 0, the only one with the file's digest. Its
``record`` is null unless the file is UTF-8 text with at least one record. Records that follow one
with malformed quoting are unspecified.

All regex matching runs in the JVM and uses possessive quantifiers to guarantee linear time.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# Tolerate malformed quoting when finding field boundaries; the record is validated afterwards.
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+{_UNQUOTED}'
_VALID_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"){_UNQUOTED})'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_ENDS_IN_QUOTES = rf'\A(?:{_ANY_FIELD},)*+"{_INSIDE_QUOTES}\z'

_BLOCK_KEY = ["file_name", "block"]
# A line or block starts outside (0) or inside (1) quotes. These columns hold the end state for each.
_QUOTE_STATES = {"from_outside": 0, "from_inside": 1}
_DIGEST_SEEDS = (1, 2)
_BYTE_ORDER_MARK = "\ufeff"


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them. Return null if quoting is malformed."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_ANY_FIELD})")
    )
    plain_fields = F.when(~record.contains('"'), F.split(record, ","))
    return plain_fields.when(record.rlike(_VALID_RECORD), regex_fields)


def parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse files from ``Inbox.read`` into records, each in a single task and without a shuffle."""
    text = F.concat(F.try_validate_utf8(F.col("content").cast("string")), F.lit("\n"))

    def hash_file(seed: int) -> Column:
        hashes = F.transform(
            F.split("text", "\n"), lambda line, i: _line_hash(seed, i, line)
        )
        return F.aggregate(
            hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    parsed_files = files.withColumn("text", text).select(
        "file_name",
        F.concat_ws(":", *map(hash_file, _DIGEST_SEEDS)).alias("digest"),
        F.regexp_extract_all("text", F.lit(_NEXT_RECORD)).alias("records"),
    )
    records = parsed_files.select(
        "file_name",
        "digest",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    numbered_records = records.fillna({"record_no": 0})
    return numbered_records.withColumn(
        "digest", F.when(F.col("record_no") == 0, F.col("digest"))
    )


def parse_split_files(lines: DataFrame) -> DataFrame:
    """Parse lines from ``Inbox.read_lines`` into records, processing a file's blocks in parallel.

    Quoted fields can contain newlines, so a block's initial quote state is unknown. Each block is
    evaluated for both states, and a pass over the block summaries resolves the actual one.
    """
    lines = _assign_line_positions(lines)
    line = F.col("line")
    record_no = F.col("record_no")
    is_multiline = F.col("starts_inside") | F.col("ends_inside")
    quotes = [
        F.when(F.col(flag), '"').otherwise("")
        for flag in ("starts_inside", "ends_inside")
    ]
    is_malformed = ~F.concat(quotes[0], _strip_carriage_return(line), quotes[1]).rlike(
        _VALID_RECORD
    )
    digest_parts = [
        F.bit_xor(_line_hash(seed, F.col("line_no"), line)) for seed in _DIGEST_SEEDS
    ]
    file_summaries = materialize(
        lines.groupBy("file_name").agg(
            F.concat_ws(":", *digest_parts).alias("digest"),
            F.every(F.is_valid_utf8(line) & F.col("is_verbatim")).alias("is_text"),
            F.min(
                F.when(F.col("never_closes") | is_multiline & is_malformed, record_no)
            ).alias("first_broken"),
        )
    )

    # A malformed record's first line is enough to reject it. Drop its continuation lines so that an
    # unmatched quote cannot collect the rest of the file into one record.
    fragments = lookup(lines.filter(is_multiline), file_summaries, ["file_name"])
    should_keep = ~F.col("starts_inside") | F.coalesce(
        record_no < F.col("first_broken"), F.lit(True)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    multiline_records = fragments.filter(should_keep).groupBy("file_name", record_no)
    multiline_records = multiline_records.agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    records = (
        lines.filter(~is_multiline & _is_non_empty_line())
        .select(*multiline_records.columns)
        .unionByName(multiline_records)
    )
    records = records.select(
        "file_name", record_no, _strip_carriage_return(line).alias("record")
    )

    headers = file_summaries.join(
        records.filter(record_no == 0), "file_name", "left"
    ).select(
        "file_name",
        "digest",
        F.lit(0).alias("record_no"),
        F.when(F.col("is_text"), F.col("record")).alias("record"),
    )
    return headers.unionByName(records.filter(record_no > 0), allowMissingColumns=True)


def _assign_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, ``record_no`` and the start and end quote states to each line."""
    line = F.col("line")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    end_states = {
        name: F.when(
            line.contains('"'),
            F.concat(F.lit('"' * state), line).rlike(_ENDS_IN_QUOTES),
        )
        .otherwise(bool(state))
        .cast("int")
        for name, state in _QUOTE_STATES.items()
    }
    lines = _compose_transitions(lines.withColumns(end_states), block_window)
    record_counts = {
        f"records_{name}": F.count_if(
            (F.col(f"start_{name}") == 0) & _is_non_empty_line()
        ).over(block_window)
        for name in _QUOTE_STATES
    }
    lines = materialize(
        lines.withColumns(record_counts | {"place": F.row_number().over(block_window)})
    )

    lines_with_offsets = lines.join(_resolve_block_states(lines), _BLOCK_KEY)
    line_no = F.col("lines_before") + F.col("place") - 1
    # Spark's reader strips the byte-order mark (BOM) and decompresses files based on their extension.
    is_bom_stripped = (F.col("bytes_read") < F.col("length")) & (line_no == 0)
    starts_inside, ends_inside = (
        _resolve_quote_state(prefix) == 1 for prefix in ("start_", "")
    )
    return lines_with_offsets.select(
        "file_name",
        "length",
        F.when(is_bom_stripped, F.concat(F.lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line"),
        line_no.alias("line_no"),
        (F.col("records_before") + _resolve_quote_state("records_") - 1).alias(
            "record_no"
        ),
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
        (ends_inside & (line_no == F.col("file_lines") - 1)).alias("never_closes"),
        (F.col("bytes_read") <= F.col("length") + 1).alias("is_verbatim"),
    )


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``case``) and its line and record offsets."""
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block")
    end_columns = [*_QUOTE_STATES, *(f"records_{name}" for name in _QUOTE_STATES)]
    blocks = lines.groupBy(*_BLOCK_KEY, "length").agg(
        *[F.max_by(name, "place").alias(name) for name in end_columns],
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.min_by(_is_non_empty_line(), "place").alias("opens_with_text"),
    )
    blocks = _compose_transitions(blocks, ordered_window).withColumnRenamed(
        "start_from_outside", "case"
    )
    record_count = _resolve_quote_state("records_")
    bytes_read = F.sum("bytes").over(file_window)
    # A line containing only a BOM counts as a record, even though Spark reads it as empty.
    has_bom_only_line = (bytes_read < F.col("length")) & ~F.first(
        "opens_with_text"
    ).over(ordered_window)
    records_before = (
        F.sum(record_count).over(ordered_window)
        - record_count
        + has_bom_only_line.cast("int")
    )
    return materialize(
        blocks.select(
            *_BLOCK_KEY,
            "case",
            (F.sum("lines").over(ordered_window) - F.col("lines")).alias(
                "lines_before"
            ),
            records_before.alias("records_before"),
            F.sum("lines").over(file_window).alias("file_lines"),
            bytes_read.alias("bytes_read"),
        )
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each row's start (``start_<name>``) and end quote states for both initial states.

    A transition preserves the state, flips it or resets it to a constant. The current state is
    therefore the result of the last reset, toggled once for each flip since then.
    """
    from_outside, from_inside = map(F.col, _QUOTE_STATES)
    transitions = transitions.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")), True
    ).over(window)
    end_states = {
        name: (F.coalesce(last_reset, F.lit(state)) + F.col("flips")) % 2
        for name, state in _QUOTE_STATES.items()
    }
    start_states = {
        f"start_{name}": F.lag(name, 1, state).over(window)
        for name, state in _QUOTE_STATES.items()
    }
    return transitions.withColumns(end_states).withColumns(start_states).drop("flips")


def _resolve_quote_state(prefix: str) -> Column:
    from_outside, from_inside = (F.col(prefix + name) for name in _QUOTE_STATES)
    return F.when(F.col("case") == 0, from_outside).otherwise(from_inside)


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _line_hash(seed: int, line_no: Column, line: Column) -> Column:
    """Hash a line for its file's digest.

    Empty lines hash to 0, since the other lines and the file length already determine them.
    """
    hashed = F.xxhash64(
        F.lit(seed), F.col("length").cast("long"), line_no.cast("long"), line
    )
    return F.when(line != "", hashed).otherwise(0)
