"""Tests for reading generated workbooks, including intentionally corrupted files."""

import math
from collections import defaultdict

import pytest
from pyspark.errors import ArithmeticException

from tallyhouse.plans.clean import ingest_workbooks
from tallyhouse.queries import cleaning_sql, files, streams
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.xlsx import iter_first_sheet_rows
from tests import tables
from tests.compare import assert_same_rows, rows_of, run_sql, to_tuples
from tests.exports import HEADER, RawCell, make_workbook
from tests.plain_workbooks import reference_workbook_lines

ERROR_CELL = RawCell('t="e"><v>#N/A</v>')
SAMPLE_LINE = ("100", "A", "Mug", 2, "2024-01-01 10:00:00", 1.5, 7.0, "Avelmark")


@pytest.fixture
def take_in(spark, tmp_path):
    def ingest(**contents: bytes):
        inbox_dir = tmp_path / "in box"
        inbox_dir.mkdir()
        for name, content in contents.items():
            (inbox_dir / name).write_bytes(content)
        return ingest_workbooks(
            spark, Inbox(str(inbox_dir)), str(tmp_path / "quarantine")
        )

    return ingest


@pytest.mark.parametrize("shared_text", [True, False])
def test_cell_values_round_trip(take_in, awkward_dir, shared_text):
    lines = [row[1:] for row in tables.read(awkward_dir, "invoice_lines")]

    def to_expected_value(value):
        reads_as_null = value == "" or (
            isinstance(value, float) and not math.isfinite(value)
        )
        return None if reads_as_null else value

    result = take_in(a=make_workbook([HEADER, *lines], shared_text))
    expected = [
        ("a", row, *map(to_expected_value, line))
        for row, line in enumerate(lines, start=2)
    ]
    assert rows_of(result.lines) == expected


@pytest.mark.parametrize("addresses", [True, False])
def test_large_sheet_is_split_without_data_loss(take_in, monkeypatch, addresses):
    monkeypatch.setattr("tallyhouse.sources.workbooks.SMALLEST_SHARE", 1)
    lines = [(f"</row> {n}", *SAMPLE_LINE[1:]) for n in range(3000)]
    malformed_line = (RawCell("><v>1</broken>"), *SAMPLE_LINE[1:])
    result = take_in(
        long=make_workbook([HEADER, *lines], shared_text=False, addresses=addresses),
        short=make_workbook([HEADER, SAMPLE_LINE]),
        torn=make_workbook(
            [HEADER, *lines[:1500], malformed_line, *lines[1500:]], shared_text=False
        ),
    )
    expected = [("long", row, *line) for row, line in enumerate(lines, start=2)]
    assert rows_of(result.lines) == [*expected, ("short", 2, *SAMPLE_LINE)]
    statuses = rows_of(result.verdicts, "file_name", "status", "line_count")
    assert statuses == [
        ("long", "ok", 3000),
        ("short", "ok", 1),
        ("torn", "unreadable", None),
    ]


def test_sheet_splits_are_balanced_and_overlap_only_in_header():
    content = make_workbook([HEADER, *[SAMPLE_LINE] * 3000])
    splits = [
        [row for row, _ in iter_first_sheet_rows(content, index, 3)]
        for index in range(3)
    ]
    assert all(rows[0] == 1 and 800 < len(rows) < 1200 for rows in splits)
    assert sorted(row for rows in splits for row in rows[1:]) == list(range(2, 3002))


@pytest.mark.parametrize("wrapping", ["<![CDATA[{}]]>", "<!--{}-->x", "<?note {}?>x"])
def test_sheet_splits_ignore_false_row_boundaries(wrapping):
    fake_row_tags = wrapping.format("</row><row><c><v>1</v></c></row>" * 2000)
    line_with_tags = (
        RawCell(f't="inlineStr"><is><t>{fake_row_tags}</t></is>'),
        *SAMPLE_LINE[1:],
    )
    content = make_workbook(
        [HEADER, *([SAMPLE_LINE] * 500 + [line_with_tags]) * 3], addresses=False
    )
    all_rows = list(iter_first_sheet_rows(content))
    for num_splits in (2, 7):
        splits = (
            list(iter_first_sheet_rows(content, index, num_splits))[1:]
            for index in range(num_splits)
        )
        assert sorted(sum(splits, [])) == all_rows[1:] and len(all_rows) == 1504


def test_date_cells_are_formatted_to_nearest_second(take_in):
    raw_dates = [
        "2024-01-02T09:59:59.999",
        "2024-01-02",
        "2024-01-02T10:30Z",
        "10:30:00",
    ]
    lines = [
        (*SAMPLE_LINE[:4], RawCell(f't="d"><v>{text}</v>'), *SAMPLE_LINE[5:])
        for text in raw_dates
    ]
    actual = rows_of(
        take_in(a=make_workbook([HEADER, *lines])).lines, "sheet_row", "invoice_date"
    )
    expected_timestamps = [
        f"2024-01-02 {time}" for time in ("10:00:00", "00:00:00", "10:30:00")
    ]
    assert [text for _, text in actual] == [*expected_timestamps, "10:30:00"]


def test_sample_workbooks_match_reference_reader(spark, sample_dir):
    archive = tables.read(sample_dir, "workbook_files")
    expected = [
        (name, *line)
        for name, content in archive
        for line in reference_workbook_lines(content)
    ]
    assert_same_rows(
        rows_of(files.scan_workbooks(spark, sample_dir)), expected, tolerance=0
    )


def test_long_non_ascii_file_name_is_preserved(spark, tmp_path):
    name = "Отчёт о продажах 50%+ " * 5 + ".xlsx"
    data_dir = tables.write(
        tmp_path, workbook_files=[(name, make_workbook([HEADER, SAMPLE_LINE]))]
    )
    assert rows_of(files.scan_workbooks(spark, data_dir)) == [(name, 2, *SAMPLE_LINE)]


def test_cells_are_coerced_to_column_type(take_in):
    rich_text = RawCell(
        't="inlineStr"><is><r><t>TE</t></r><r><t>A </t></r><rPh><t>x</t></rPh></is>'
    )
    formula = RawCell('t="str"><f>A1</f><v>made</v>')
    rows = [
        HEADER,
        (12.0, 1e21, 1.5e-7, 3.0, 45625.500775463, 2, 7.5, 0),
        ("12", "00716", rich_text, "three", 45291.999999, "2.5", "7", formula),
        (),
        (ERROR_CELL, "", None, ERROR_CELL),
        (None, None, None, 2.5),
        (ERROR_CELL, "x", None, 1e19, "4 May 23", ERROR_CELL, ERROR_CELL),
    ]
    result = take_in(a=make_workbook(rows))
    assert rows_of(result.lines.drop("file_name")) == [
        (
            2,
            "12",
            "1" + "0" * 21,
            "0.00000015",
            3,
            "2024-11-29 12:01:07",
            2.0,
            7.5,
            "0",
        ),
        (3, "12", "00716", "TEA ", None, "2024-01-01 00:00:00", None, None, "made"),
        (7, None, "x", None, None, "4 May 23", None, None, None),
    ]
    assert rows_of(result.verdicts) == [("a", "ok", None, 4, 3)]


def test_columns_are_resolved_by_header_name(take_in):
    result = take_in(
        a=make_workbook(
            [("Note", *HEADER[::-1]), ("n", *SAMPLE_LINE[::-1]), ("only a note",)]
        )
    )
    assert rows_of(result.lines) == [("a", 2, *SAMPLE_LINE)]


def test_invalid_files_are_quarantined_and_add_no_lines(spark, take_in, tmp_path):
    valid_workbook = make_workbook([HEADER, SAMPLE_LINE])
    result = take_in(
        good=valid_workbook,
        bare=make_workbook([HEADER]),
        cut=valid_workbook[:-40],
        empty=b"",
        torn=make_workbook([HEADER, SAMPLE_LINE], sheet_tail="<row>"),
        narrow=make_workbook([("invoiceno", *HEADER[1:-1]), SAMPLE_LINE]),
        lowered=make_workbook([(), HEADER, SAMPLE_LINE]),
        _uploading=valid_workbook,
    )
    invalid_files = [
        ("cut", "unreadable", None),
        ("empty", "unreadable", None),
        ("lowered", "missing_columns", ",".join(HEADER)),
        ("narrow", "missing_columns", "InvoiceNo,Country"),
        ("torn", "unreadable", None),
    ]
    valid_files = [("bare", "ok", None, 0, 0), ("good", "ok", None, 1, 0)]
    assert rows_of(result.lines) == [("good", 2, *SAMPLE_LINE)]
    assert rows_of(spark.read.parquet(str(tmp_path / "quarantine"))) == invalid_files
    assert_same_rows(
        rows_of(result.verdicts),
        valid_files + [(*file, None, None) for file in invalid_files],
    )


def test_validation_reports_every_archived_file_by_name(spark, any_dir):
    names = sorted((name,) for name, _ in tables.read(any_dir, "workbook_files"))
    assert rows_of(files.validate_workbooks(spark, any_dir), "file_name") == names


def test_workbooks_are_cleaned_as_single_export_in_file_order(spark, any_dir, tmp_path):
    lines = rows_of(files.scan_workbooks(spark, any_dir))
    export_dir = tables.write(
        tmp_path, invoice_lines=[(n, *line[2:]) for n, line in enumerate(lines)]
    )
    cleaned = to_tuples(run_sql(cleaning_sql.CLEANED_LINES, export_dir))
    expected = [(*lines[row_id][:2], *values) for row_id, *values in cleaned]
    assert_same_rows(rows_of(files.clean_workbooks(spark, any_dir)), expected)


def test_streaming_ingestion_matches_batch(spark, any_dir):
    lines_by_file = defaultdict(list)
    for line in files.scan_workbooks(spark, any_dir).collect():
        lines_by_file[line.file_name].append(line)
    expected = [
        (
            name,
            len(lines),
            len({line.invoice_no for line in lines} - {None}),
            sum(line.quantity or 0 for line in lines),
        )
        for name, lines in lines_by_file.items()
    ]
    assert_same_rows(rows_of(streams.stream_workbook_intake(spark, any_dir)), expected)


def test_quantity_sum_raises_on_int64_overflow(spark, tmp_path):
    line = (*SAMPLE_LINE[:3], 2**62, *SAMPLE_LINE[4:])
    data_dir = tables.write(
        tmp_path, workbook_files=[("a", make_workbook([HEADER, line, line]))]
    )
    assert rows_of(files.scan_workbooks(spark, data_dir), "quantity") == [(2**62,)] * 2
    with pytest.raises(ArithmeticException):
        streams.stream_workbook_intake(spark, data_dir).collect()
