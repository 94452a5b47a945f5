"""Tests for CSV ingestion against Python's csv module. The malformed files are synthetic."""

import csv
import gzip
import io
import math
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.deliveries import load_deliveries, ingest_deliveries
from tallyhouse.queries import files
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_same_rows, rows_of
from tests.exports import HEADER, make_delivery_csv
from tests.failures import InjectedFailure, stopping_at

SAMPLE_LINE = ("100", "A", "Mug", 2, tables.NOON, 1.5, 7, "Avelmark")
VALID_CSV = make_delivery_csv([SAMPLE_LINE])
# Spark fails when a task tries to read a whole file that exceeds this limit.
BINARY_FILE_MAX_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"


def reference_parse_delivery(content: str) -> list[tuple] | None:
    """Parse CSV content into typed rows, or return None if the file is invalid."""
    try:
        header, *records = filter(
            None, csv.reader(io.StringIO(content, newline=""), strict=True)
        )
        lines = [
            (
                invoice_no or None,
                stock_code or None,
                description or None,
                int(quantity),
                datetime.strptime(timestamp, "%Y-%m-%d %H:%M:%S"),
                float(price),
                int(customer_id),
                country or None,
            )
            for invoice_no, stock_code, description, quantity, timestamp, price, customer_id, country in records
        ]
    except (csv.Error, ValueError):
        return None
    is_valid = tuple(header) == HEADER and all(math.isfinite(line[5]) for line in lines)
    return lines if is_valid else None


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def write_files(**contents: str | bytes) -> Inbox:
        for name, content in contents.items():
            (inbox_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return Inbox(str(inbox_dir))

    return write_files


@pytest.fixture
def split_files(monkeypatch, configure):
    """Force every file through the large-file reader, using small input splits."""
    monkeypatch.setattr("tallyhouse.sources.deliveries.LARGEST_UNSPLIT_FILE", 0)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.maxPartitionNum": 16,
        }
    )
    configure({BINARY_FILE_MAX_LENGTH_KEY: 0})


@pytest.fixture(params=["whole", "split"])
def either_reader(request):
    if request.param == "split":
        request.getfixturevalue("split_files")


def test_parsed_lines_match_csv_module(spark, any_dir, either_reader):
    staging_files = tables.read(any_dir, "staging_files")
    expected = [
        (name, *line)
        for name, content in staging_files
        for line in reference_parse_delivery(content) or []
    ]
    assert_same_rows(rows_of(files.scan_staging_csv(spark, any_dir)), expected)


def test_ledger_matches_csv_module(spark, any_dir, either_reader):
    expected, seen = [], set()
    for name, content in sorted(tables.read(any_dir, "staging_files")):
        lines = reference_parse_delivery(content)
        if lines is None or content in seen:
            expected.append(
                (name, "refused" if lines is None else "duplicate", 0, 0, 0)
            )
        else:
            cents = [round(line[3] * line[5] * 100) for line in lines if line[0]]
            expected.append(
                (name, "loaded", len(lines), len(cents), Decimal(sum(cents)) / 100)
            )
        seen.add(content)
    assert rows_of(files.load_staging_files(spark, any_dir)) == expected


def test_rejection_reason_reports_first_invalid_record(
    spark, inbox, tmp_path, either_reader
):
    cases = {
        "empty": ("", "record 1: no UTF-8 text"),
        "void": ("\n\r\n", "record 1: no UTF-8 text"),
        "latin": (
            VALID_CSV.replace("e", "é").encode("latin-1"),
            "record 1: no UTF-8 text",
        ),
        "headless": (VALID_CSV.partition("\n")[2], "record 1: wrong header"),
        "marked": ("\ufeff" + VALID_CSV, "record 1: wrong header"),
        "only marked": ("\ufeff\n" + VALID_CSV, "record 1: wrong number of fields"),
        "packed.gz": (
            gzip.compress(make_delivery_csv([SAMPLE_LINE] * 9).encode()),
            "record 1: no UTF-8 text",
        ),
        "gapped": (
            VALID_CSV.replace("Mug", '"M\n\nug"') + "\n1\n",
            "record 3: wrong number of fields",
        ),
        "unnamed": (VALID_CSV.replace("Country", ""), "record 1: wrong header"),
        "short": (VALID_CSV + "100,A,Mug\n1\n", "record 3: wrong number of fields"),
        "blank": (VALID_CSV + " \n", "record 3: wrong number of fields"),
        "long": (
            VALID_CSV.replace("Mug", "Mug,Big"),
            "record 2: wrong number of fields",
        ),
        "open": (VALID_CSV.replace("Avel", '"Avel'), "record 2: broken quoting"),
        "reopened": (VALID_CSV.replace("Mug", '"M"ug'), "record 2: broken quoting"),
        "fraction": (VALID_CSV.replace(",2,", ",2.0,"), "record 2: invalid Quantity"),
        "huge": (
            VALID_CSV.replace(",7,", f",{2**63},"),
            "record 2: invalid CustomerID",
        ),
        "guest": (VALID_CSV.replace(",7,", ",,"), "record 2: invalid CustomerID"),
        "comma": (VALID_CSV.replace("1.5", '"1,5"'), "record 2: invalid UnitPrice"),
        "nan": (VALID_CSV.replace("1.5", "NaN"), "record 2: invalid UnitPrice"),
        "endless": (VALID_CSV.replace("1.5", "1e999"), "record 2: invalid UnitPrice"),
        "unreal": (
            VALID_CSV.replace("07-01", "02-30"),
            "record 2: invalid InvoiceDate",
        ),
    }
    source = inbox(**{name: content for name, (content, _) in cases.items()})
    result = ingest_deliveries(spark, source, str(tmp_path / "refused"))
    assert result.lines.isEmpty()
    stored_reasons = dict(rows_of(spark.read.parquet(str(tmp_path / "refused"))))
    assert stored_reasons == {name: reason for name, (_, reason) in cases.items()}


def test_parses_mixed_line_endings_and_quotes_in_unquoted_fields(
    spark, inbox, tmp_path, either_reader
):
    header, record = VALID_CSV.splitlines()
    cases = {'8" pot': '8" pot', '"a\r\n\r\n""b"",\\"': 'a\r\n\r\n"b",\\', '""': None}
    first, second, third = (record.replace("Mug", raw_field) for raw_field in cases)
    source = inbox(a=f"\n{header}\r\n\r\n{first}\n\n{second}\r\n{third}")
    lines_df = ingest_deliveries(spark, source, str(tmp_path / "refused")).lines
    assert [text for _, text in rows_of(lines_df, "record_no", "description")] == [
        *cases.values()
    ]


def test_rejects_file_with_invalid_utf8_in_any_record(
    spark, inbox, tmp_path, either_reader
):
    source = inbox(a=VALID_CSV.replace("Mug", "Café").encode("latin-1"))
    result = ingest_deliveries(spark, source, str(tmp_path / "refused"))
    assert result.lines.isEmpty() and result.refused.first().reason.endswith(
        "no UTF-8 text"
    )


def test_record_can_span_multiple_input_splits(spark, inbox, tmp_path, split_files):
    lines = [
        (*SAMPLE_LINE[:2], f'{n}\r\n\n"x",' * n, *SAMPLE_LINE[3:]) for n in (1, 2000, 3)
    ]
    source = inbox(**{"a [1]+*.csv": "\r\n" * 2000 + make_delivery_csv(lines, "\r\n")})
    lines_df = ingest_deliveries(spark, source, str(tmp_path / "refused")).lines
    assert [row[2:] for row in rows_of(lines_df)] == lines
    assert set(rows_of(lines_df, "file_name")) == {("a [1]+*.csv",)}


@pytest.mark.parametrize(
    "last", [SAMPLE_LINE, (*SAMPLE_LINE[:2], "Mug, Big", *SAMPLE_LINE[3:])]
)
def test_rejects_file_with_unterminated_quote(
    spark, inbox, tmp_path, either_reader, last
):
    source = inbox(
        a=make_delivery_csv([SAMPLE_LINE] * 500 + [last]).replace("Mug", '"Mug', 1)
    )
    result = ingest_deliveries(spark, source, str(tmp_path / "refused"))
    assert result.lines.isEmpty() and rows_of(result.refused) == [
        ("a", "record 2: broken quoting")
    ]


def test_whole_file_and_split_readers_match_on_random_quoting(
    spark, inbox, tmp_path, request
):
    rng, (header, record) = random.Random(1), VALID_CSV.splitlines()
    tokens = ['"', '"', '""', "x", "x" * 900, "\n", "\r\n", "\r", ","]

    def generate_csv() -> str:
        texts = ("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3))
        fields = (
            rng.choice([text, '"' + text.replace('"', '""') + '"']) for text in texts
        )
        records = [header, *(record.replace("Mug", field) for field in fields)]
        return rng.choice(["\n", "\r\n\n"]).join(records) + rng.choice(["", "\n", "\r"])

    def run_ingestion(run_name: str) -> tuple:
        lines_df = ingest_deliveries(
            spark, source, f"{tmp_path}/{run_name}/refused"
        ).lines
        return rows_of(lines_df), rows_of(
            load_deliveries(spark, source, f"{tmp_path}/{run_name}")
        )

    source = inbox(**{f"{index}.csv": generate_csv() for index in range(300)})
    whole_file_result = run_ingestion("whole")
    request.getfixturevalue("split_files")
    assert (
        whole_file_result == run_ingestion("split")
        and 100 < len(whole_file_result[0]) < 800
    )


def test_large_file_preserves_literal_quotes_and_long_records(spark, inbox, tmp_path):
    multiline_text = "a\n" * 100_005
    long_text = '8" pot' + "x" * 2000
    header, record = VALID_CSV.splitlines()
    records = [
        record.replace("Mug", f'"{multiline_text}"'),
        *[record.replace("Mug", long_text)] * 17_000,
    ]
    source = inbox(a="\n".join([header, *records]), b=VALID_CSV)
    lines_df = ingest_deliveries(spark, source, str(tmp_path / "refused")).lines
    assert rows_of(lines_df.groupBy("description").count()) == [
        (long_text, 17_000),
        ("Mug", 1),
        (multiline_text, 1),
    ]


def test_previously_loaded_files_are_not_reread(spark, inbox, tmp_path, configure):
    root = str(tmp_path / "warehouse")
    load_deliveries(spark, inbox(old=make_delivery_csv([SAMPLE_LINE] * 50)), root)
    configure({BINARY_FILE_MAX_LENGTH_KEY: len(VALID_CSV)})
    ledger_df = load_deliveries(spark, inbox(new=VALID_CSV), root)
    assert rows_of(ledger_df, "file_name", "records") == [("new", 1), ("old", 50)]


@pytest.mark.parametrize(
    ("step", "table"),
    [
        ("append", "product_dimension"),
        ("append", "sales_fact"),
        ("adopt", "delivery_ledger"),
    ],
)
def test_restart_loads_each_file_exactly_once(spark, inbox, tmp_path, step, table):
    root = str(tmp_path / "warehouse")
    with stopping_at(ParquetTable, step, table), pytest.raises(InjectedFailure):
        load_deliveries(spark, inbox(a=VALID_CSV), root)
    ledger_df = load_deliveries(spark, inbox(b=VALID_CSV.replace("100", "101")), root)
    assert rows_of(ledger_df, "file_name", "status") == [
        ("a", "loaded"),
        ("b", "loaded"),
    ]
    facts_df = Warehouse.at(spark, root).facts.read()
    assert rows_of(facts_df, "invoice_no", "total_price") == [("100", 3), ("101", 3)]
