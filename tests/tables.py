"""Builders for small input tables. All values, including malformed ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.warehouse import STAR_TABLE_SCHEMAS
from tests.exports import HEADER, make_delivery_csv, make_workbook

SCHEMAS = STAR_TABLE_SCHEMAS | {
    "invoice_lines": schemas.RAW_LINES_SCHEMA,
    "staged_lines": schemas.STAGED_LINES_SCHEMA,
    "workbook_files": schemas.BINARY_FILES_SCHEMA,
    "staging_files": schemas.TEXT_FILES_SCHEMA,
}

NOON = datetime(2022, 7, 1, 12)
# Clocks in the tests' time zone jump from 02:00 to 03:00 on this day.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)

_DEFAULT_LINE = {
    "invoice_no": "100",
    "stock_code": "A",
    "description": "Mug",
    "quantity": 1,
    "invoice_date": NOON,
    "unit_price": 1.0,
    "customer_id": 1,
    "country": "Avelmark",
}

_COUNTRIES = ["Avelmark", "Borvenia", None, "AVELMARK", "Borvenia ", "Île, de"]
_CODES = [None, "00716", "716", "71E2", "7141K", "7141k"]
_DESCRIPTIONS = [
    None,
    "Ochre Otter Linen Apron",
    "Two-Tone Heron Soup Ladle",
    "two-tone heron soup ladle\t",
    "\xa0 70'S 8\" POT, L\\R\r\n30cm ",
    "  ",
    "ÉCRU 山猫x ЛИСА",
    "long " * 8000,
]
_PRICES = [0.001, 0.125, 1.015, 2.5, 2.5000001, 5.0]
_DATE_STRINGS = [
    None,
    "",
    "pending",
    "2023-02-30 10:15:00",
    "2023-06-11 24:00:00",
    "2023-06-11 10:00:60",
    "0000-01-01 00:00:00",
    "2023-6-1 10:00:00",
    "2023-06-01T10:00:00",
    " 2023-06-01 10:00:00",
    "2023-06-01 10:00:00\n",
    "2023-06-01 10:00:00.5",
    "29/02/2024 23:59",
    "29/02/2023 23:59",
    "2009-12-31 23:59:59",
    "2010-01-01 00:00:00",
    "2025-01-01 00:00:00",
    "2025-01-01 00:00:01",
    "2023-01-01 00:00:00",
]


def make_staged_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one staged line per dict of overrides to the default line, with sequential row ids."""
    return create_small_dataframe(
        spark, _make_lines(_DEFAULT_LINE, overrides), schemas.STAGED_LINES_SCHEMA
    )


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build raw lines from overrides, as in :func:`make_staged_df`."""
    defaults = _DEFAULT_LINE | {"invoice_date": str(NOON), "customer_id": 1.0}
    return create_small_dataframe(
        spark, _make_lines(defaults, overrides), schemas.RAW_LINES_SCHEMA
    )


def _make_lines(defaults: dict, overrides: tuple[dict, ...]) -> list[tuple]:
    return [
        tuple(({"row_id": n} | defaults | override).values())
        for n, override in enumerate(overrides, 1)
    ]


def write(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables to a data directory as Parquet. Tables omitted from ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read(data_dir: str, name: str) -> list[tuple]:
    """Read a table from a data directory as a list of row tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all tables from low-cardinality values to force frequent key collisions."""
    rng = random.Random(7)
    warehouse = _make_edge_case_warehouse(rng)
    raw_lines = _make_edge_case_raw_lines(rng)
    staged_lines = _make_edge_case_staged_lines(rng, warehouse)
    return warehouse | {
        "invoice_lines": _assign_row_ids(rng, raw_lines),
        "staged_lines": _assign_row_ids(rng, staged_lines),
        "workbook_files": make_edge_case_workbooks(raw_lines),
        "staging_files": _make_edge_case_deliveries(staged_lines),
    }


def _assign_row_ids(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    """Prepend row ids that are sparse, sometimes negative and unrelated to the physical order."""
    ids = rng.sample(range(-(2**61), 2**61), len(lines))
    return [(row_id, *line) for row_id, line in zip(ids, lines)]


def _make_edge_case_warehouse(rng: random.Random) -> dict[str, list[tuple]]:
    timestamps = {
        DST_GAP_TIMESTAMP,
        datetime(2021, 1, 1),
        datetime(2021, 11, 30, 23, 59, 59, 999999),
    }
    timestamps |= {
        datetime(2020, 6, 1) + timedelta(hours=rng.randrange(17_000)) for _ in range(40)
    }
    time_rows = [
        (3 * n, ts, ts.year, ts.month, ts.day)
        for n, ts in enumerate(sorted(timestamps)[::-1])
    ]
    descriptions = [*_DESCRIPTIONS, *(f"Plain Jar {n}" for n in range(8))]
    variants = rng.sample(list(product(_CODES, descriptions, _PRICES)), 60)
    products = [(2**40 + 2 * n, *variant) for n, variant in enumerate(variants)]
    customer_ids = [-5, 9, 10, 100, 2**62, *range(200, 260)]

    # Include orphaned foreign keys for every dimension, some above the dimension's highest id.
    facts = [
        (
            rng.choice(customer_ids),
            rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6]),
            rng.choice([*(row[0] for row in time_rows), 1, 3 * len(time_rows) - 2]),
            rng.choice(["", "0100", *map(str, range(100, 200))]),
            rng.choice([*(row[0] for row in products), 5, products[-1][0] + 1]),
            rng.randint(1, 3),
            Decimal(
                rng.choice(
                    ["0.00", "-5.00", "0.01", "25.00", "50.00", "500.00", "1234.50"]
                )
            ),
        )
        for _ in range(400)
    ]
    fanned_out = [
        (*fact[:4], row[0], *fact[5:]) for fact in facts[:3] for row in products[:15]
    ]
    corrected = [(*fact[:5], 9, fact[6]) for fact in facts[10:20]]
    return {
        "country_dimension": list(enumerate(_COUNTRIES[:5], start=1)),
        "customer_dimension": [
            (customer_id, rng.choice([1, 1, 1, 2, 2, 3, None, 7]))
            for customer_id in customer_ids[1:]
        ],
        "product_dimension": products,
        "time_dimension": time_rows,
        "sales_fact": facts + fanned_out + corrected + facts[15:40] + [facts[50]] * 240,
    }


def _make_edge_case_raw_lines(rng: random.Random) -> list[tuple]:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(typical_values if rng.random() < 0.8 else edge_cases)

    valid_dates = [
        str(DST_GAP_TIMESTAMP),
        *(f"2024-12-{day} 09:00:00" for day in range(25, 32)),
    ]
    invalid_numbers = [None, math.nan, math.inf, -math.inf]
    lines = [
        (
            sample_value(["100", "101", "C101"], [None, ""]),
            sample_value(_CODES, ["", " 716"]),
            sample_value(_DESCRIPTIONS[:-1], [None, "", _DESCRIPTIONS[-1]]),
            sample_value([1, 2, 3, 10, 12], [None, 0, -1, 20, 100, 10**6, 2**55]),
            sample_value(valid_dates, _DATE_STRINGS),
            sample_value(_PRICES, [*invalid_numbers, 0.0, -2.5, 9000.0]),
            sample_value(
                [9.0, 9.9, 10.0, -5.5, 2.0**62], [*invalid_numbers, 2.0**63, 1e30, 0.4]
            ),
            sample_value(_COUNTRIES, [""]),
        )
        for _ in range(1200)
    ]
    line_without_description = ("102", "BARE", None, 1, str(NOON), 2.5, 9.0, "Avelmark")
    guest_line = (
        *line_without_description[:2],
        "Guest Only",
        *line_without_description[3:6],
        None,
        None,
    )
    return [*lines, guest_line, *lines[:30], *[line_without_description] * 600]


def _make_edge_case_staged_lines(
    rng: random.Random, warehouse: dict[str, list[tuple]]
) -> list[tuple]:
    timestamps = [
        DST_GAP_TIMESTAMP,
        NOON,
        NOON + timedelta(microseconds=1),
        datetime(2012, 2, 29),
    ]
    lines = [
        (
            rng.choice([None, "", "100", "0100", "900"]),
            rng.choice([*_CODES, "", "NEW", "new"]),
            rng.choice([*_DESCRIPTIONS, ""]),
            rng.randint(1, 40),
            rng.choice(timestamps),
            rng.choice(_PRICES),
            rng.choice([-5, 9, 10, 77, 78, 2**63 - 1]),
            rng.choice([*_COUNTRIES, ""]),
        )
        for _ in range(300)
    ]
    countries = dict(warehouse["country_dimension"])
    times = {row[0]: row[1] for row in warehouse["time_dimension"]}
    products = {row[0]: row[1:] for row in warehouse["product_dimension"]}
    for i, fact in enumerate(warehouse["sales_fact"][:80]):
        customer_id, country_id, time_id, invoice_no, product_id, quantity, _ = fact
        if country_id in countries and time_id in times and product_id in products:
            code, description, price = products[product_id]
            timestamp = times[time_id]
            country = countries[country_id]
            lines.append(
                (
                    invoice_no,
                    code,
                    description,
                    quantity,
                    timestamp,
                    price,
                    customer_id,
                    country,
                )
            )
            if i > 60:
                total_price = Decimal(round(quantity * price * 100)) / 100
                warehouse["sales_fact"][i] = (*fact[:6], total_price)
    return lines + [("900", "NEW", "Hot Line", 1, NOON, 0.125, 77, "Avelmark")] * 180


def make_edge_case_workbooks(lines: list[tuple]) -> list[tuple]:
    """Split lines round-robin across workbooks with unusual names; add invalid and empty files."""
    names = ["b.xlsx", "B.xlsx", "_hidden.xlsx", "../up one+50%.xlsx", "é:[x]*.xlsx"]
    files = [
        (name, make_workbook([HEADER, *lines[i :: len(names)]], shared_text=i % 2 == 0))
        for i, name in enumerate(names)
    ]
    return files + [
        ("cut.xlsx", files[0][1][:500]),
        ("empty.xlsx", b""),
        ("narrow.xlsx", make_workbook([HEADER[1:-1], lines[0][1:-1]])),
        ("no lines.xlsx", make_workbook([HEADER])),
    ]


def _make_edge_case_deliveries(lines: list[tuple]) -> list[tuple]:
    lines = [line for line in lines if not line[4].microsecond]
    base_csv = make_delivery_csv(lines[0::3])
    return [
        ("b.csv", base_csv),
        ("B.csv", base_csv),
        (".c.csv", base_csv + "\n"),
        ("crlf 50%.csv", make_delivery_csv(lines[1::3], "\r\n")),
        (
            "cut.csv",
            make_delivery_csv(lines[2::3])
            + '1,A,Mug,1,2022-07-01 12:00:00,1.5,1,"Avel',
        ),
        ("empty.csv", ""),
        ("header only.csv", make_delivery_csv([])),
        ("header only too.csv", make_delivery_csv([])),
        ("headless.csv", base_csv.partition("\n")[2]),
        ("headless too.csv", base_csv.partition("\n")[2]),
    ]
