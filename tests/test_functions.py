"""Tests for column expressions against Python's string and date handling and NumPy's rounding."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money, numbers, text
from tallyhouse.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    DOUBLE,
    INT,
    MONEY_SUM,
    TEXT,
    build_schema,
)
from tallyhouse.session import create_small_dataframe
from tests import tables

VALUE_COLUMN = "value"


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type):
        df = create_small_dataframe(spark, zip(values), build_schema(value=data_type))
        return df.select(column_fn(F.col(VALUE_COLUMN))).toArrow()[0].to_pylist()

    return evaluate_expression


def test_clean_text_examples(evaluate):
    cases = {
        "TWO-TONE 70'S 30cm": "Two-Tone 70'S 30Cm",
        "\t\xa0 tea  light\n\u3000": "Tea  Light",
        "éCRU山猫x ЛИСА": "Écru山猫X Лиса",
        "ßeta STRAßE ﬁne ǆEM": "Sseta Straße Fine ǅem",
        "ΟΔΟΣ ΣΑΣ-Α": "Οδος Σας-Α",
        "a\x01 b\x01c": "A\x01 B\x01C",
        " \n ": "",
        None: None,
    }
    assert evaluate(text.clean_text, cases, TEXT) == list(cases.values())


# Python strips four control characters that Unicode does not count as whitespace, and looks past
# an apostrophe or a full stop to decide whether a sigma is word-final.
_CHARACTERS = strategies.characters(
    max_codepoint=0x52F, exclude_characters="\x1c\x1d\x1e\x1fΣ"
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text(_CHARACTERS), min_size=40, max_size=60))
def test_clean_text_matches_python(evaluate, values):
    assert evaluate(text.clean_text, values, TEXT) == [
        value.strip().title() for value in values
    ]


def test_round_money_matches_numpy(evaluate):
    amounts = [0.125, 1.015, 0.001, -0.135, 2.675, *(n / 1000 * 7 for n in range(3000))]
    expected = [Decimal(f"{np.round(amount, 2):.2f}") for amount in amounts]
    assert evaluate(money.round_money, amounts, DOUBLE) == expected


def test_round_money_returns_null_on_overflow(evaluate):
    amounts = [9e15, 1e16, -1e16, 1e300, math.inf, math.nan, None]
    assert (
        evaluate(money.round_money, amounts, DOUBLE)
        == [Decimal(9 * 10**15)] + [None] * 6
    )


def test_checked_line_total_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="cannot book"):
        tables.make_staged_df(spark, {"unit_price": 1e20}).select(
            money.checked_line_total()
        ).collect()


def test_order_size_upper_bounds_are_inclusive(evaluate):
    sizes = evaluate(
        money.order_size, [None, -1, 0, 0.001, 50, 50.01, 500, 500.01], DOUBLE
    )
    assert sizes == [None, None, None, "Small", "Small", "Medium", "Medium", "Large"]


def test_amount_formatting_matches_python(evaluate):
    amounts = [
        Decimal("1234.5"),
        Decimal(0),
        Decimal(-5),
        Decimal("12345678901234567890.01"),
    ]
    assert evaluate(money.amount_text, amounts, MONEY_SUM) == [
        f"{amount:.2f}" for amount in amounts
    ]
    assert evaluate(money.dollar_text, amounts, MONEY_SUM) == [
        f"${amount:,.2f}" for amount in amounts
    ]


def test_truncation_to_64_bits(evaluate):
    values = [9.9, -9.9, -(2.0**63), 2.0**63, math.nan, math.inf, None]
    assert evaluate(numbers.truncated, values, DOUBLE) == [
        9,
        -9,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_parse_timestamp_accepts_only_specified_formats(evaluate):
    cases = {
        str(tables.DST_GAP_TIMESTAMP): tables.DST_GAP_TIMESTAMP,
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "31.12.2020": datetime(2020, 12, 31),
        "31x12x2020": None,
        "29/02/2023 23:59": None,
        "1/2/2024 10:00": None,
        "2024-01-01": None,
        "2024-01-01 10:00:00\n": None,
        "２０２４-01-01 10:00:00": None,
        "0000-01-01 10:00:00": None,
    }
    formats = dates.ISO_FORMAT, dates.DAY_FIRST_FORMAT, "dd.MM.yyyy"
    parsed = evaluate(lambda value: dates.parse_timestamp(value, formats), cases, TEXT)
    assert parsed == list(cases.values())


def test_timestamp_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="needs yyyy, MM and dd"):
        dates.parse_timestamp(F.col(VALUE_COLUMN), ["HH:mm"])


def test_week_parts_match_python_at_year_boundaries(evaluate):
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in range(2010, 2025)
        for n in range(-4, 5)
    ]
    parts = evaluate(lambda day: F.array(*dates.week_parts(day).values()), days, DATE)
    assert parts == [[day.weekday(), day.isocalendar().week] for day in days]


def test_full_days_between_ignores_date_boundaries_and_dst(evaluate):
    start = dates.timestamp_ntz_literal(tables.DST_GAP_TIMESTAMP)
    end_times = [
        tables.DST_GAP_TIMESTAMP + timedelta(hours=hours)
        for hours in (0, 23.99, 24, 71, 24_000)
    ]
    days = evaluate(
        lambda end: dates.full_days_between(start, end), end_times, TIMESTAMP_NTZ
    )
    assert days == [0, 0, 1, 2, 1000]


def test_seasonality_features_are_exact_for_june_and_december(evaluate):
    def build_features(month):
        return F.array(
            *dates.trend_and_seasonality_features(F.lit(2020), month).values()
        )

    assert evaluate(build_features, [6, 12], INT) == [
        [2020 + 5 / 12, 0, -1],
        [2020 + 11 / 12, 0, 1],
    ]
