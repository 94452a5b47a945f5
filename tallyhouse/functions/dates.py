"""Timestamp parsing and derived calendar columns. All timestamps are timezone-naive."""

import math
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import TIMESTAMP_NTZ

ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"

_FORMAT_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")


def _to_iso_string(text: Column, fmt: str) -> Column:
    """Convert the text to ISO format if it fully matches ``fmt``; otherwise return null."""
    fields = _FORMAT_FIELD_PATTERN.findall(fmt)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"a date layout needs yyyy, MM and dd: {fmt!r}")

    def to_capture_group(match: re.Match) -> str:
        return r"((?!0000)\d{4})" if match[0] == "yyyy" else r"(\d\d)"

    def to_backreference(match: re.Match) -> str:
        return f"${fields.index(match[0]) + 1}" if match[0] in fields else "00"

    pattern = rf"\A{_FORMAT_FIELD_PATTERN.sub(to_capture_group, re.escape(fmt))}\z"
    iso_text = F.regexp_replace(
        text, pattern, _FORMAT_FIELD_PATTERN.sub(to_backreference, ISO_FORMAT)
    )
    return F.when(text.rlike(pattern), text if fmt == ISO_FORMAT else iso_text)


def parse_timestamp(text: Column, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse text as a timezone-naive timestamp using the first matching format, or return null.

    Formats support ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``. Fields must be zero-padded
    and the timestamp must be valid. ``try_to_timestamp`` is unsuitable because it uses the session
    time zone, which shifts timestamps that fall in a daylight saving time gap.
    """
    return F.coalesce(*[_to_iso_string(text, fmt) for fmt in formats]).try_cast(
        TIMESTAMP_NTZ
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timezone-naive timestamp literal; plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def date_parts(timestamp: Column, prefix: str = "") -> dict[str, Column]:
    """Return the year, month and day, keyed by column name."""
    return {
        f"{prefix}year": F.year(timestamp),
        f"{prefix}month": F.month(timestamp),
        f"{prefix}day": F.dayofmonth(timestamp),
    }


def week_parts(timestamp: Column) -> dict[str, Column]:
    """Return the day of the week (Monday is 0) and ISO week, keyed by column name."""
    return {
        "day_of_week": F.weekday(timestamp),
        "week_of_year": F.weekofyear(timestamp),
    }


def invoice_date_parts(timestamp: Column) -> dict[str, Column]:
    """Return the five calendar columns for a cleaned line item."""
    return date_parts(timestamp, "invoice_") | week_parts(timestamp)


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of the month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date_col.cast("string"), "-", 2)


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between timestamps; ``datediff`` would count date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def trend_and_seasonality_features(year: Column, month: Column) -> dict[str, Column]:
    """Return a linear trend and a cyclical encoding of the month, keyed by column name.

    The encoding is rounded to 12 decimal places so that months with the same sine get identical
    values and a model cannot fit floating-point noise.
    """
    angle = 2 * math.pi * month / 12
    return {
        "fractional_year": year + (month - 1) / 12,
        "month_sin": F.round(F.sin(angle), 12),
        "month_cos": F.round(F.cos(angle), 12),
    }
