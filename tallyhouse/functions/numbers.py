"""Validation and safe casts for numeric values read from spreadsheets.

Spark orders NaN above infinity, so an upper bound excludes both. Plain comparisons are used
because, unlike ``isnan``, they can be pushed down to a Parquet scan.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def fits_in_bigint(value: Column) -> Column:
    """Check whether the integer part of a double fits in a bigint."""
    return (value >= -(2.0**63)) & (value < 2.0**63)


def truncated(value: Column) -> Column:
    """Truncate a double toward zero to a bigint, returning null if it is NaN or out of range."""
    return F.when(fits_in_bigint(value), value.cast("long"))
