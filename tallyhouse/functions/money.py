"""Line totals, order size buckets and currency formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY

# Inclusive upper bounds for small and medium order totals.
SMALL_ORDER_LIMIT = 50
MEDIUM_ORDER_LIMIT = 500


def line_total(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Multiply quantity by unit price without rounding."""
    return F.col(quantity_col) * F.col(unit_price_col)


def round_money(amount: Column) -> Column:
    """Round a double to whole cents, returning null if it overflows the money type.

    The amount is scaled in double arithmetic and then rounded half to even, so 1.015 gives 1.01.
    ``round`` and ``bround`` use the decimal string representation and would both give 1.02.
    """
    cents = F.rint(amount * 100).try_cast("long").try_cast("decimal(18,0)")
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)


def checked_line_total() -> Column:
    """Return the rounded line total, failing the job on null so sums cannot understate revenue."""
    total = line_total()
    error_message = F.format_string("cannot book a line total of %s", total)
    return F.coalesce(round_money(total), F.raise_error(error_message))


def order_size(total: Column) -> Column:
    """Bucket a total as ``Small``, ``Medium`` or ``Large``.

    Upper bounds are inclusive. Non-positive totals return null.
    """
    return (
        F.when(total > MEDIUM_ORDER_LIMIT, "Large")
        .when(total > SMALL_ORDER_LIMIT, "Medium")
        .when(total > 0, "Small")
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss. Returns null for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_text(amount: Column) -> Column:
    """Format a decimal amount as ``1234.50``."""
    return amount.cast("string")


def dollar_text(amount: Column) -> Column:
    """Format a decimal amount as ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_count(count: Column) -> Column:
    """Format a count as ``1,234``."""
    return F.format_number(count, 0)
