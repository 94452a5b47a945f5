"""Cleaning rules that validate, enrich and deduplicate the invoice lines of a raw export.

In order: require a customer and a date; fill missing descriptions from the same stock code; require
positive, non-outlier quantities and prices; require a valid date within the allowed range; and
deduplicate by customer, timestamp and stock code, keeping the first line. The order affects the
result: lines with invalid dates and duplicates still count toward the quartiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    ISO_FORMAT,
    timestamp_ntz_literal,
    invoice_date_parts,
    parse_timestamp,
)
from tallyhouse.functions.money import line_total, order_size, round_money, sum_or_zero
from tallyhouse.functions.numbers import (
    finite_or_null,
    fits_in_bigint,
    is_finite,
    truncated,
)
from tallyhouse.functions.text import clean_text
from tallyhouse.operators.dedup import ROW_ORDER, deduplicate_by_key, build_order_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import (
    IQR_MULTIPLIER,
    IqrFences,
    compute_sequential_fences,
)
from tallyhouse.schemas import TIMESTAMP_NTZ, LINE_KEY, RAW_COLUMNS

UNKNOWN_PRODUCT = "Unknown Product"

# Columns checked for outliers, in order, mapped to their reject reasons.
OUTLIER_REASONS = {"quantity": "quantity_outlier", "unit_price": "price_outlier"}

# Maps each check's reject reason to the stage a line reaches by passing that check.
_STAGE_BY_REJECT_REASON = {
    "missing_key": "has_keys",
    "not_positive": "positive",
    "quantity_outlier": "quantity_fence",
    "price_outlier": "price_fence",
    "invalid_date": "valid_date",
    "out_of_window": "date_window",
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings. Dates from ``earliest`` through ``as_of`` are kept."""

    as_of: datetime | None = None
    earliest: datetime = datetime(2010, 1, 1)
    date_layouts: Sequence[str] = (ISO_FORMAT,)
    fence_width: float = IQR_MULTIPLIER

    def latest(self) -> Column:
        """Return ``as_of``, defaulting to the start time of the query or streaming micro-batch."""
        return timestamp_ntz_literal(self.as_of) if self.as_of else F.localtimestamp()


def require_export_columns(raw: DataFrame) -> None:
    """Raise ``ValueError`` if any of the eight export columns is missing."""
    missing = [name for name in RAW_COLUMNS if name not in raw.columns]
    if missing:
        raise ValueError(f"the export lacks the columns: {', '.join(missing)}")


def has_required_keys() -> Column:
    """Check that a raw line has a valid customer id and a non-null date, parseable or not."""
    return fits_in_bigint(F.col("customer_id")) & F.col("invoice_date").isNotNull()


def is_positive_sale() -> Column:
    """Check that a raw line is a sale rather than a cancellation, gift or correction."""
    price = F.col("unit_price")
    return (F.col("quantity") > 0) & (price > 0) & is_finite(price)


def nullify_non_finite(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and customer ids in the spreadsheet export with null."""
    return raw.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("unit_price", "customer_id")}
    )


def filter_candidate_sales(raw: DataFrame) -> DataFrame:
    """Return the lines used to compute the outlier fences."""
    return raw.filter(has_required_keys() & is_positive_sale())


def compute_outlier_bounds(
    raw: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> list[IqrFences]:
    """Compute IQR fences for quantity, then for unit price with quantity outliers excluded."""
    return compute_sequential_fences(
        filter_candidate_sales(raw), list(OUTLIER_REASONS), multiplier
    )


def build_description_lookup(
    raw: DataFrame, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return each stock code's first description on lines with valid keys, even cancellations."""
    described = raw.filter(has_required_keys()).dropna(
        subset=["stock_code", "description"]
    )
    first_description = F.min_by("description", build_order_key(order_by))
    return described.groupBy("stock_code").agg(first_description.alias("donated"))


def fill_descriptions(raw: DataFrame, order_by: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Fill missing descriptions and record each ``origin``: ``own``, ``donor`` or ``unknown``.

    Only the few lines without a description are joined, so the full export is never shuffled by
    stock code, regardless of catalogue size or key skew.
    """
    has_description = F.col("description").isNotNull()
    described = raw.filter(has_description).withColumn("origin", F.lit("own"))
    description_lookup = build_description_lookup(raw, order_by)
    joined = lookup(
        raw.filter(~has_description), description_lookup, ["stock_code"], "left"
    )
    fill_exprs = {
        "description": F.coalesce("donated", F.lit(UNKNOWN_PRODUCT)),
        "origin": F.when(F.col("donated").isNull(), "unknown").otherwise("donor"),
    }
    return described.unionByName(joined.withColumns(fill_exprs).drop("donated"))


def find_codes_without_description(raw: DataFrame) -> DataFrame:
    """Count the lines whose description cannot be filled, per stock code (including null)."""
    is_missing = F.col("description").isNull()
    code_stats = (
        raw.filter(has_required_keys())
        .groupBy("stock_code")
        .agg(
            F.count_if(is_missing).alias("line_count"),
            F.every(is_missing).alias("no_donor"),
        )
    )
    is_unfillable = F.col("no_donor") | (
        F.col("stock_code").isNull() & (F.col("line_count") > 0)
    )
    return code_stats.filter(is_unfillable).drop("no_donor")


def add_line_totals(raw: DataFrame) -> DataFrame:
    """Add ``total_price``, ``booked_total`` (rounded to cents) and ``order_size`` to each line."""
    total = F.col("total_price")
    with_totals = nullify_non_finite(raw).withColumn("total_price", line_total())
    derived_columns = {
        "booked_total": round_money(total),
        "order_size": order_size(total),
    }
    return with_totals.withColumns(derived_columns)


def add_date_columns(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse ``invoice_date``, and add its ``status`` and calendar columns. No line is dropped."""
    parsed = F.col("parsed_date")
    status = (
        F.when(F.col("invoice_date").isNull(), "missing")
        .when(parsed.isNull(), "invalid")
        .when(parsed < timestamp_ntz_literal(rules.earliest), "too_old")
        .when(parsed > rules.latest(), "future")
        .otherwise("ok")
    )
    columns = {"invoice_date": parsed, "status": status} | invoice_date_parts(parsed)
    return _with_parsed_date(raw, rules).withColumns(columns).drop("parsed_date")


def screen_lines(
    raw: DataFrame, rules: CleaningRules, fences: Sequence[IqrFences] = ()
) -> DataFrame:
    """Add ``parsed_date`` and the first reject ``reason``, which is null for valid lines.

    Each line is validated independently, so this also works on streaming DataFrames.
    """
    reasons = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in _build_validation_checks(rules, fences).items()
    ]
    return _with_parsed_date(raw, rules).withColumn("reason", F.coalesce(*reasons))


def cast_line_types(validated: DataFrame) -> DataFrame:
    """Replace the raw date with ``parsed_date`` and truncate the customer id to an integer."""
    typed = {
        "invoice_date": F.col("parsed_date"),
        "customer_id": truncated(F.col("customer_id")),
    }
    return validated.withColumns(typed).drop("parsed_date")


def clean_lines(
    raw: DataFrame, rules: CleaningRules, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Apply all cleaning rules. The ``order_by`` columns determine which line comes first.

    Extra columns pass through unchanged. Full rows are shuffled only once, for deduplication.
    """
    require_export_columns(raw)
    described = fill_descriptions(raw, order_by).drop("origin")
    valid_lines = _filter_valid_lines(
        described, rules, compute_outlier_bounds(raw, rules.fence_width)
    )
    return deduplicate_by_key(valid_lines, LINE_KEY, order_by).withColumns(
        {
            "description": clean_text(F.col("description")),
            "total_price": line_total(),
            **invoice_date_parts(F.col("invoice_date")),
            "order_size": order_size(line_total()),
        }
    )


def get_rejected_lines(
    raw: DataFrame, rules: CleaningRules, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return the raw lines that :func:`clean_lines` drops, with their first reject ``reason``."""
    require_export_columns(raw)
    fences = compute_outlier_bounds(raw, rules.fence_width)
    valid_by_key = _filter_valid_lines(raw, rules, fences).groupBy(*LINE_KEY)
    first_positions = valid_by_key.agg(
        F.min(build_order_key(order_by)).alias("kept")
    ).select("kept")
    # Positions are unique, so this join is not skewed even if a third of the lines share one key.
    validated = screen_lines(raw, rules, fences)
    rejected = validated.join(
        first_positions, build_order_key(order_by) == F.col("kept"), "left_anti"
    )
    return rejected.select(
        *raw.columns, F.coalesce("reason", F.lit("duplicate")).alias("reason")
    )


def count_rows_per_stage(
    raw: DataFrame, rules: CleaningRules, order_by: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Count the lines remaining after each cleaning ``stage``.

    ``cleaned`` counts distinct valid lines, and ``written`` counts their distinct keys.
    """
    require_export_columns(raw)
    fences = compute_outlier_bounds(raw, rules.fence_width)
    lines = cast_line_types(
        screen_lines(fill_descriptions(raw, order_by), rules, fences)
    )
    lines = lines.withColumn("description", clean_text(F.col("description")))

    # Null out rejected lines' values so partial aggregation reduces them to one count per reason.
    reason = F.col("reason")
    value_columns = [name for name in raw.columns if name not in order_by]
    masked = [
        F.when(reason.isNull(), F.col(name)).alias(name) for name in value_columns
    ]
    key_counts = (
        lines.groupBy("reason", *masked)
        .count()
        .groupBy("reason", *LINE_KEY)
        .agg(F.sum("count").alias("lines"), F.count("*").alias("versions"))
    )

    counts = {"raw": sum_or_zero("lines")}
    remaining = counts["raw"]
    for reject_reason, stage in _STAGE_BY_REJECT_REASON.items():
        remaining = counts[stage] = remaining - sum_or_zero(
            F.when(reason == reject_reason, F.col("lines"))
        )
    counts["cleaned"] = sum_or_zero(F.when(reason.isNull(), F.col("versions")))
    counts["written"] = F.count_if(reason.isNull())
    totals = key_counts.agg(*[count.alias(stage) for stage, count in counts.items()])
    return totals.unpivot([], list(counts), "stage", "row_count")


def _build_validation_checks(
    rules: CleaningRules, fences: Sequence[IqrFences]
) -> dict[str, Column]:
    """Return the validation predicates in order, keyed by reject reason. Null counts as failure."""
    parsed = F.col("parsed_date")
    return {
        "missing_key": has_required_keys(),
        "not_positive": is_positive_sale(),
        **{OUTLIER_REASONS[fence.column]: fence.contains() for fence in fences},
        "invalid_date": parsed.isNotNull(),
        "out_of_window": parsed.between(
            timestamp_ntz_literal(rules.earliest), rules.latest()
        ),
    }


def _filter_valid_lines(
    raw: DataFrame, rules: CleaningRules, fences: Sequence[IqrFences]
) -> DataFrame:
    is_valid = reduce(and_, _build_validation_checks(rules, fences).values())
    return cast_line_types(_with_parsed_date(raw, rules).filter(is_valid))


def _with_parsed_date(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    if raw.schema["invoice_date"].dataType == TIMESTAMP_NTZ:
        return raw.withColumn("parsed_date", F.col("invoice_date"))
    parsed = parse_timestamp(F.col("invoice_date"), rules.date_layouts)
    # Without explode, the optimizer would inline this into each filter and parse four times.
    return raw.withColumn("parsed_date", F.explode(F.array(parsed)))
