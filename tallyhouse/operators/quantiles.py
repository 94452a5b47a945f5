"""Quantiles and interquartile range (IQR) fences for outlier detection."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import DOUBLE, LONG, TEXT, build_schema
from tallyhouse.scratch import cached
from tallyhouse.session import create_small_dataframe

# Values more than this many interquartile ranges outside the quartiles are outliers.
IQR_MULTIPLIER = 1.5

# The initial histogram has at most 65,537 log-scale buckets, each 0.1% wide, covering +/- e ** 32.
_BUCKETS_PER_LOG_UNIT = 1024
_MAX_LOG = 32
_BUCKETS_PER_REFINEMENT = 4096

_FENCES_SCHEMA = build_schema(
    column_name=TEXT,
    row_count=LONG,
    q1=DOUBLE,
    q3=DOUBLE,
    lower_fence=DOUBLE,
    upper_fence=DOUBLE,
)


@dataclass(frozen=True)
class IqrFences:
    """A column's quartiles and outlier bounds, which are all None for empty input."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None
    row_count: int | None = None

    @classmethod
    def around(
        cls,
        column: str,
        quartiles: Sequence[float],
        multiplier: float,
        row_count: int | None = None,
    ) -> IqrFences:
        """Create fences at ``multiplier`` times the IQR below Q1 and above Q3."""
        if not quartiles:
            return cls(column, row_count=row_count)
        q1, q3 = quartiles
        return cls(
            column,
            q1,
            q3,
            q1 - multiplier * (q3 - q1),
            q3 + multiplier * (q3 - q1),
            row_count,
        )

    def figures(self) -> dict[str, float | None]:
        """Return the quartiles and fences, keyed by report column name."""
        return {
            "q1": self.q1,
            "q3": self.q3,
            "lower_fence": self.lower,
            "upper_fence": self.upper,
        }

    def contains(self) -> Column:
        """Return a predicate that is true for values within the fences, inclusive."""
        if self.lower is None:
            return F.lit(False)
        return F.col(self.column).between(self.lower, self.upper)


def build_fence_table(spark: SparkSession, fences: Iterable[IqrFences]) -> DataFrame:
    """Build a DataFrame with one row for each column's fences."""
    rows = [
        (fence.column, fence.row_count, *fence.figures().values()) for fence in fences
    ]
    return create_small_dataframe(spark, rows, _FENCES_SCHEMA)


def compute_sequential_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> list[IqrFences]:
    """Compute exact fences for each column in order, excluding outliers in earlier columns.

    The input is scanned once to count each combination of values; later steps use those counts.
    """
    fences = []
    with cached(df.groupBy(*columns).agg(F.count("*").alias("weight"))) as counts:
        for column in columns:
            row_count, quartiles = compute_exact_quantiles(
                counts, column, "weight", (0.25, 0.75)
            )
            fences.append(IqrFences.around(column, quartiles, multiplier, row_count))
            counts = counts.filter(fences[-1].contains())
    return fences


def remove_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep only the rows within all fences from :func:`compute_sequential_fences`."""
    for fences in compute_sequential_fences(df, columns, multiplier):
        df = df.filter(fences.contains())
    return df


def estimate_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Approximate each column's fences independently, with an exact count of its ``outliers``."""
    estimates = df.approxQuantile(list(columns), [0.25, 0.75], relative_error)
    fences = [
        IqrFences.around(name, quartiles, multiplier)
        for name, quartiles in zip(columns, estimates)
    ]
    column_stats = [
        F.struct(
            F.lit(fence.column).alias("column_name"),
            F.count(fence.column).alias("row_count"),
            *[
                F.lit(value).cast(DOUBLE).alias(name)
                for name, value in fence.figures().items()
            ],
            F.count_if(~fence.contains()).alias("outliers"),
        )
        for fence in fences
    ]
    return df.agg(F.array(*column_stats).alias("tallies")).select(F.inline("tallies"))


def compute_exact_quantiles(
    df: DataFrame, column: str, weight_column: str, probabilities: Sequence[float]
) -> tuple[int, list[float]]:
    """Return the total weight and linearly interpolated quantiles of a column of finite numbers.

    ``percentile`` would collect every distinct value in one task. Instead, a bounded-size histogram
    locates the bucket containing each target position, and that bucket is refined until it holds a
    single value. For prices and quantities the initial histogram is nearly always fine enough.
    """
    value = F.col("value")
    values = df.select(
        F.col(column).cast("double").alias("value"),
        F.col(weight_column).alias("weight"),
    )
    values = values.filter(value.isNotNull())
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(_MAX_LOG))
    buckets = _build_histogram(
        values, F.signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT
    )
    total_weight = sum(bucket.weight for bucket in buckets)
    if not total_weight:
        return 0, []

    ranks = [probability * (total_weight - 1) for probability in probabilities]
    positions = {
        round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)
    }
    values_by_position = _get_values_at_positions(values, buckets, positions, start=0)
    quantiles = []
    for rank in ranks:
        lower = values_by_position[math.floor(rank)]
        upper = values_by_position[math.ceil(rank)]
        quantiles.append(lower + (upper - lower) * (rank - math.floor(rank)))
    return total_weight, quantiles


def _build_histogram(values: DataFrame, bucket_expr: Column) -> list[Row]:
    buckets = values.groupBy(F.floor(bucket_expr)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("weight"),
    )
    return sorted(buckets.select("low", "high", "weight").collect())


def _get_values_at_positions(
    values: DataFrame, buckets: list[Row], positions: set[int], start: int
) -> dict[int, float]:
    """Return the value at each position in sort order, where ``buckets`` begin at ``start``."""
    values_by_position = {}
    for low, high, weight in buckets:
        bucket_positions = {pos for pos in positions if start <= pos < start + weight}
        if low == high:
            values_by_position |= dict.fromkeys(bucket_positions, low)
        elif bucket_positions:
            bucket_values = values.filter(F.col("value").between(low, high))
            sub_buckets = _build_histogram(
                bucket_values,
                (F.col("value") - low) / (high - low) * _BUCKETS_PER_REFINEMENT,
            )
            values_by_position |= _get_values_at_positions(
                values, sub_buckets, bucket_positions, start
            )
        start += weight
    return values_by_position
