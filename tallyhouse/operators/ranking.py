"""Row numbering, ranking and totals that avoid moving a whole table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.scratch import checkpoint

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort, splitting ties by source partition id to avoid skew."""
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    return (
        with_origin.repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> NumberedRows:
    """Sort ascending by ``order_by`` and add consecutive 1-based row numbers as ``output_column``.

    Each range partition is sorted and numbered independently, then offset by the row counts of the
    preceding partitions. The partitions are checkpointed first because Spark resamples the range
    boundaries every time the plan runs.
    """
    row_id = F.monotonically_increasing_id()
    sorted_df = checkpoint(
        range_partition_and_sort(df, order_by).withColumn("_slot", row_id)
    )
    partition_id = F.shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col("_slot").bitwiseAND(2**_ROW_OFFSET_BITS - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")[partition_id]
    return NumberedRows(
        sorted_df.select((start + row_offset).alias(output_column), *df.columns),
        sum(sizes.values()),
    )


def top_n(
    df: DataFrame, n: int, metric: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per group by ``metric``, with their rank in ``place``.

    Ties are broken by ascending ``label``. With or without groups, each task emits only its local
    top ``n`` rows.
    """
    order_by = [F.desc(metric), F.asc(label)]
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.select(*by, rank.alias("place"), label, metric).filter(
            F.col("place") <= n
        )
    entry = F.struct((-F.col(metric)).alias("_rank"), label, metric)
    top_entries = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("place"), f"col.{label}", f"col.{metric}"
    )


def group_total(df: DataFrame, metric: str, by: Sequence[str] = ()) -> Column:
    """Return the per-group or overall sum of ``metric``, for use in a projection of ``df``.

    Group totals use a window, so ``df`` should already be aggregated to a few rows per group.
    """
    if by:
        return F.sum(metric).over(Window.partitionBy(*by))
    return df.agg(F.sum(metric)).scalar()
