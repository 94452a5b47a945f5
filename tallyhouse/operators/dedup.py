"""Deduplication that keeps the first row by explicit ordering columns rather than file order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grouping import repartition_and_aggregate

ROW_ORDER = ("row_id",)


def build_order_key(order_by: Sequence[str]) -> Column:
    """Build a single sort key from the columns that define a row's position in its batch."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ROW_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key, with any ``aggregates`` over that key's rows appended.

    Null keys compare equal. Partial aggregation leaves one row per key in each task before the
    shuffle, so this is robust to key skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), build_order_key(order_by)).alias(
        "_first"
    )
    grouped = df.groupBy(*keys).agg(
        first_row, *[agg.alias(name) for name, agg in aggregates.items()]
    )
    columns = [
        name if name in keys else F.col("_first")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(*columns, *aggregates)


def deduplicate_rows(df: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Deduplicate on all columns but ``order_by``, keeping the first row and a ``copies`` count."""
    value_columns = [name for name in df.columns if name != order_by]
    agg_exprs = F.min(order_by).alias(order_by), F.count("*").alias("copies")
    grouped = repartition_and_aggregate(
        df, value_columns, lambda rows: rows.groupBy(*value_columns).agg(*agg_exprs)
    )
    return grouped.select(*df.columns, "copies")
