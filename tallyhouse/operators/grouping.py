"""Aggregation on high-cardinality keys, with per-task memory independent of table size.

A plain aggregation holds every group of an input split, and later of a shuffle partition, in one
hash table. Both are sized in compressed bytes, so that table can be many times as large as either.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frequent import frequent_values

ROWS_PER_TASK = 2**18

_MAX_HOT_KEYS = 1000
_MAX_TRACKED_KEYS = 10_000


def repartition_and_aggregate(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition by key and apply ``aggregate``, which must never combine different keys.

    The partition count scales with the row count. Hot keys are aggregated separately, without
    repartitioning, to avoid skew. ``df`` is scanned several times and should be materialized.
    """
    row_count = df.count()
    if row_count <= ROWS_PER_TASK:
        return aggregate(df)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    key_hash = F.xxhash64(*group_keys)
    skew_threshold = row_count / min(4 * num_partitions, _MAX_HOT_KEYS)
    hashes = df.select(key_hash.alias("digest"))
    top_hashes = frequent_values(
        hashes, F.col("digest"), _MAX_HOT_KEYS, _MAX_TRACKED_KEYS
    ).collect()
    hot_hashes = [item for item, count, _ in top_hashes if count > skew_threshold]
    if not hot_hashes:
        return aggregate(df.repartition(num_partitions, *group_keys))
    non_skewed_df = df.filter(~key_hash.isin(hot_hashes)).repartition(
        num_partitions, *group_keys
    )
    return aggregate(non_skewed_df).unionByName(
        aggregate(df.filter(key_hash.isin(hot_hashes)))
    )
