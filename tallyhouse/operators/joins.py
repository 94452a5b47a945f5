"""Dimension lookup joins that handle skewed join keys.

Adaptive Query Execution (AQE) splits a skewed join only in some plans: not when the other side
comes directly from an aggregation, and not when a downstream step reuses the partitioning. Hot
keys are therefore salted here whenever the dimension is too large to broadcast.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frequent import frequent_values
from tallyhouse.schemas import TEXT
from tallyhouse.scratch import materialize

# Maximum number of keys to salt. Any remaining key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_TRACKED_KEYS = 10_000


class Lookup(NamedTuple):
    """The dimension, join key and join type for a single :func:`lookup`."""

    members: DataFrame
    key: Sequence[str]
    how: str = "inner"


def lookup(
    rows: DataFrame,
    dim_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a dimension (inner, left, semi or anti), null-safe on string keys.

    Null is a valid value in a string key, such as a country with no name.

    Hot keys are detected in ``source``. If ``rows`` is expensive to compute, pass its underlying
    stored table as ``source``. This affects only partition balance, never the result.
    """
    return lookup_all(rows, [Lookup(dim_df, key, how)], source)


def lookup_all(
    rows: DataFrame, lookups: Sequence[Lookup], source: DataFrame | None = None
) -> DataFrame:
    """Apply the lookups in order, detecting all their hot keys in one pass over ``source``."""
    large_lookups = {
        index: spec
        for index, spec in enumerate(lookups)
        if not fits_broadcast(spec.members)
    }
    digests = {
        index: _hash_join_key(spec, index, len(lookups))
        for index, spec in large_lookups.items()
    }
    all_salt_counts = (
        _compute_salt_counts(source or rows, list(digests.values()))
        if large_lookups
        else {}
    )
    for index, (dim_df, key, how) in enumerate(lookups):
        salt_counts = {
            digest: count
            for digest, count in all_salt_counts.items()
            if digest % len(lookups) == index
        }
        if salt_counts:
            rows = _salted_join(rows, lookups[index], digests[index], salt_counts)
        else:
            rows = _join(rows, dim_df, key, how)
    return rows


def find_orphan_ids(rows: DataFrame, dim_df: DataFrame, id_column: str) -> DataFrame:
    """Return the IDs in ``rows`` missing from ``dim_df``, materialized so their size is known.

    Orphan IDs are usually few enough to broadcast even when the dimension is not. Joining on them
    instead shows which rows have a match, while shuffling only distinct IDs rather than full rows.
    """
    return materialize(
        rows.select(id_column).distinct().join(dim_df, id_column, "left_anti")
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _join(
    rows: DataFrame, dim_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_member_{name}" for name in key}
    conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if dim_df.schema[name].dataType == TEXT
            else F.col(name) == F.col(alias)
        )
        for name, alias in aliases.items()
    ]
    return rows.join(dim_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salted_join(
    rows: DataFrame, spec: Lookup, digest: Column, salt_counts: dict[int, int]
) -> DataFrame:
    salt_count_map = F.expr(
        f"map({', '.join(f'{hot_digest}L, {count}' for hot_digest, count in salt_counts.items())})"
    )
    count = F.when(digest.isin(*salt_counts), salt_count_map[digest]).otherwise(1)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % count)
    replicated_df = spec.members.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), count - 1))
    )
    return _join(salted_df, replicated_df, [*spec.key, "_salt"], spec.how).drop("_salt")


def _hash_join_key(spec: Lookup, index: int, num_lookups: int) -> Column:
    """Hash the join key so that the result modulo ``num_lookups`` is the lookup's index."""
    # Equal numbers of different types hash differently, so cast both sides to the dimension's type.
    key_cols = [
        F.col(name).try_cast(spec.members.schema[name].dataType) for name in spec.key
    ]
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 8) * num_lookups + index


def _compute_salt_counts(rows: DataFrame, digests: Sequence[Column]) -> dict[int, int]:
    """Map the digest of each key that needs salting to its number of salt buckets.

    Each bucket is sized to about a quarter of an average shuffle partition.
    """
    num_lookups = len(digests)
    num_buckets = (
        4
        * num_lookups
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    keys_df = rows.select(F.explode(F.array(*digests)).alias("key"))
    frequent_df = frequent_values(
        keys_df,
        F.col("key"),
        num_lookups * _MAX_HOT_KEYS,
        num_lookups * _MAX_TRACKED_KEYS,
    )
    salt_counts = {
        key: math.ceil(num_buckets * frequency / total)
        for key, frequency, total in frequent_df.collect()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}
