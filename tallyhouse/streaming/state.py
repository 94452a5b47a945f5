"""Stateful streaming helpers for cross-batch deduplication and upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import LONG
from tallyhouse.scratch import staged
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.runner import Batch

BATCHES_PER_COMPACTION = 24


def batch_timestamp() -> Column:
    """Return a timestamp that is constant within a batch, unique to it and stable on retry."""
    return F.current_timestamp()


def aggregate_new_keys(
    stream: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Emit each key once, with ``aggregates`` from the first batch it appears in (update mode).

    ``dropDuplicates`` would pick an arbitrary row from the batch and send all rows of a hot key to
    one task. An aggregation avoids both problems. It emits a key whenever a batch updates it, and
    the key is new if that batch is also its earliest.
    """
    aggregated = (
        stream.withColumn("_batch", batch_timestamp())
        .groupBy(*key)
        .agg(
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    return aggregated.filter("_is_new").drop("_is_new")


def with_new_key_markers(
    stream: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Add a ``_new_key`` marker row for each key seen for the first time (update mode).

    Only rows matching ``condition`` register their key. Data rows bypass the state store, which
    holds only keys. Pass each materialized batch to :func:`get_first_row_per_new_key`.
    """
    markers = aggregate_new_keys(stream.filter(condition), key).withColumn(
        "_new_key", F.lit(True)
    )
    return stream.unionByName(markers, allowMissingColumns=True)


def get_first_row_per_new_key(
    batch_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each new key in a batch from :func:`with_new_key_markers`."""
    is_marker = F.col("_new_key").isNotNull()
    rows = batch_df.filter(~is_marker).drop("_new_key")
    new_keys = batch_df.filter(is_marker).select(*key)
    return lookup(
        deduplicate_by_key(rows, key, order_by),
        new_keys,
        key,
        "left_semi",
        source=new_keys,
    )


def append_batch(
    table: ParquetTable,
    df: DataFrame,
    batch: Batch,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch idempotently, periodically rewriting the whole table with ``compact``."""
    if (batch.number + 1) % BATCHES_PER_COMPACTION:
        table.append(df, batch.load_id)
    else:
        table.replace(compact(table.read().unionByName(df)), batch.load_id)


class UpsertTable:
    """A merge-on-read table with one current row per key, upserted by a single stream.

    Each batch appends new row versions and reads select the latest version per key, so a write
    neither reads nor rewrites existing rows except during periodic compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.key = key
        self._versions = ParquetTable(
            spark, path, StructType(list(schema)).add("batch_no", LONG)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._versions.read()).drop("batch_no")

    def upsert(self, batch: Batch) -> None:
        """Upsert a batch's rows, unless the batch has already been committed."""
        # Always materialize the rows, because evaluating the batch is what updates stream state.
        versioned_df = batch.rows.withColumn("batch_no", F.lit(batch.number))
        with staged(versioned_df, self._versions.spark) as staged_df:
            append_batch(self._versions, staged_df, batch, self._latest)

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in versions.columns if name not in self.key]
        latest_values = [
            F.max_by(name, "batch_no").alias(name) for name in value_columns
        ]
        return versions.groupBy(*self.key).agg(*latest_values).select(*versions.columns)
