"""Run streaming queries that process each micro-batch as a batch job via ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder
from tallyhouse.session import default_settings
from tallyhouse.sources.tables import ParquetTable

# Lines can arrive arbitrarily late, so state is never evicted. RocksDB keeps it off-heap, and
# changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RewrittenSource(RuntimeError):
    """A table that a stream follows was rewritten, so all its rows would arrive a second time."""


class Batch(NamedTuple):
    """One micro-batch of stream output. It keeps the same ID when retried after a failure."""

    rows: DataFrame
    number: int
    load_id: str


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.
    In both cases, restarting with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[Batch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. ``handler`` must be idempotent because batches can be retried."""
        spark = stream.sparkSession

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id:09d}"))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        # The query copies the session configuration at startup.
        with default_settings(spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start(checkpointLocation=self.checkpoint)

    def start_stateful(
        self,
        stream: DataFrame,
        mode: str,
        table: ParquetTable,
        write_batch: Callable[[DataFrame, str], object],
    ) -> StreamingQuery:
        """Start a stateful query. ``write_batch`` writes a batch to ``table`` under a load ID."""

        def handle_batch(batch: Batch) -> None:
            if table.has_load(batch.load_id):
                # The batch is already written, but it must still be evaluated to update the state.
                batch.rows.write.format("noop").mode("append").save()
            else:
                write_batch(batch.rows, batch.load_id)

        return self.start(stream, handle_batch, mode)

    def start_following(
        self,
        source: ParquetTable,
        stream: DataFrame,
        handler: Callable[[Batch], object],
    ) -> StreamingQuery:
        """Start a query over a table's appended rows, failing if the table is rewritten."""
        generation_dir = Folder(source.spark, self.checkpoint) / "source_generation"

        def check_source_generation() -> None:
            generation = source.generation() or "original"
            if not generation_dir.subfolders():
                (generation_dir / generation).mark("_seen")
            if generation_dir.subfolders() != [generation]:
                raise RewrittenSource(
                    f"{source.folder.path} was rewritten by an upsert or a repair; start this"
                    " stream afresh, with a new checkpoint and a new output"
                )

        def handle_batch(batch: Batch) -> None:
            check_source_generation()
            handler(batch)

        check_source_generation()
        return self.start(stream, handle_batch)


class StreamChain:
    """A chain of streaming queries managed as one, each reading the previous query's output.

    Queries run concurrently if a trigger interval is set, and sequentially otherwise.
    """

    def __init__(self, run: StreamRun, **steps: Callable[[StreamRun], StreamingQuery]):
        self._waiting = (
            start_query(replace(run, checkpoint=f"{run.checkpoint}/{name}"))
            for name, start_query in steps.items()
        )
        self._started = list(islice(self._waiting, None if run.interval else 1))

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while self._started:
                if all([query.awaitTermination(1) for query in self._started]):
                    self._started = list(islice(self._waiting, 1))
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until every running query has processed all available data."""
        for query in self._started:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all running queries."""
        for query in self._started:
            query.stop()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a streaming DataFrame."""
    # Raise maxFileAge so that Spark does not skip new files with old modification times.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(path, recursiveFileLookup=True)
