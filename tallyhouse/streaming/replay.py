"""Replay stored rows through a streaming job, for backfills or testing against real data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.folders import Folder
from tallyhouse.operators.ranking import number_rows
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.session import FILE_LISTING_SETTINGS, default_settings
from tallyhouse.sources.inbox import Inbox, unpack_archive
from tallyhouse.streaming.runner import StreamChain, StreamRun, read_parquet_stream

DEFAULT_NUM_BATCHES = 3


def replay_table(
    df: DataFrame,
    order_column: str,
    start_job: Callable[[DataFrame, StreamRun], StreamingQuery | StreamChain],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all rows in batches, split into ascending ranges of the numeric ``order_column``.

    ``start_job`` launches the job, which stops after each batch and resumes from its checkpoint.
    """
    spark = df.sparkSession
    work_dir = Folder(spark, create_scratch_dir(spark, "replay"))
    staging_dir = work_dir / "waiting"
    input_dir = work_dir / "arrived"
    bounds = df.approxQuantile(
        order_column, [i / batches for i in range(1, batches)], 0.01
    )
    batch_number = sum(
        ((F.col(order_column) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    df.withColumn("batch", _format_batch_number(batch_number)).write.partitionBy(
        "batch"
    ).parquet(staging_dir.path)

    run = StreamRun((work_dir / "progress").path)
    for name in staging_dir.subfolders():
        (staging_dir / name).move_to(input_dir / name.replace("=", "-"))
        start_job(
            read_parquet_stream(spark, input_dir.path, df.schema), run
        ).awaitTermination()


def replay_files(
    files: DataFrame,
    start_job: Callable[[Inbox, StreamRun], StreamingQuery | StreamChain],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``(file_name, content)`` rows as files in name order. See :func:`replay_table`."""
    work_dir = create_scratch_dir(files.sparkSession, "replay")
    run = StreamRun(f"{work_dir}/progress")
    numbered_files, num_files = number_rows(
        files.select("file_name"), ["file_name"], "place"
    )
    by_batch = numbered_files.groupBy(
        F.ceil(F.col("place") * batches / max(num_files, 1))
    )
    for _, first, last in sorted(
        by_batch.agg(F.min("file_name"), F.max("file_name")).collect()
    ):
        batch_files = files.filter(F.col("file_name").between(first, last))
        inbox = unpack_archive(batch_files, f"{work_dir}/arrived")
        with default_settings(files.sparkSession, FILE_LISTING_SETTINGS):
            start_job(inbox, run).awaitTermination()


def _format_batch_number(batch_number: Column) -> Column:
    """Zero-pad a batch number so that string order matches numeric order."""
    return F.lpad(batch_number.cast("string"), 6, "0")
