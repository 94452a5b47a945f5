"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.folders import Folder
from tallyhouse.session import is_local_mode


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without it, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return get_shared_folder(spark).child_until_exit(label).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    return _round_trip_parquet(spark, df, f"{create_scratch_dir(spark, 'table')}/rows")


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block. ``spark`` reads the data back."""
    spark = spark or df.sparkSession
    with get_shared_folder(spark).temporary_child() as temp_dir:
        yield _round_trip_parquet(spark, df, temp_dir.path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _round_trip_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
