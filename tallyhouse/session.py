"""Spark session configuration and utilities."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Cap listing parallelism: by default, a stream launches one task per new file to check it exists.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

SETTINGS = {
    **FILE_LISTING_SETTINGS,
    # AQE sizes partitions at runtime and handles skew that remains after salting hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single load overflows the default codegen cache, and streaming reruns the same stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. Sizing is left to ``settings`` or the cluster."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write continues in the background.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
