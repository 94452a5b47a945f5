"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts are processed in slices of about this size, regardless of Spark's batch size.
SLICE_BYTES = 4 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_BATCH = 3


class CachedBroadcast:
    """A broadcast value that is deserialized once per worker, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Any, is_pickled: bool = False):
        pickled = value if is_pickled else cloudpickle.dumps(value)
        self._broadcast = spark.sparkContext.broadcast({"pickled": pickled})

    def release(self) -> None:
        """Destroy the broadcast. Tasks must not access the value afterwards."""
        self._broadcast.destroy()

    @property
    def value(self) -> Any:
        """This worker's copy of the value, deserialized on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            # This worker is starting a new step, so first release memory left by earlier ones.
            gc.collect()
            pa.system_memory_pool().release_unused()
            cache["value"] = cloudpickle.loads(cache["pickled"])
            del cache["pickled"]
        return cache["value"]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``SLICE_BYTES`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for bounds in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(*bounds)
        # Arrow's pool would otherwise retain freed memory, and workers are reused across tasks.
        pa.default_memory_pool().release_unused()


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the first column of each batch in slices of about ``SLICE_BYTES``."""
    for batch in batches:
        yield from (
            batch.column(0)[text_slice]
            for text_slice in iter_text_slices(batch.column(0))
        )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time.

    A task holds several off-heap copies of each batch. So unless the session already sets a byte
    limit for Arrow batches, this sets it to a few slices for the rest of the session.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, _SLICES_PER_BATCH * SLICE_BYTES)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text_col)


def make_struct_array(**fields: Any) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ascending ``key`` to about ``target_rows``, never splitting a key."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > target_rows:
            keys = buffer[key].to_numpy()
            stop = np.searchsorted(keys, keys[target_rows - 1], side="right")
            if stop == len(keys):
                break
            yield buffer[:stop]
            buffer = buffer[stop:]
    if buffer:
        yield buffer
