"""Join blocks of documents to a large lookup table on a high volume of short keys.

With one row per key, row overhead would far exceed the key size. Instead, each block requests its
distinct keys, and requests and responses are shuffled as one packed row per block and hash bucket.
There are no hot keys, since each key appears at most once per block, and the number of buckets
scales with the number of keys.

Each key maps to a result *slot*. Values that share a slot are summed before being shuffled back.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import SLICE_BYTES, make_struct_array
from tallyhouse.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    raw_bytes,
    value_hashes,
)

REQUEST_SCHEMA = (
    "block long,"
    " asked struct<size: long, slot_count: long, keys: binary, lengths: binary, slots: binary>"
)

_KEYS_PER_BUCKET = 2**19
_PACKET_SCHEMA = "bucket long, keys binary, lengths binary, payload binary"

Materializer = Callable[[DataFrame], DataFrame]


def enumerate_blocks(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each of this task's blocks with an id that is unique across partitions."""
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


def build_lookup_request(
    batch: pa.RecordBatch,
    block_id: int,
    keys: pa.Array,
    slots: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Append the ``REQUEST_SCHEMA`` columns to a block, packing all keys into its first row.

    ``slots`` must be non-decreasing. By default, the nth key maps to the nth slot.
    """
    data, offsets = raw_bytes(keys)
    slots = np.arange(len(keys)) if slots is None else slots
    bounds = np.array([0, len(keys)])
    request = make_struct_array(
        size=[len(keys)],
        slot_count=[int(slots.max(initial=-1)) + 1],
        keys=[data.tobytes()],
        lengths=_encode_varints(np.diff(offsets), bounds),
        slots=_delta_encode(slots, bounds),
    )
    return with_block_value(
        batch.append_column("block", pa.repeat(block_id, len(batch))), "asked", request
    )


def with_block_value(
    batch: pa.RecordBatch, name: str, value: pa.Array
) -> pa.RecordBatch:
    """Add a block-level column, with ``value`` in the first row and null in the others."""
    return batch.append_column(
        name, pa.concat_arrays([value, pa.nulls(len(batch) - 1, value.type)])
    )


def build_sum_slots(
    keys: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Assign slots for a lookup that only needs the sum over each run of keys.

    Returns the distinct keys, their slots, and the packed slots to sum for each run. Each repeated
    key gets its own slot, and the remaining keys of a run share one.
    """
    encoded = keys.dictionary_encode()
    num_runs = len(offsets) - 1
    codes = encoded.indices.to_numpy()
    is_repeated = np.bincount(codes) > 1
    is_term = is_repeated[codes]
    singleton_indices = np.flatnonzero(~is_term)
    repeated_codes = np.flatnonzero(is_repeated)
    run_ids = offsets_to_run_ids(offsets)[singleton_indices]
    is_term[singleton_indices[np.diff(run_ids, prepend=-1) > 0]] = True

    order = np.append(codes[singleton_indices], repeated_codes)
    slots = np.append(run_ids, num_runs + np.arange(len(repeated_codes)))
    slot_by_code = np.empty(len(order), np.int32)
    term_indices = np.flatnonzero(is_term)
    slot_by_code[order] = slots
    terms = to_binary_array(
        slot_by_code[codes[term_indices]], np.searchsorted(term_indices, offsets)
    )
    return encoded.dictionary.take(order), slots, terms


def resolve_lookup_requests(
    requests_df: DataFrame,
    lookup_df: DataFrame,
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each block's keys, then apply ``finalize`` to the block and its results.

    ``requests_df`` holds materialized :func:`build_lookup_request` rows. ``lookup_df`` has a unique
    ``key`` column followed by numeric columns. The results have one row of doubles per slot, with
    those columns summed over the slot's keys. Unmatched keys contribute zeros.
    """
    value_cols = lookup_df.columns[1:]
    lookup_df = lookup_df.select(
        "key", *[F.col(name).cast("double") for name in value_cols]
    )
    num_buckets = _bucket_count(requests_df, lookup_df.count())

    def partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            packets, order, bounds = _build_packets(_keys(block), num_buckets)
            slots = _delta_encode(_delta_decode(block["slots"])[0][order], bounds)
            packets = packets.append_column("payload", slots)
            yield packets.append_column(
                "block", pa.repeat(block["block"][0], len(packets))
            )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            values = np.stack([batch[name].to_numpy() for name in value_cols], axis=1)
            yield _build_payload_packets(batch["key"], values, num_buckets)

    def join_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
        slots, offsets = _delta_decode(requests["payload"])
        values = _numbers(entries["payload"], np.float64)[0].reshape(
            -1, len(value_cols)
        )
        entry_indices = (
            pc.index_in(_keys(requests), _keys(entries)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(entry_indices >= 0)
        slots = slots[matched]
        offsets = np.searchsorted(matched, offsets)
        is_start = np.diff(slots, prepend=-1, append=-1) != 0
        is_start[offsets] = True
        starts, values = np.flatnonzero(is_start[:-1]), values.take(
            entry_indices[matched], axis=0
        )
        sums = np.stack(
            [np.add.reduceat(column, starts) for column in values.T], axis=1
        )
        offsets = np.searchsorted(starts, offsets)
        responses = {
            "block": requests["block"],
            "source": requests["bucket"],
            "slots": _delta_encode(slots[starts], offsets),
            "sums": to_binary_array(sums.ravel(), offsets * len(value_cols)),
        }
        return pa.table(responses)

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        # Sort the responses so that floating-point sums do not depend on arrival order.
        responses = responses.sort_by("source")
        num_slots = pc.sum(block["slot_count"]).as_py()
        slots = _delta_decode(responses["slots"])[0]
        sums = _numbers(responses["sums"], np.float64)[0].reshape(-1, len(value_cols))
        results = [np.bincount(slots, column, num_slots) for column in sums.T]
        return finalize(block, np.stack(results, axis=1, dtype=np.float64))

    requests = requests_df.filter(F.col("asked.size") > 0).select("block", "asked.*")
    requests = requests.mapInArrow(
        partition_requests, f"{_PACKET_SCHEMA}, block long"
    ).groupBy("bucket")
    entries = lookup_df.mapInArrow(partition_entries, _PACKET_SCHEMA).groupBy("bucket")
    response_schema = "block long, source long, slots binary, sums binary"
    responses = (
        requests.cogroup(entries)
        .applyInArrow(join_bucket, response_schema)
        .groupBy("block")
    )
    blocks = requests_df.select("*", "asked.slot_count").drop("asked").groupBy("block")
    return blocks.cogroup(responses).applyInArrow(merge_responses, schema)


def lookup_join(
    df: DataFrame,
    key_fns: Mapping[str, Callable[[pa.RecordBatch], pa.Array]],
    lookup_df: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Add the values that :func:`resolve_lookup_requests` finds for each join key in ``key_fns``.

    New columns are named ``<key>_<column>``, e.g. ``suffix_count`` for the ``count`` of ``suffix``.
    Each block is serialized into a single intermediate row, which ``materialize`` stores.
    """
    value_cols = lookup_df.columns[1:]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate_blocks(_coalesce_batches(batches)):
            encoded = pa.concat_arrays(
                [key_fn(batch) for key_fn in key_fns.values()]
            ).dictionary_encode()
            for key, codes in zip(
                key_fns, np.split(encoded.indices.to_numpy(), len(key_fns))
            ):
                batch = batch.append_column(key, pa.array(codes))
            yield build_lookup_request(
                pa.record_batch({"rows": [_serialize_rows(batch)]}),
                block_id,
                encoded.dictionary,
            )

    def append_results(block: pa.Table, results: np.ndarray) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        table = pa.ipc.open_stream(block["rows"][0].as_py(), options=options).read_all()
        joined = table.select(range(table.num_columns - len(key_fns)))
        for key, codes in zip(key_fns, table.columns[joined.num_columns :]):
            for name, column in zip(
                value_cols, results.take(codes.to_numpy(), axis=0).T
            ):
                joined = joined.append_column(f"{key}_{name}", pa.array(column))
        return joined

    added_schema = ", ".join(
        f"{key}_{name} double" for key in key_fns for name in value_cols
    )
    requests_df = materialize(
        df.mapInArrow(build_requests, f"rows binary, {REQUEST_SCHEMA}")
    )
    return resolve_lookup_requests(
        requests_df, lookup_df, append_results, f"{df.schema.toDDL()}, {added_schema}"
    )


def aggregate_key_counts(requests_df: DataFrame, counts_col: str) -> DataFrame:
    """Return each requested ``key`` with its total ``count`` across all blocks.

    ``requests_df`` holds materialized :func:`build_lookup_request` rows. ``counts_col`` names a
    column added by :func:`with_block_value` that holds one 32-bit integer per key in the block.
    """
    num_buckets = _bucket_count(requests_df)

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            counts = _numbers(block[counts_col], np.int32)[0]
            yield _build_payload_packets(_keys(block), counts[:, None], num_buckets)

    def sum_counts(bucket: pa.Table) -> pa.Table:
        keys = _keys(bucket).dictionary_encode()
        counts = np.bincount(
            keys.indices.to_numpy(), _numbers(bucket["payload"], np.int32)[0]
        )
        return pa.table({"key": keys.dictionary, "count": counts.astype(np.int64)})

    blocks = requests_df.filter(F.col("asked.size") > 0).select(
        "asked.keys", "asked.lengths", counts_col
    )
    packets = blocks.mapInArrow(partition_counts, _PACKET_SCHEMA)
    return packets.groupBy("bucket").applyInArrow(sum_counts, "key binary, count long")


def _bucket_count(requests_df: DataFrame, num_entries: int = 0) -> int:
    num_keys = num_entries + (requests_df.agg(F.sum("asked.size")).first()[0] or 0)
    parallelism = requests_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_keys / _KEYS_PER_BUCKET), parallelism)


def _build_packets(
    keys: pa.Array, num_buckets: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Hash-partition keys into one packed row per non-empty bucket.

    Returns the rows, the indices that sort the keys by bucket, and the bucket offsets.
    """
    buckets = (value_hashes(keys) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(buckets, kind="stable")
    nonempty_buckets = np.flatnonzero(sizes := np.bincount(buckets))
    bounds = lengths_to_offsets(sizes[nonempty_buckets])
    data, offsets = raw_bytes(keys.take(order))
    columns = {
        "bucket": nonempty_buckets,
        "keys": to_binary_array(data, offsets[bounds]),
        "lengths": _encode_varints(np.diff(offsets), bounds),
    }
    return pa.record_batch(columns), order, bounds


def _build_payload_packets(
    keys: pa.Array, payload: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack keys and their ``payload`` rows into one row per non-empty bucket."""
    packets, order, bounds = _build_packets(keys, num_buckets)
    values = to_binary_array(
        payload.take(order, axis=0).ravel(), bounds * payload.shape[1]
    )
    return packets.append_column("payload", values)


def _keys(packets: pa.Table) -> pa.Array:
    lengths = _decode_varints(packets["lengths"])[0]
    return to_binary_array(
        _numbers(packets["keys"], np.uint8)[0], lengths_to_offsets(lengths)
    )


def _numbers(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(
        column.combine_chunks() if len(column) else pa.array([], pa.binary())
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each run into one binary value: 7 data bits and a continuation bit per byte."""
    data = values.astype(np.uint8) & 127
    positions = np.flatnonzero(values > 127)
    high_bits = values[positions] >> 7
    while len(positions):
        data = np.insert(data, positions, high_bits.astype(np.uint8) | 128)
        offsets = offsets + np.searchsorted(positions, offsets)
        pending = np.flatnonzero(high_bits > 127)
        positions = positions[pending] + pending
        high_bits = high_bits[pending] >> 7
    return to_binary_array(data, offsets)


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _numbers(column, np.uint8)
    continuations = np.flatnonzero(data > 127)
    values = data[data <= 127].astype(np.int64)
    value_indices = continuations - np.arange(len(continuations))
    trailing_bytes = np.searchsorted(
        value_indices, value_indices, side="right"
    ) - np.arange(len(continuations))
    np.add.at(values, value_indices, (data[continuations] & 127) << 7 * trailing_bytes)
    return values, offsets - np.searchsorted(continuations, offsets)


def _delta_encode(slots: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each run of slots, starting from zero. Most deltas fit in one byte."""
    deltas = np.diff(slots, prepend=0)
    starts = offsets[offsets < len(slots)]
    deltas[starts] = slots[starts]
    return _encode_varints(deltas, offsets)


def _delta_decode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = _decode_varints(column)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch)))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``SLICE_BYTES``, so that each packet holds many keys."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= SLICE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
