"""Test the packed join against in-memory dictionary lookups."""

from operator import itemgetter

import numpy as np
import pyarrow as pa

from tallyhouse.llm import packed_join
from tallyhouse.llm.packed_join import (
    REQUEST_SCHEMA,
    resolve_lookup_requests,
    build_lookup_request,
    lookup_join,
    build_sum_slots,
)
from tallyhouse.llm.tables import stored
from tallyhouse.llm.words import lengths_to_offsets


def test_single_occurrence_keys_share_one_sum_slot_per_group(spark):
    weights = {b"k%d" % i: i for i in range(2000)} | {b"x" * 20_000: 7}
    keys = list(weights)
    key_groups = [keys[:1000], [], [b"k5", b"absent", b"k5"], keys[1000:], [b"k5"], []]
    offsets = lengths_to_offsets(np.array([*map(len, key_groups)]))
    distinct_keys, slots, terms = build_sum_slots(
        pa.array([key for group in key_groups for key in group]), offsets
    )
    assert sorted(distinct_keys.to_pylist()) == sorted([*keys, b"absent"])
    assert len(set(slots)) == 4

    def sum_by_group(block: pa.Table, slot_values: np.ndarray) -> pa.Table:
        sums = [
            slot_values[np.frombuffer(packed_slots, np.int32)].sum()
            for packed_slots in block["terms"].to_pylist()
        ]
        return pa.table({"run": block["run"], "total": sums})

    request = build_lookup_request(
        pa.record_batch({"run": range(len(key_groups)), "terms": terms}),
        0,
        distinct_keys,
        slots,
    )
    requests_df = spark.createDataFrame(
        pa.table(request), f"run long, terms binary, {REQUEST_SCHEMA}"
    )
    lookup_df = spark.createDataFrame(list(weights.items()), "key binary, weight long")
    actual = resolve_lookup_requests(
        stored(requests_df), lookup_df, sum_by_group, "run long, total double"
    ).collect()
    assert sorted(actual) == [
        *enumerate(sum(weights.get(key, 0) for key in group) for group in key_groups)
    ]


def test_lookup_join_adds_values_for_each_join_key(spark):
    rows = [(i, b"common", b"k%d" % i) for i in range(500)] * 2
    input_df = spark.createDataFrame(rows, "id long, first binary, second binary")
    sizes = {b"common": -1} | {b"k%d" % i: i for i in range(0, 500, 2)}
    lookup_df = spark.createDataFrame(list(sizes.items()), "key binary, size long")
    joined_df = lookup_join(
        input_df,
        {key: itemgetter(key) for key in ("first", "second")},
        lookup_df,
        stored,
    )
    assert joined_df.columns == [*input_df.columns, "first_size", "second_size"]
    assert sorted(joined_df.collect()) == sorted(
        (*row, -1, sizes.get(row[2], 0)) for row in rows
    )


def test_delta_encoding_round_trips_small_and_large_slots():
    slots = np.array([0, 0, 127, 255, 2**14, 2**15, 128, 2**21 + 128, 2**35, 3])
    offsets = np.array([0, 0, 6, 6, 9, 10, 10])
    encoded = pa.chunked_array([packed_join._delta_encode(slots, offsets)])
    assert [*map(list, packed_join._delta_decode(encoded))] == [
        list(slots),
        list(offsets),
    ]
