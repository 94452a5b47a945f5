"""A per-worker memoization cache for word-level results, with vectorized lookups."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import mixed, concat_ranges, raw_bytes, run_sums

_SLOT_BITS = 22
_KEYS_PER_BATCH = 4096
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(-(2**63), 2**63, 64) | 1


class MemoCache:
    """Caches the results of a string function within a budget of ``capacity`` bytes.

    Each key hashes to one slot, which points to the entry most recently inserted there. Keys are
    compared on lookup, so a collision only causes recomputation. A full cache evicts the newest
    half of its entries, because frequent keys tend to be inserted first.
    """

    def __init__(self, kind: pa.DataType, capacity: int = 40 * 2**20):
        self._capacity = capacity
        self._known = pa.record_batch(
            {"key": pa.nulls(1, pa.string()), "value": pa.nulls(1, kind)}
        )
        self._slots = None

    def __call__(
        self, keys: pa.Array, compute: Callable[[list[str]], Iterable]
    ) -> pa.Array:
        """Return each key's value, calling ``compute`` on cache misses. Keys must be distinct."""
        if self._slots is None:
            self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        if self._known.nbytes > self._capacity:
            self._known = self._known[: (len(self._known) + 1) // 2]
            self._slots[self._slots >= len(self._known)] = 0

        batch_starts = range(0, len(keys) + 1, _KEYS_PER_BATCH)
        slots = np.concatenate(
            [
                _hash_to_slots(keys.slice(start, _KEYS_PER_BATCH))
                for start in batch_starts
            ]
        )
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._known["key"].take(entries), keys).fill_null(True)
        misses = pc.indices_nonzero(is_miss).to_numpy()
        entries[misses] = self._slots[slots[misses]] = len(self._known) + np.arange(
            len(misses)
        )
        missing_keys = keys.take(misses)
        batches = [self._known]
        for start in range(0, len(missing_keys), _KEYS_PER_BATCH):
            key_batch = missing_keys.slice(start, _KEYS_PER_BATCH)
            values = list(compute(key_batch.to_numpy(zero_copy_only=False).tolist()))
            batches.append(pa.record_batch([key_batch, values], self._known.schema))

        # Concatenation briefly needs a second copy, whose memory Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()
        self._known = pa.concat_batches(batches)
        batches.clear()
        pa.default_memory_pool().release_unused()
        return self._known["value"].take(entries)


def _hash_to_slots(keys: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(keys)
    positions = concat_ranges(np.zeros(len(keys), np.int64), np.diff(offsets))
    sums = run_sums(
        _HASH_MULTIPLIERS[positions & (len(_HASH_MULTIPLIERS) - 1)] * data, offsets
    ).view(np.uint64)
    return (mixed(sums, sums) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
