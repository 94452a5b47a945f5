"""A probabilistic suffix tree over word symbols (Ron, Singer and Tishby, 1996), stored as a table.

Each context's distribution is stored relative to that of its suffix. Symbols that frequently follow
the context (its entries) each have their own probability ratio. All other symbols share the
*escape*, a backoff weight that normalizes the distribution. The caller stores the root (unigram)
distribution.

A node is an n-gram of symbols, keyed by ``gram``. It has an ``escape`` if it is a retained context,
and a ``gain`` over its context's escape if it is an entry of one. Both are in log space, so a
text's log ratio to the root is their sum over its n-grams, and each n-gram can be looked up
independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.packed_join import Materializer, lookup_join
from tallyhouse.llm.tables import stored, union_all
from tallyhouse.llm.tasks import CachedBroadcast, make_struct_array, iter_text_batches
from tallyhouse.llm.words import (
    to_binary_array,
    mixed,
    lengths_to_offsets,
    raw_bytes,
    run_sums,
)

# Marks the start of each text, and also ends it as its last token.
BOUNDARY = 0
# An out-of-vocabulary word, too rare to have its own symbol.
RARE = -1

_SYMBOL_BYTES = 4
_NGRAMS_PER_BUCKET = 2**18
_SYMBOLS_PER_BATCH = 2**16
_LISTED_SYMBOLS = 2**18
_BITS_PER_NGRAM = 16
_MAX_SLOT_BITS = 28
_STRIPE_BITS = 20


class NgramFilter:
    """A single-hash Bloom filter over the ``gram`` column of a DataFrame.

    The bitmap size is capped. False positives increase as it fills up, but there are never false
    negatives.
    """

    def __init__(self, ngrams_df: DataFrame):
        target_bits = (ngrams_df.count() * _BITS_PER_NGRAM).bit_length()
        self._width = slot_bits = min(max(target_bits, _STRIPE_BITS), _MAX_SLOT_BITS)

        def split_by_stripe(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = np.sort(
                    _slots(_hash_packed_ngrams(batch["gram"]), slot_bits).astype(
                        np.int32
                    )
                )
                stripes, sizes = np.unique(slots >> _STRIPE_BITS, return_counts=True)
                slots = to_binary_array(
                    slots % 2**_STRIPE_BITS, lengths_to_offsets(sizes)
                )
                yield pa.record_batch({"stripe": stripes, "slots": slots})

        def build_stripe_bitmap(stripe: pa.Table) -> pa.Table:
            is_set = np.zeros(2**_STRIPE_BITS, bool)
            is_set[unpack(stripe["slots"].combine_chunks())[0]] = True
            bitmap = np.packbits(is_set, bitorder="little").tobytes()
            return pa.table({"stripe": stripe["stripe"][:1], "bits": [bitmap]})

        stripes_df = ngrams_df.select("gram").mapInArrow(
            split_by_stripe, "stripe int, slots binary"
        )
        stripes_df = stripes_df.groupBy("stripe").applyInArrow(
            build_stripe_bitmap, "stripe int, bits binary"
        )
        bitmap = np.zeros(
            (2 ** (slot_bits - _STRIPE_BITS), 2**_STRIPE_BITS // 8), np.uint8
        )
        for row in stripes_df.collect():
            bitmap[row.stripe] = np.frombuffer(row.bits, np.uint8)
        self._bits = bitmap.ravel()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that may be in the filter."""
        slots = _slots(hashes, self._width)
        return (self._bits.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(
            bool
        )


class Level(NamedTuple):
    """The hot nodes of one n-gram length, as (``gram``, ``gain``, ``escape``) records by hash."""

    digests: pd.Index
    nodes: np.ndarray


class HotTree:
    """The part of a tree that tasks hold in memory: the hot nodes and a Bloom filter of all nodes.

    An n-gram rejected by the filter is not a node. One that passes but is not hot is *cold* and
    must be looked up with a join.
    """

    def __init__(self, nodes_df: DataFrame, is_hot: Column, max_depth: int):
        self._levels = []
        for length in range(1, max_depth + 2):
            hot_nodes = nodes_df.where(
                is_hot & (F.length("gram") == length * _SYMBOL_BYTES)
            ).toArrow()
            ngrams = unpack(hot_nodes["gram"].combine_chunks())[0].reshape(-1, length).T
            hashes, first_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
            fields = [("gram", np.int32, (length,)), ("gain", float), ("escape", float)]
            records = np.empty(len(hot_nodes), fields)
            records["gram"] = ngrams.T
            records["gain"], records["escape"] = (
                hot_nodes["gain"].to_numpy(),
                hot_nodes["escape"].to_numpy(),
            )
            self._levels.append(Level(pd.Index(hashes), records[first_indices]))
        self._filter = NgramFilter(nodes_df)

        # Index the escapes of the lowest symbol ids directly. NaN falls back to the hash lookup.
        symbol_ids = np.arange(_LISTED_SYMBOLS)
        unigrams = self._levels[0].nodes
        unigrams = unigrams[unigrams["gram"][:, 0] < _LISTED_SYMBOLS]
        needs_lookup = np.append(
            self._filter.may_hold(_hash_ngrams(symbol_ids[None])), True
        )
        self._listed_escapes = np.where(needs_lookup, np.nan, 0.0)
        self._listed_escapes[unigrams["gram"][:, 0]] = unigrams["escape"]

    def log_ratios(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the hot nodes' contribution to each symbol's log10 probability ratio to the root.

        ``text_starts`` are the positions of the texts' leading boundary symbols, which score zero.
        """
        return self._walk(symbols, text_starts)[0]

    def partial_scores(self, sequences: pa.Array) -> pa.Array:
        """Return each packed text's hot-node ``log_ratio`` and the ``cold`` n-grams to look up."""
        split_points = (
            np.flatnonzero(np.diff(unpack(sequences)[1][1:] // _SYMBOLS_PER_BATCH)) + 1
        )
        batch_bounds = pairwise([0, *split_points.tolist(), len(sequences)])
        return pa.concat_arrays(
            [self._scores(sequences[start:stop]) for start, stop in batch_bounds]
        )

    def narrowed_gram(self, byte_width: int) -> Column:
        """Return the ``gram`` column in the encoding produced by :func:`narrow_symbols`."""
        starts = range(1, len(self._levels) * _SYMBOL_BYTES, _SYMBOL_BYTES)
        return F.concat(*[F.substring("gram", start, byte_width) for start in starts])

    def _scores(self, sequences: pa.Array) -> pa.Array:
        symbols, offsets = unpack(sequences)
        ratios, positions, ngrams = self._walk(symbols, offsets[:-1])
        order = np.argsort(positions, kind="stable")
        cold_ngrams = pa.ListArray.from_arrays(
            np.searchsorted(positions[order], offsets), ngrams.take(order)
        )
        return make_struct_array(log_ratio=run_sums(ratios, offsets), cold=cold_ngrams)

    def _walk(
        self, symbols: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the log ratios, the end positions of the cold n-grams, and those n-grams."""
        ratios = np.zeros(len(symbols) + 1)
        cold_positions = []
        cold_ngrams = []
        is_candidate = np.ones(len(symbols), bool)
        for length, (level, end_mask) in enumerate(
            zip(self._levels, _iter_ngram_end_masks(symbols, text_starts)), 1
        ):
            if length == 1:
                escapes = self._listed_escapes.take(symbols, mode="clip")
                needs_lookup = np.isnan(escapes)
                ratios[1:] = np.where(end_mask & ~needs_lookup, escapes, 0.0)
                end_mask = end_mask & needs_lookup
            positions = np.flatnonzero(end_mask & is_candidate)
            ngrams = _grams(symbols, positions, length)
            hashes = _hash_ngrams(ngrams)
            passes_filter = self._filter.may_hold(hashes)
            if length > 1:
                # A node's suffixes of two or more symbols are nodes, so a miss prunes longer n-grams.
                is_candidate[positions] = passes_filter
            candidates = np.flatnonzero(passes_filter)
            positions = positions[candidates]
            ngrams = ngrams.take(candidates, axis=1)
            nodes = level.digests.get_indexer(hashes[candidates])
            is_hot = nodes >= 0
            hits = np.flatnonzero(is_hot)
            hit_positions = positions[hits]
            nodes = level.nodes.take(nodes[hits])
            symbol_pairs = zip(nodes["gram"].T, ngrams.take(hits, axis=1))
            is_hot[hits] = is_match = np.all(
                [expected == actual for expected, actual in symbol_pairs], axis=0
            )
            ratios[hit_positions] += nodes["gain"] * is_match
            ratios[hit_positions + 1] += nodes["escape"] * is_match
            cold_positions.append(positions.compress(~is_hot))
            cold_ngrams.append(pack_ngrams(ngrams.compress(~is_hot, axis=1)))
        return (
            ratios[:-1],
            np.concatenate(cold_positions),
            pa.concat_arrays(cold_ngrams),
        )


def count_ngrams_by_level(
    sequences_df: DataFrame,
    max_depth: int,
    min_count: int,
    num_tokens: int,
    materialize: Materializer,
) -> list[DataFrame]:
    """Run :func:`count_ngrams` for lengths 2 to ``max_depth + 1``, materializing each result."""
    levels = []
    for length in range(2, max_depth + 2):
        prev_filter = CachedBroadcast(
            sequences_df.sparkSession, NgramFilter(levels[-1]) if levels else None
        )
        levels.append(
            materialize(
                count_ngrams(sequences_df, length, min_count, num_tokens, prev_filter)
            )
        )
        prev_filter.release()
    return levels


def count_ngrams(
    sequences_df: DataFrame,
    length: int,
    min_count: int,
    num_tokens: int,
    prev_filter: CachedBroadcast,
) -> DataFrame:
    """Return ``gram`` and ``count`` for n-grams of ``length`` seen at least ``min_count`` times.

    An n-gram cannot be more frequent than its prefix or suffix. So if ``prev_filter`` holds a filter
    of the frequent (n-1)-grams, only n-grams whose prefix and suffix both pass it are counted
    (Apriori pruning). Many still occur only once, so partial counts are shuffled in packed buckets
    rather than as individual rows.
    """
    num_partitions = int(
        sequences_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(math.ceil(num_tokens / _NGRAMS_PER_BUCKET), 4 * num_partitions)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, offsets in map(unpack, iter_text_batches(batches)):
            positions = _find_candidate_ends(
                symbols, offsets[:-1], length, prev_filter.value
            )
            hashes, order = _sort_hashes(
                _hash_ngrams(_grams(symbols, positions, length)) >> 32
            )
            ngrams = _grams(symbols, positions[order], length)
            # Colliding n-grams may interleave and get several partial counts, which are summed later.
            run_starts = np.flatnonzero(
                np.diff(ngrams, prepend=np.int32(RARE)).any(axis=0)
            )
            counts = np.diff(run_starts, append=len(positions))
            rows = np.stack(
                [*ngrams.take(run_starts, axis=1), counts], axis=1, dtype=np.int32
            )
            bucket_ids = np.flatnonzero(
                sizes := np.bincount(hashes[run_starts] * num_buckets >> 32)
            )
            partial_counts = to_binary_array(
                rows.ravel(), lengths_to_offsets(sizes[bucket_ids]) * (length + 1)
            )
            yield pa.record_batch({"bucket": bucket_ids, "tallies": partial_counts})

    def merge_counts(bucket: pa.Table) -> pa.Table:
        rows = unpack(bucket["tallies"].combine_chunks())[0].reshape(-1, length + 1)
        # Summing by hash gives a cheap upper bound that prunes most rows before exact aggregation.
        slots = (_hash_ngrams(rows.T[:-1]) % (2 * len(rows))).view(np.int64)
        rows = rows.compress(
            np.bincount(slots, rows[:, -1])[slots] >= min_count, axis=0
        ).T
        ngrams, counts = _sum_ngram_counts(rows[:-1], rows[-1])
        is_frequent = counts >= min_count
        return pa.table(
            {"gram": pack_ngrams(ngrams[:, is_frequent]), "count": counts[is_frequent]}
        )

    partial_counts_df = sequences_df.mapInArrow(
        count_partition, "bucket long, tallies binary"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "gram binary, count long"
    )


def build_tree(
    root: DataFrame,
    ngram_counts: list[DataFrame],
    prior_weight: float,
    penalty: float,
    materialize: Materializer,
) -> DataFrame:
    """Build the node table, with columns ``gram``, ``count``, ``gain`` and ``escape``.

    ``root`` has each symbol's ``gram``, ``count`` and ``probability``. ``ngram_counts`` holds the
    counts of bigrams, trigrams and so on. ``materialize`` stores intermediate results.

    An entry's probability is its count smoothed with ``prior_weight`` pseudo-counts from the suffix's
    distribution. A context is retained if its count times its Kullback-Leibler divergence from the
    suffix exceeds ``penalty`` per entry, or if it is a suffix of a longer retained context.
    """
    count = F.col("count")
    total = F.col("total")
    prior = F.col("prior")
    zero_gain = F.lit(0.0).alias("gain")
    zero_escape = F.lit(0.0).alias("escape")
    if not ngram_counts:
        return root.select("gram", "count", zero_gain, zero_escape).limit(0)

    def smooth(observed_count: Column, prior_prob: Column) -> Column:
        return (observed_count + prior_weight * prior_prob) / (total + prior_weight)

    levels = [root]
    max_context_bytes = len(ngram_counts) * _SYMBOL_BYTES
    for ngrams_df in ngram_counts:
        prev_level_df = levels[-1].selectExpr("gram AS key", "count", "probability")
        ngrams_df = lookup_join(
            ngrams_df,
            {"context": _contexts, "suffix": _suffixes},
            prev_level_df,
            materialize,
        )
        ngrams_df = ngrams_df.selectExpr(
            "gram", "count", "context_count AS total", "suffix_probability AS prior"
        )
        levels.append(
            materialize(ngrams_df).withColumn("probability", smooth(count, prior))
        )

    context = F.substring("gram", 1, F.length("gram") - _SYMBOL_BYTES)
    log_ratio = F.log10(F.col("probability") / prior)
    entries_df = union_all(levels[1:]).withColumns(
        {"context": context, "ratio": log_ratio}
    )
    contexts_df = entries_df.groupBy("context", "total").agg(
        (total - F.sum(count)).alias("others"),
        F.greatest(1 - F.sum(prior), F.lit(1e-15)).alias("spare"),
        F.sum(count * F.col("ratio") - penalty).alias("surplus"),
    )
    escape_count = F.col("others")
    escape_prior = F.col("spare")
    contexts_df = materialize(
        contexts_df.withColumn(
            "escape", F.log10(smooth(escape_count, escape_prior) / escape_prior)
        )
    )
    divergent_df = contexts_df.where(
        F.col("surplus") + escape_count * F.col("escape") > 0
    )
    suffixes = F.array(
        *[_last_symbols("context", depth) for depth in range(1, len(levels))]
    )
    retained_df = divergent_df.select(F.explode(suffixes).alias("context")).distinct()
    retained_df = contexts_df.join(retained_df, "context")
    retained_df = materialize(
        retained_df.selectExpr("context AS key", "escape", "1 AS retained")
    )

    def to_context_keys(rows: pa.RecordBatch) -> pa.Array:
        # The longest n-grams are never contexts, so give them an empty join key that matches nothing.
        is_longest = pc.greater(pc.binary_length(rows["gram"]), max_context_bytes)
        return pc.if_else(is_longest, b"", rows["gram"])

    ngrams_df = entries_df.unionByName(root, allowMissingColumns=True).select(
        "gram", "count", "ratio"
    )
    ngrams_df = lookup_join(
        ngrams_df,
        {"context": _contexts, "own": to_context_keys},
        retained_df,
        materialize,
    )
    is_entry = F.col("context_retained") > 0
    is_context = F.col("own_retained") > 0
    gain = F.when(is_entry, F.col("ratio") - F.col("context_escape")).otherwise(0.0)
    nodes_df = ngrams_df.where(is_entry | is_context).withColumnRenamed(
        "own_escape", "escape"
    )
    return stored(nodes_df.select("gram", "count", gain.alias("gain"), "escape"))


def pack_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Pack each column of a symbol matrix into one binary value."""
    return to_binary_array(
        ngrams.T.ravel(), len(ngrams) * np.arange(ngrams.shape[1] + 1)
    )


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat symbol array and the offsets that delimit each value."""
    data, offsets = raw_bytes(values)
    return data.view(np.int32), offsets // _SYMBOL_BYTES


def narrow_symbols(ngrams: pa.Array, byte_width: int) -> pa.Array:
    """Truncate each symbol of the packed n-grams to its ``byte_width`` low bytes."""
    data, offsets = raw_bytes(ngrams)
    low_bytes = np.stack([data[i::_SYMBOL_BYTES] for i in range(byte_width)], axis=1)
    return to_binary_array(low_bytes.ravel(), offsets // _SYMBOL_BYTES * byte_width)


def _contexts(rows: pa.RecordBatch) -> pa.Array:
    return pc.binary_slice(rows["gram"], 0, -_SYMBOL_BYTES)


def _suffixes(rows: pa.RecordBatch) -> pa.Array:
    return pc.binary_replace_slice(rows["gram"], 0, _SYMBOL_BYTES, b"")


def _last_symbols(column: str, num_symbols: int) -> Column:
    return F.substring(
        column, -num_symbols * _SYMBOL_BYTES, num_symbols * _SYMBOL_BYTES
    )


def _iter_ngram_end_masks(
    symbols: np.ndarray, text_starts: np.ndarray
) -> Iterator[np.ndarray]:
    """For n = 1, 2, ..., yield a mask of where n-grams within one text and without rare words end."""
    is_continuation = np.ones(len(symbols), bool)
    is_continuation[text_starts] = False
    is_valid = symbols != RARE
    # Unigrams are only used as contexts, so exclude the last symbol of each text.
    yield is_valid & np.roll(is_continuation, -1)
    is_continuation &= is_valid
    while True:
        is_valid = np.roll(is_valid, 1) & is_continuation
        yield is_valid


def _find_candidate_ends(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    length: int,
    prev_filter: NgramFilter | None,
) -> np.ndarray:
    """Return the end positions of n-grams whose prefix and suffix pass ``prev_filter``, if given."""
    end_mask = next(
        islice(_iter_ngram_end_masks(symbols, text_starts), length - 1, None)
    )
    if prev_filter:
        for start in range(length - 1, len(symbols), _SYMBOLS_PER_BATCH):
            stop = start + _SYMBOLS_PER_BATCH
            windows = sliding_window_view(
                symbols[start - length + 1 : stop], length - 1
            )
            passes_filter = prev_filter.may_hold(_hash_ngrams(windows.T))
            end_mask[start:stop] &= passes_filter[:-1] & passes_filter[1:]
    return np.flatnonzero(end_mask)


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit hashes and their original indices. Faster than ``argsort``."""
    keys = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
    return (keys >> 32).view(np.int64), (keys & (2**32 - 1)).view(np.int64)


def _grams(symbols: np.ndarray, end_positions: np.ndarray, length: int) -> np.ndarray:
    return np.stack([symbols[end_positions - lag] for lag in reversed(range(length))])


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, one per column, and the total count of each."""
    keys = [str(position) for position in range(len(ngrams))]
    groups = pa.table([*ngrams, counts], [*keys, "count"]).group_by(
        keys, use_threads=False
    )
    sums = groups.aggregate([("count", "sum")])
    return (
        np.stack([sums[key].to_numpy() for key in keys]),
        sums["count_sum"].to_numpy(),
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    state = np.full(ngrams.shape[1], len(ngrams) << 32, np.uint64)
    for symbols in ngrams:
        state = mixed(state + symbols.astype(np.uint64), state)
    return state


def _slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - slot_bits)).view(np.int64)


def _hash_packed_ngrams(ngrams: pa.Array) -> np.ndarray:
    symbols, offsets = unpack(ngrams)
    hashes = np.empty(len(ngrams), np.uint64)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        length_mask = lengths == length
        hashes[length_mask] = _hash_ngrams(
            _grams(symbols, offsets[1:][length_mask] - 1, length)
        )
    return hashes
