"""Exact substring deduplication: remove all repeated passages using sharded suffix arrays.

Identical byte windows must land in the same shard. Each window is therefore keyed by its *anchor*
(minimizer), the minimum hash of the n-grams inside it, and consecutive windows with the same anchor
form a *segment*. Initially only segment metadata is shuffled:

- A segment with a unique anchor cannot contain a repeat, so its text is never sent to a shard.
- Identical segments are deduplicated by a 64-bit hash, within each task and again across tasks.
  They count as repeats in their entirety.
- Distinct segments that share an anchor are fetched into a shard. Its suffix array makes identical
  windows adjacent, and the longest common prefix (LCP) lengths identify them.
- A skewed anchor with too many distinct segments, such as the boundary of a passage quoted by a
  third of all documents, is repartitioned by longer n-grams, and finally by whole windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tallyhouse.llm.tables import (
    DOCUMENT_KEY,
    with_document_key,
    stored,
    stored_briefly,
    union_all,
    flatten_document,
)
from tallyhouse.llm.tasks import make_struct_array, iter_text_slices, rebatch_by_key
from tallyhouse.llm.words import (
    mixed,
    offsets_to_run_ids,
    raw_bytes,
    sliding_window_reduce,
    find_true_runs,
)
from tallyhouse.operators.joins import lookup

# A region is a document or a segment being repartitioned. All positions are byte offsets from the
# start of the document, and ``origin`` is the region's start offset.
_REGION_KEY = [*DOCUMENT_KEY, "origin"]
_SPANS_SCHEMA = "id_key long, text_key long, start long, stop long"
_SEGMENTS_SCHEMA = (
    "id_key long, text_key long, origin long, start long, stop long,"
    " anchor long, digest long, copied boolean"
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

_HASHED_AT_ONCE = 2**15
_FOLDED_AT_ONCE = 2**20
_MAX_CACHED_DUPLICATES = 50_000
_SAMPLES_PER_SHARD = 64


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window`` is the minimum repeat length in bytes. ``shard_segments`` only sizes the shards."""

    window: int = 200
    shard_segments: int = 4096

    def gram_lengths(self) -> list[int]:
        """Return the n-gram length for each partitioning pass; the last is the window size."""
        slack = self.window * 2 // 3
        return sorted({self.window - slack, self.window - slack // 8, self.window})


def with_repeats_removed(
    documents: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add ``spans`` (maximal byte ranges of repeated windows) and ``kept`` (the remaining bytes).

    A window is repeated if the same UTF-8 bytes start at any other position in any document,
    including its own. All occurrences are removed, so a duplicate row loses its entire text unless
    the text is shorter than a window. A span may end inside a multi-byte character.
    """
    df = _with_repeated_ranges(documents, rules)
    return flatten_document(
        df.select("document", _remove_spans(whole_characters=False).alias("added"))
    )


def strip_repeats(
    documents: DataFrame, rules: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove repeated spans from ``text``, including any partially covered characters.

    Documents consisting entirely of repeats are dropped. Documents without repeats are unchanged,
    even if their text is null.
    """
    df = _with_repeated_ranges(documents, rules)
    has_repeats = F.col("ranges").isNotNull()
    df = df.withColumn(
        "kept", F.explode(F.array(_remove_spans(whole_characters=True)["kept"]))
    )
    text = F.when(has_repeats, F.col("kept").cast("string")).otherwise(
        F.col("document.text")
    )
    df = df.filter(~has_repeats | (F.length("kept") > 0))
    return df.select(F.col("document").withField("text", text).alias("row")).select(
        "row.*"
    )


def _document_bytes() -> Column:
    return F.coalesce(F.col("document.text").cast("string"), F.lit("")).cast("binary")


def _with_repeated_ranges(
    documents: DataFrame, rules: SubstringDedupConfig
) -> DataFrame:
    """Return each ``document`` with its possibly overlapping repeated ``ranges`` (null if none)."""
    keyed_documents = with_document_key(documents)
    regions = keyed_documents.select(
        *DOCUMENT_KEY,
        F.lit(0).cast("long").alias("origin"),
        _document_bytes().alias("content"),
    ).filter(F.length("content") >= rules.window)

    range_dfs = []
    for gram in rules.gram_lengths():
        with stored_briefly(_build_segments(regions, rules.window, gram)) as segments:
            routed = stored(
                _route_segments(segments, rules, can_refine=gram < rules.window)
            )
        range_dfs.append(routed.filter("copied").select(*DOCUMENT_KEY, "start", "stop"))
        with stored_briefly(
            _fetch_segments(regions, routed.filter("wanted"))
        ) as fetched:
            range_dfs.append(
                stored(_search_shards(fetched.filter("anchor IS NOT NULL"), rules))
            )
            regions = stored(
                fetched.filter("anchor IS NULL").select(*_REGION_KEY, "content")
            )
        if regions.isEmpty():
            break

    ranges = F.collect_set(F.struct("start", "stop")).alias("ranges")
    ranges_by_document = stored(union_all(range_dfs).groupBy(DOCUMENT_KEY).agg(ranges))
    return keyed_documents.join(ranges_by_document, DOCUMENT_KEY, "left")


def _build_segments(regions: DataFrame, window: int, gram: int) -> DataFrame:
    """Split regions into segments. Redundant copies within a task get a null anchor."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_digests = np.empty(0, np.int64)
        for batch in batches:
            data, offsets = raw_bytes(batch["content"])
            for chunk_start in range(0, len(data) - window + 1, _FOLDED_AT_ONCE):
                chunk = data[chunk_start : chunk_start + _FOLDED_AT_ONCE + window - 1]
                region_ids, starts, stops, anchors = _split_regions(
                    chunk, offsets - chunk_start, window, gram
                )
                digests = _hash_segments(chunk.tobytes(), starts, stops)
                has_duplicate, is_redundant = _mark_local_duplicates(
                    digests, cached_digests
                )
                cached_digests = np.append(
                    cached_digests, digests[has_duplicate & ~is_redundant]
                )[-_MAX_CACHED_DUPLICATES:]

                # Merge adjacent redundant copies (e.g. a long run of one letter) into a single row.
                is_boundary = np.ones(len(region_ids) + 1, bool)
                is_boundary[1:-1] = ~(
                    is_redundant[1:]
                    & is_redundant[:-1]
                    & (region_ids[1:] == region_ids[:-1])
                )
                run_starts = np.flatnonzero(is_boundary[:-1])
                run_ends = np.flatnonzero(is_boundary[1:])
                keys = batch.select(_REGION_KEY).take(region_ids[run_starts])
                shift = (
                    keys["origin"].to_numpy()
                    + chunk_start
                    - offsets[region_ids[run_starts]]
                )
                columns = {
                    "start": starts[run_starts] + shift,
                    "stop": stops[run_ends] + shift,
                    "anchor": pa.array(
                        anchors[run_starts], mask=is_redundant[run_starts]
                    ),
                    "digest": pa.array(
                        digests[run_starts], mask=is_redundant[run_starts]
                    ),
                    "copied": has_duplicate[run_starts],
                }
                yield pa.record_batch(
                    {name: keys[name] for name in _REGION_KEY} | columns
                )

    return regions.mapInArrow(segment_partition, _SEGMENTS_SCHEMA)


def _split_regions(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated regions and return each segment's region index, start, stop and anchor."""
    num_windows = len(data) - window + 1
    anchors = np.empty(num_windows, np.uint64)
    is_start = np.empty(num_windows, bool)
    for chunk_start in range(0, num_windows, _HASHED_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _HASHED_AT_ONCE)
        gram_hashes = sliding_window_reduce(
            data[chunk_start : chunk.stop + window - 1].astype(np.uint64), gram, mixed
        )
        anchors[chunk] = sliding_window_reduce(
            gram_hashes, window - gram + 1, np.minimum
        )
        # Also start a segment when the anchor recurs, so no window repeats within a segment.
        is_start[chunk] = gram_hashes[window - gram :] == anchors[chunk]
    is_start[1:] |= anchors[1:] != anchors[:-1]
    is_start[0] = is_start[offsets[(offsets >= 0) & (offsets < num_windows)]] = True

    starts = np.flatnonzero(is_start)
    region_ids = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], num_windows) + window - 1, offsets[region_ids + 1]
    )
    fits_window = stops - starts >= window
    return (
        region_ids[fits_window],
        starts[fits_window],
        stops[fits_window],
        anchors[starts[fits_window]].view(np.int64),
    )


def _hash_segments(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    segments = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, segments), np.uint64, len(starts)).view(
        np.int64
    )


def _mark_local_duplicates(
    digests: np.ndarray, cached_digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: segments with a duplicate in this task, and copies after the first."""
    unique_digests, first_indices, inverse, counts = np.unique_all(digests)
    already_emitted = np.isin(unique_digests, cached_digests, assume_unique=True)[
        inverse
    ]
    return already_emitted | (counts > 1)[inverse], already_emitted | (
        first_indices[inverse] != np.arange(len(digests))
    )


def _route_segments(
    segments: DataFrame, rules: SubstringDedupConfig, can_refine: bool
) -> DataFrame:
    """Select segments that are exact duplicates (``copied``), need fetching (``wanted``), or both.

    A ``wanted`` segment keeps its anchor if it goes to a shard, and gets a null anchor if it will
    be repartitioned.
    """

    def select_route(
        df: DataFrame, anchor: Column, copied: Column, needs_fetch: Column
    ) -> DataFrame:
        columns = (
            anchor.alias("anchor"),
            copied.alias("copied"),
            needs_fetch.alias("wanted"),
        )
        return df.select(*_REGION_KEY, "start", "stop", *columns).filter(
            "copied OR wanted"
        )

    null_anchor = F.lit(None).cast("long")
    copied = F.col("copied")
    digest = F.col("digest")
    routes = [
        select_route(
            segments.filter("anchor IS NULL"), null_anchor, copied, F.lit(False)
        )
    ]
    anchored = segments.filter("anchor IS NOT NULL")
    if (
        can_refine
        and not (skewed_anchors := _find_skewed_anchors(anchored, rules)).isEmpty()
    ):
        skewed_segments = lookup(anchored, skewed_anchors, ["anchor"], "left_semi")
        routes.append(select_route(skewed_segments, null_anchor, copied, F.lit(True)))
        anchored = lookup(anchored, skewed_anchors, ["anchor"], "left_anti")

    anchor_window = Window.partitionBy("anchor").orderBy(digest)
    with_neighbours = anchored.withColumns(
        {
            "before": F.lag(digest).over(anchor_window),
            "after": F.lead(digest).over(anchor_window),
        }
    )
    has_duplicate = copied | (F.col("before") == digest) | (F.col("after") == digest)
    has_distinct_neighbour = (F.col("before") != digest) | (F.col("after") != digest)
    return union_all(
        [
            *routes,
            select_route(
                with_neighbours, F.col("anchor"), has_duplicate, has_distinct_neighbour
            ),
        ]
    )


def _find_skewed_anchors(segments: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Estimate which anchors exceed the shard size. Sampling error affects only partitioning."""
    sample_stride = max(rules.shard_segments // _SAMPLES_PER_SHARD, 1)
    sampled = segments.filter(F.col("digest") % sample_stride == 0)
    sizes = sampled.groupBy("anchor").agg(
        (F.count_distinct("digest") * sample_stride).alias("size")
    )
    return stored(sizes.filter(F.col("size") > rules.shard_segments).select("anchor"))


def _fetch_segments(regions: DataFrame, segments: DataFrame) -> DataFrame:
    """Fetch each segment's content and return it as a separate region with its ``anchor``."""
    segments_by_region = segments.groupBy(_REGION_KEY).agg(
        F.collect_set(F.struct("start", "stop", "anchor")).alias("segments")
    )
    joined = regions.dropDuplicates(_REGION_KEY).join(segments_by_region, _REGION_KEY)
    start, stop = F.col("start"), F.col("stop")
    content = F.substring("content", start - F.col("origin") + 1, stop - start)
    return joined.select(*_REGION_KEY, "content", F.inline("segments")).select(
        *DOCUMENT_KEY, start.alias("origin"), "anchor", content.alias("content")
    )


def _search_shards(segments: DataFrame, rules: SubstringDedupConfig) -> DataFrame:
    """Find the byte ranges covered by windows that occur more than once within a shard."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", rules.shard_segments):
            segment_ids, starts, stops = _find_repeated_ranges(
                *raw_bytes(shard["content"]), rules.window
            )
            origins = shard["origin"].to_numpy()[segment_ids]
            keys = {name: shard[name].take(segment_ids) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                keys | {"start": origins + starts, "stop": origins + stops}
            )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, _SPANS_SCHEMA)
    )


def _find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and stop of each run of repeated windows in one shard."""
    # Map bytes to dense ranks starting at one, reserving zero as the segment terminator.
    byte_ranks = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.int16)
    symbols = np.insert(byte_ranks[data], offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    predecessors, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))

    segment_ids = offsets_to_run_ids(offsets)
    matches = np.flatnonzero(lcp >= window)
    matches = matches[matches + window < offsets[segment_ids[matches] + 1]]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[matches] = is_repeated[predecessors[matches]] = True
    starts, stops = find_true_runs(is_repeated)
    segment_ids = segment_ids[starts]
    return (
        segment_ids,
        starts - offsets[segment_ids],
        stops - offsets[segment_ids] + window - 1,
    )


def _remove_spans(whole_characters: bool) -> Column:
    """Merge a document's ranges into ``spans`` and return them with the remaining bytes, ``kept``."""

    def remove_from_slice(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        spans, remaining = [], []
        for content, doc_ranges in zip(
            contents.to_pylist(), ranges.to_pylist(), strict=True
        ):
            spans.append(_merge_ranges(content, doc_ranges or [], whole_characters))
            gaps = pairwise([(0, 0), *spans[-1], (len(content), 0)])
            remaining.append(
                b"".join(content[start:stop] for (_, start), (stop, _) in gaps)
            )
        return make_struct_array(
            spans=pa.array(spans, _SPANS_ARROW_TYPE),
            kept=pa.array(remaining, pa.binary()),
        )

    def remove_from_batch(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        slices = iter_text_slices(contents)
        return pa.concat_arrays(
            [remove_from_slice(contents[rows], ranges[rows]) for rows in slices]
        )

    result_type = "struct<spans: array<struct<start: long, stop: long>>, kept: binary>"
    return F.arrow_udf(remove_from_batch, result_type)(
        _document_bytes(), F.sort_array("ranges")
    )


def _merge_ranges(
    content: bytes, ranges: list[dict], whole_characters: bool
) -> list[tuple[int, int]]:
    def splits_character(offset: int) -> bool:
        return (
            whole_characters
            and 0 < offset < len(content)
            and content[offset] & 0xC0 == 0x80
        )

    spans = []
    for byte_range in ranges:
        start = byte_range["start"]
        stop = byte_range["stop"]
        while splits_character(start):
            start -= 1
        while splits_character(stop):
            stop += 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    return spans
