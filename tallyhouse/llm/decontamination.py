"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Every document passage is compared with the benchmark passages in a latent semantic space. When
cosine similarity is high, the surrounding words are verified against the full item using their
longest common subsequence (LCS); weaker matches must also contain the item's answer. Short quotes
have little effect on cosine similarity, so exact word n-gram matches also generate candidates,
which are verified the same way. Documents are only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.latent import PASSAGE_WORDS, LatentSpace, Passages, fit_latent_space
from tallyhouse.llm.tables import (
    stored,
    stored_briefly,
    sanitize_text,
    flatten_document,
)
from tallyhouse.llm.tasks import CachedBroadcast, map_texts
from tallyhouse.llm.words import (
    mixed,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sliding_window_reduce,
    hash_words,
)

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, cosine: double, overlap: double, has_answer: boolean>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "cosine": pa.float64(),
            "overlap": pa.float64(),
            "has_answer": pa.bool_(),
        }
    )
)
_COSINES_PER_BATCH = 2**18
_CANDIDATES_PER_BATCH = 20_000
_WORDS_PER_BATCH = 2**18
_NGRAMS_PER_BATCH = 2**15
_SLOTS_PER_NGRAM = 16
# If an item has no explicit answer, its trailing words are used as the answer.
_NUM_TRAILING_WORDS = 3


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds and indexing settings for contamination detection.

    A passage is a candidate if its cosine similarity to an item's passage reaches
    ``candidate_share`` of a verbatim copy's, or if it shares an n-gram of the minimum match length
    with an item. A candidate is confirmed if the surrounding text contains ``copy_overlap`` of the
    item's words in order, ``paraphrase_overlap`` of them plus the answer, or ``quoted_words``
    consecutive words. Fewer than ``fewest_words`` shared words is insufficient evidence, so shorter
    items are never detected. Executors index the benchmark in blocks of about ``block_bytes``,
    which are broadcast one at a time.
    """

    rank: int = 128
    power_iterations: int = 0
    candidate_share: float = 0.33
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    quoted_words: int = 13
    fewest_words: int = 8
    block_bytes: int = 4 * 2**20


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a ``leaks`` array of ``item_id``, ``cosine``, ``overlap`` and ``has_answer`` structs.

    ``benchmark`` requires ``item_id`` and ``text``; ``answer`` is optional. Matching ignores case
    and punctuation. The array is empty for uncontaminated, empty or null text, and for an empty
    benchmark. Benchmark rows are deduplicated, and items with a null ID are reported with a null
    ``item_id``.
    """
    leaks_df = _find_leaks(documents, benchmark, rules)
    return flatten_document(
        leaks_df.select("document", F.struct("leaks").alias("added"))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the documents for which :func:`with_leaks` finds no matches."""
    return (
        _find_leaks(documents, benchmark, rules)
        .where(F.size("leaks") == 0)
        .select("document.*")
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Return each ``document`` with its ``leaks``, scanning the corpus once per benchmark block."""
    spark = documents.sparkSession
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    columns = (
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items_df = stored(benchmark.select(*columns).distinct())
    text_dfs = [
        df.select(sanitize_text().alias("text")) for df in (documents, items_df)
    ]
    space = fit_latent_space(text_dfs, rules.rank, rules.power_iterations)
    space_bc = CachedBroadcast(spark, space)

    def build_index(block: pa.Table) -> pa.Table:
        index_bytes = cloudpickle.dumps(_BenchmarkIndex(block, space_bc.value, rules))
        return pa.table({"block": block["block"][:1], "index": [index_bytes]})

    def append_matches(rows: DataFrame, index_bc: CachedBroadcast) -> DataFrame:
        text = sanitize_text("document.text")
        matches = map_texts(
            lambda batch: index_bc.value.find(batch, space_bc.value),
            _MATCHES_SCHEMA,
            text,
        )
        return rows.withColumn("leaks", F.sort_array(F.concat("leaks", matches)))

    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer"))
    ).first()[0]
    block_id = F.pmod(
        F.xxhash64("item_id", "text"), math.ceil((total_bytes or 1) / rules.block_bytes)
    )
    blocks = items_df.withColumn("block", block_id).groupBy("block")
    empty_leaks = F.array().cast(_MATCHES_SCHEMA).alias("leaks")
    leaks_df = documents.select(F.struct("*").alias("document"), empty_leaks)
    with (
        stored_briefly(
            blocks.applyInArrow(build_index, "block long, index binary")
        ) as indexes_df,
        ExitStack() as cleanup_stack,
    ):
        pending_blocks = [row.block for row in indexes_df.select("block").collect()]
        while pending_blocks:
            [(pickled_index,)] = (
                indexes_df.where(F.col("block") == pending_blocks.pop())
                .select("index")
                .collect()
            )
            index_bc = CachedBroadcast(spark, pickled_index, is_pickled=True)
            leaks_df = append_matches(leaks_df, index_bc)
            if pending_blocks:
                # Delete each pass's files once the next is stored; only the final pass's input must persist.
                with cleanup_stack.pop_all():
                    leaks_df = (
                        cleanup_stack.enter_context(stored_briefly(leaks_df))
                        if pending_blocks[1:]
                        else stored(leaks_df)
                    )
                index_bc.release()
    return leaks_df


class SubsequenceMatcher:
    """Compute LCS lengths for batches of benchmark items and text spans.

    Uses a bit-parallel algorithm (Hyyrö, 2004): each item word is one bit of a bit vector, which is
    updated with a few additions per text word. The vectors are processed in 64-bit limbs.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        self._offsets = offsets
        bit_positions = (
            np.arange(len(hashes)) - offsets[offsets_to_run_ids(offsets)]
        ) % 64
        limb_starts = (np.arange(len(hashes)) - bit_positions).view(np.uint64)
        keys, key_indices = np.unique(mixed(hashes, limb_starts), return_inverse=True)
        self._keys = pd.Index(keys)
        self._masks = np.zeros(len(keys) + 1, np.uint64)
        np.bitwise_or.at(
            self._masks, key_indices, np.uint64(1) << bit_positions.view(np.uint64)
        )

    def lengths(
        self,
        items: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the LCS length, in words, of each item and its range of ``hashes``."""
        lcs_lengths = np.zeros(len(items), np.int64)
        limb_counts = -(-self.sizes[items] // 64)
        for limb_count in np.unique(limb_counts):
            group = np.flatnonzero(limb_counts == limb_count)
            group = group[np.argsort((stops - starts)[group])]
            batch_size = _WORDS_PER_BATCH // max((stops - starts)[group[-1]], 1) + 1
            for batch in np.split(group, range(batch_size, len(group), batch_size)):
                positions = (
                    starts[batch]
                    + np.arange(stops[batch[-1]] - starts[batch[-1]])[:, None]
                )
                words = hashes.take(positions, mode="clip")
                carries = np.zeros(positions.shape, bool)
                for limb in (
                    self._offsets[items[batch]] + 64 * np.arange(limb_count)[:, None]
                ):
                    key_indices = self._keys.get_indexer(
                        mixed(words, limb.view(np.uint64)).ravel()
                    )
                    masks = self._masks[key_indices].reshape(positions.shape) * (
                        positions < stops[batch]
                    )
                    lcs_lengths[batch] += _advance_lcs_limb(masks, carries)
        return lcs_lengths


def _advance_lcs_limb(masks: np.ndarray, carries: np.ndarray) -> np.ndarray:
    """Return one 64-bit limb's contribution to the LCS lengths, updating ``carries`` in place."""
    unmatched = np.full(masks.shape[1], 2**64 - 1, np.uint64)
    for mask, carry in zip(masks, carries):
        matches = unmatched & mask
        total = unmatched + matches + carry
        carry[:] = (total < unmatched) | carry & (total == unmatched)
        unmatched = total | unmatched ^ matches
    return np.bitwise_count(~unmatched)


class _NgramIndex:
    """Inverted index from word n-gram hashes to their occurrences in benchmark items."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, width: int):
        ngrams = sliding_window_reduce(hashes, width, mixed)
        item_indices = offsets_to_run_ids(offsets)
        positions = np.flatnonzero(
            item_indices[: len(ngrams)] == item_indices[width - 1 :]
        )
        positions = positions[np.argsort(ngrams[positions])]
        keys, counts = np.unique(ngrams[positions], return_counts=True)
        self.width = width
        self._keys = pd.Index(keys)
        self._offsets = lengths_to_offsets(counts)
        self._items = item_indices[positions]
        self._starts = positions - offsets[item_indices[positions]]
        # This bitmap prefilter rejects most n-grams more cheaply than an index lookup.
        self._taken = np.zeros(2 ** (_SLOTS_PER_NGRAM * len(keys)).bit_length(), bool)
        self._taken[self._slots(keys)] = True

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of n-gram matches as (start in ``hashes``, item index, start in item)."""
        hit_batches = []
        for batch_start in range(0, len(hashes), _NGRAMS_PER_BATCH):
            batch_hashes = hashes[
                batch_start : batch_start + _NGRAMS_PER_BATCH + self.width - 1
            ]
            ngrams = sliding_window_reduce(batch_hashes, self.width, mixed)
            candidates = np.flatnonzero(self._taken.take(self._slots(ngrams)))
            key_indices = self._keys.get_indexer(ngrams[candidates])
            hit_batches.append(
                np.stack([batch_start + candidates, key_indices])[:, key_indices >= 0]
            )
        positions, key_indices = np.hstack(hit_batches)
        pair_offsets = lengths_to_offsets(
            self._offsets[key_indices + 1] - self._offsets[key_indices]
        )
        for batch_start in range(0, pair_offsets[-1], _CANDIDATES_PER_BATCH):
            batch = np.arange(
                batch_start, min(batch_start + _CANDIDATES_PER_BATCH, pair_offsets[-1])
            )
            hits = np.searchsorted(pair_offsets, batch, side="right") - 1
            entries = self._offsets[key_indices[hits]] + batch - pair_offsets[hits]
            yield positions[hits], self._items[entries], self._starts[entries]

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams.view(np.int64) & (len(self._taken) - 1)


class _BenchmarkIndex:
    """Search index over one benchmark block's items and their normalized passage embeddings."""

    def __init__(
        self, rows: pa.Table, space: LatentSpace, rules: DecontaminationConfig
    ):
        texts, answers = (
            hash_words(rows[name].combine_chunks()) for name in ("text", "answer")
        )
        self._rules = rules
        self._ids = rows["item_id"].to_pylist()
        self._matcher = SubsequenceMatcher(*texts)
        self._quotes = pd.Index(np.unique(self._grams(*texts, np.arange(len(rows)))[0]))
        self._runs = _NgramIndex(
            *texts, max(min(rules.fewest_words, rules.quoted_words), 1)
        )
        self._answers = [
            _get_text_word_hashes(*answers, row)
            or _get_text_word_hashes(*texts, row)[-_NUM_TRAILING_WORDS:]
            for row in range(len(rows))
        ]
        # Trailing words used as a fallback answer must not also count as evidence of the question.
        self._fewest = rules.fewest_words + _NUM_TRAILING_WORDS * (
            np.diff(answers[1]) == 0
        )
        positions = [np.empty((2, 0), np.int64)]
        vectors = [np.empty((0, len(space.singular_values)), np.float32)]
        for passages in Passages.of(*texts):
            positions.append(np.stack([passages.owners, passages.starts]))
            vectors.append(space.project(passages))
        (self._items, self._starts), vectors = np.hstack(positions), np.vstack(vectors)

        # A verbatim copy's cosine is the projection's norm, or less for items shorter than a passage.
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        remaining_words = self._matcher.sizes[self._items] - self._starts
        length_factors = np.sqrt(
            np.minimum(remaining_words / PASSAGE_WORDS, 1), dtype=np.float32
        )
        self._directions = np.ascontiguousarray(vectors.T / norms)
        self._least_cosines = rules.candidate_share * norms * length_factors

    def find(self, texts: pa.Array, space: LatentSpace) -> pa.Array:
        """Return the best match for each benchmark item found in each text."""
        hashes, offsets = hash_words(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passages in Passages.of(hashes, offsets):
            vectors = space.project(passages)
            ngram_candidates = self._quoting(hashes, offsets, passages, vectors)
            for candidates in chain(
                self._similar(offsets, passages, vectors), ngram_candidates
            ):
                for text_idx, item_idx, scores in self._confirmed(
                    hashes, offsets, *candidates
                ):
                    best_matches[text_idx][item_idx] = max(
                        best_matches[text_idx].get(item_idx, ()), scores
                    )
        match_lists = [
            [
                (self._ids[item_idx], cosine, overlap, has_answer)
                for item_idx, (overlap, has_answer, cosine) in text_matches.items()
            ]
            for text_matches in best_matches
        ]
        return pa.array(match_lists, _MATCHES_ARROW_TYPE)

    def _similar(
        self, offsets: np.ndarray, passages: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield cosine similarity candidates as (text index, item index, expected start, cosine)."""
        for rows, columns, cosines in self._close_pairs(vectors):
            text_indices = passages.owners[rows]
            expected_starts = (
                offsets[text_indices] + passages.starts[rows] - self._starts[columns]
            )
            yield text_indices, self._items[columns], expected_starts, cosines

    def _quoting(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        passages: Passages,
        vectors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield exact n-gram candidates in the format of :meth:`_similar`, regardless of cosine."""
        passage_starts = offsets[passages.owners] + passages.starts
        width = self._runs.width
        batch_hashes = hashes[
            passage_starts[0] : passage_starts[-1] + PASSAGE_WORDS + width
        ]
        for positions, items, starts in self._runs.matches(batch_hashes):
            positions = passage_starts[0] + positions
            rows = np.searchsorted(passage_starts, positions, side="right") - 1
            text_indices = passages.owners[rows]
            in_bounds = np.flatnonzero(positions + width <= offsets[text_indices + 1])
            alignments = np.stack([text_indices, items, positions - starts])[
                :, in_bounds
            ]
            alignments, unique_indices = np.unique(
                alignments, axis=1, return_index=True
            )
            rows, items, starts = (
                array[in_bounds[unique_indices]] for array in (rows, items, starts)
            )
            columns = np.minimum(
                np.searchsorted(self._items, items) + starts // (PASSAGE_WORDS // 2),
                np.searchsorted(self._items, items, side="right") - 1,
            )
            yield *alignments, np.vecdot(vectors[rows], self._directions.T[columns])

    def _close_pairs(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text passage, item passage, cosine) that meet the cosine threshold."""
        batch_size = _COSINES_PER_BATCH // max(len(self._items), 1) + 1
        buffer = []
        num_pairs = 0
        for batch_start in range(0, len(vectors), batch_size):
            cosines = vectors[batch_start : batch_start + batch_size] @ self._directions
            hits = np.flatnonzero(cosines >= self._least_cosines)
            rows, columns = np.divmod(hits, len(self._items))
            buffer.append((batch_start + rows, columns, cosines[rows, columns]))
            if (
                num_pairs := num_pairs + len(rows)
            ) >= _CANDIDATES_PER_BATCH or batch_start + batch_size >= len(vectors):
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, num_pairs = [], 0

    def _confirmed(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        text_indices: np.ndarray,
        items: np.ndarray,
        expected_starts: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[tuple[int, int, tuple[float, bool, float]]]:
        """Yield (text index, item index, scores) for candidates confirmed by the surrounding text."""
        rules = self._rules
        item_lengths = self._matcher.sizes[items]
        padding = PASSAGE_WORDS // 2 + item_lengths // 4
        starts = np.maximum(expected_starts - padding, offsets[text_indices])
        stops = np.minimum(
            expected_starts + item_lengths + padding, offsets[text_indices + 1]
        )
        lcs_lengths = self._matcher.lengths(items, hashes, starts, stops)
        overlaps = lcs_lengths / item_lengths
        has_quote = np.zeros(len(items), bool)

        span_lengths = np.where(lcs_lengths >= rules.quoted_words, stops - starts, 0)
        ngrams, candidate_indices = self._grams(
            hashes[concat_ranges(starts, span_lengths)],
            lengths_to_offsets(span_lengths),
            items,
        )
        has_quote[candidate_indices[self._quotes.get_indexer(ngrams) >= 0]] = True
        has_min_overlap = (lcs_lengths >= rules.fewest_words) & (
            overlaps >= rules.paraphrase_overlap
        )
        for idx in np.flatnonzero(has_min_overlap | has_quote):
            words, answer = (
                hashes[starts[idx] : stops[idx]].tolist(),
                self._answers[items[idx]],
            )
            has_answer = any(
                words[i : i + len(answer)] == answer for i in range(len(words))
            )
            is_paraphrase = has_answer and lcs_lengths[idx] >= self._fewest[items[idx]]
            if is_paraphrase or has_quote[idx] or overlaps[idx] >= rules.copy_overlap:
                yield text_indices[idx], items[idx], (
                    overlaps[idx],
                    has_answer,
                    float(cosines[idx]),
                )

    def _grams(
        self, hashes: np.ndarray, offsets: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each quote-length n-gram with its item index; return the hashes and text indices."""
        ngrams = sliding_window_reduce(hashes, self._rules.quoted_words, mixed)
        text_indices = offsets_to_run_ids(offsets)
        in_bounds = np.flatnonzero(
            text_indices[: len(ngrams)] == text_indices[self._rules.quoted_words - 1 :]
        )
        return (
            mixed(ngrams[in_bounds], items[text_indices[in_bounds]].view(np.uint64)),
            text_indices[in_bounds],
        )


def _get_text_word_hashes(
    hashes: np.ndarray, offsets: np.ndarray, text_idx: int
) -> list[int]:
    return hashes[offsets[text_idx] : offsets[text_idx + 1]].tolist()
