"""Latent semantic analysis of passages, using a distributed randomised SVD of their TF-IDF matrix.

Texts are split into 32-word passages with 50% overlap, and words are hashed to a fixed number of
features. With A as the matrix of L2-normalised passage vectors, tasks compute partial sums of
``A.T @ A @ Omega`` for a random test matrix Omega. The size of this sketch is independent of the
corpus, and the right singular vectors are recovered from it (Halko, Martinsson and Tropp, 2011,
using the Nystrom method).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.tasks import CachedBroadcast, iter_text_batches
from tallyhouse.llm.words import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    find_true_runs,
    hash_words,
)

PASSAGE_WORDS = 32
NUM_FEATURES = 2**15

_HALF_PASSAGE_WORDS = PASSAGE_WORDS // 2
# An extra feature with zero weight pads the last passage of each text.
_PADDING_INDEX = NUM_FEATURES
_PASSAGES_AT_ONCE = 50_000
_HALF_PASSAGES_PER_BATCH = 64
_ONES = np.ones(_HALF_PASSAGE_WORDS, np.float32)
_PASSAGES_PER_SKETCH = 2_000_000
_ROWS_PER_STRIP = 16
_SKETCH_BLOCKS = 16
_OVERSAMPLING = 8


@dataclass(frozen=True)
class Passages:
    """A batch of passages, where passage ``i`` starts at word ``starts[i]`` of text ``owners[i]``.

    Its features are rows ``firsts[i]`` and ``firsts[i] + 1`` of ``halves``. Matrix products are
    computed per half-passage, so each word is processed only once despite the overlap.
    """

    halves: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[Passages]:
        """Split hashed texts into batches of passages. Texts without words yield no passages."""
        lengths = np.diff(offsets)
        half_counts = np.where(
            lengths > 0, np.maximum(-(-lengths // _HALF_PASSAGE_WORDS), 2), 0
        )
        half_offsets = lengths_to_offsets(half_counts)
        passage_counts = np.maximum(half_counts - 1, 0)
        halves = np.full(
            (half_offsets[-1], _HALF_PASSAGE_WORDS), _PADDING_INDEX, np.uint16
        )
        halves.ravel()[
            concat_ranges(half_offsets[:-1] * _HALF_PASSAGE_WORDS, lengths)
        ] = hashes & (NUM_FEATURES - 1)
        all_first_halves = concat_ranges(half_offsets[:-1], passage_counts)
        all_text_ids = offsets_to_run_ids(lengths_to_offsets(passage_counts))
        for batch_start in range(0, len(all_first_halves), _PASSAGES_AT_ONCE):
            batch = slice(batch_start, batch_start + _PASSAGES_AT_ONCE)
            first_halves = all_first_halves[batch]
            text_ids = all_text_ids[batch]
            starts = (first_halves - half_offsets[text_ids]) * _HALF_PASSAGE_WORDS
            yield cls(
                halves[first_halves[0] : first_halves[-1] + 2],
                first_halves - first_halves[0],
                text_ids,
                starts,
            )

    def distinct_features(self) -> np.ndarray:
        """Return the features of all passages, deduplicated within each passage."""
        rows, is_duplicate = self._sorted_rows()
        return rows[~is_duplicate]

    def squared_norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each TF-IDF vector."""
        rows, is_duplicate = self._sorted_rows()
        half_sums = (idf**2).take(self.halves).sum(axis=1)
        starts, stops = find_true_runs(is_duplicate.ravel())
        cross_terms = (
            (stops - starts) * (stops - starts + 1) * idf[rows.ravel()[starts]] ** 2
        )
        correction = np.bincount(
            starts // PASSAGE_WORDS, cross_terms, len(rows)
        ).astype(np.float32)
        return half_sums[self.firsts] + half_sums[self.firsts + 1] + correction

    def times(self, matrix: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Multiply the scaled term counts by ``matrix``. Result rows not in ``firsts`` are zero."""
        factors = np.zeros((len(self.halves) - 1, 1), np.float32)
        factors[self.firsts, 0] = scales
        product = np.empty((len(factors), matrix.shape[1]), np.float32)
        for start in range(0, len(product), _HALF_PASSAGES_PER_BATCH):
            batch = slice(start, start + _HALF_PASSAGES_PER_BATCH)
            sums = _ONES @ matrix.take(self.halves[start : batch.stop + 1], axis=0)
            np.multiply(sums[:-1] + sums[1:], factors[batch], out=product[batch])
        return product

    def add_transposed_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Multiply the transposed term counts by a :meth:`times` result and add it to ``total``."""
        by_half = np.empty((len(self.halves), matrix.shape[1]), np.float32)
        by_half[[0, -1]] = matrix[[0, -1]]
        np.add(matrix[:-1], matrix[1:], out=by_half[1:-1])
        half_indices = (
            np.argsort(self.halves, axis=None, kind="stable") // _HALF_PASSAGE_WORDS
        )
        counts = np.bincount(self.halves.ravel())[:NUM_FEATURES]
        offsets = lengths_to_offsets(counts)
        for count in np.unique(counts[counts > 0]):
            feature_group = np.flatnonzero(counts == count)
            step = _HALF_PASSAGES_PER_BATCH * _HALF_PASSAGE_WORDS // count + 1
            for features in np.split(
                feature_group, range(step, len(feature_group), step)
            ):
                rows = half_indices[offsets[features] + np.arange(count)[:, None]]
                total[features] += by_half.take(rows, axis=0).sum(axis=0)

    def _sorted_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted features and a mask of those equal to their predecessor."""
        rows = np.hstack(
            [self.halves[self.firsts], self.halves[self.firsts + 1]], dtype=np.int32
        )
        rows.sort(axis=1)
        is_duplicate = np.zeros(rows.shape, bool)
        is_duplicate[:, 1:] = rows[:, 1:] == rows[:, :-1]
        return rows, is_duplicate


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model with passage-level IDF weights and IDF-weighted right singular vectors."""

    idf: np.ndarray
    weighted_basis: np.ndarray
    singular_values: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        scales = passages.squared_norms(self.idf) ** -0.5
        return passages.times(self.weighted_basis, scales)[passages.firsts]


def fit_latent_space(
    corpora: list[DataFrame], rank: int, power_iterations: int = 0, seed: int = 42
) -> LatentSpace:
    """Fit a latent space on the passages of ``corpora``, each a DataFrame with one text column.

    Each corpus has the same total weight, so a small one influences the fit as much as a large one.
    The input is scanned twice, plus once per power iteration.
    """
    spark = corpora[0].sparkSession
    frequencies = np.zeros((len(corpora), NUM_FEATURES + 1))
    for texts, counts in zip(corpora, frequencies):
        _accumulate_partial_matrices(texts, _count_passage_frequencies, counts[:, None])
    sizes = [counts[_PADDING_INDEX] for counts in frequencies]
    idf = (1 + np.log((1 + sum(sizes)) / (1 + sum(frequencies)))).astype(np.float32)
    idf[_PADDING_INDEX] = 0

    shape = NUM_FEATURES + 1, rank + _OVERSAMPLING

    def generate_test_matrix() -> np.ndarray:
        return np.random.default_rng(seed).standard_normal(shape, np.float32)

    def compute_sketch(get_test_matrix: Callable[[], np.ndarray]) -> np.ndarray:
        def sketch_partition(batches: Iterator[Passages]) -> np.ndarray:
            weighted = get_test_matrix() * idf[:, None]
            total = np.zeros(shape, np.float32)
            for passages in batches:
                rows = passages.times(weighted, 1 / passages.squared_norms(idf))
                passages.add_transposed_times(rows, total)
            return total

        product = np.zeros(shape, np.float32)
        parallelism = spark.sparkContext.defaultParallelism
        for texts, size in zip(corpora, sizes):
            # Each task emits a full-size sketch, so its input should be much larger than that.
            num_partitions = max(parallelism, math.ceil(size / _PASSAGES_PER_SKETCH))
            _accumulate_partial_matrices(
                texts.coalesce(num_partitions),
                sketch_partition,
                product,
                1 / max(size, 1),
            )
        return np.multiply(product, idf[:, None], out=product)

    def run_power_iteration(
        get_test_matrix: Callable[[], np.ndarray],
    ) -> Callable[[], np.ndarray]:
        basis = CachedBroadcast(spark, np.linalg.qr(compute_sketch(get_test_matrix)).Q)
        return lambda: basis.value

    # Tasks generate the initial test matrix from the seed, so only later ones are broadcast.
    get_test_matrix = generate_test_matrix
    for _ in range(power_iterations):
        get_test_matrix = run_power_iteration(get_test_matrix)
    sketch = compute_sketch(get_test_matrix)
    scales, eigenvectors = _leading_eigenpairs(get_test_matrix().T @ sketch, shape[1])
    whitening = eigenvectors / np.sqrt(scales)
    # The whitened sketch times its transpose approximates A.T @ A. Whiten one block at a time.
    blocks = (rows @ whitening for rows in np.array_split(sketch, _SKETCH_BLOCKS))
    eigenvalues, eigenvectors = _leading_eigenpairs(
        sum(block.T @ block for block in blocks), rank
    )
    sketch *= idf[:, None]
    return LatentSpace(
        idf,
        sketch @ (whitening @ eigenvectors / np.sqrt(eigenvalues)),
        np.sqrt(eigenvalues),
    )


def _leading_eigenpairs(
    matrix: np.ndarray, max_rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_rank`` leading eigenpairs, dropping those within rounding error of zero."""
    values, vectors = np.linalg.eigh((matrix + matrix.T).astype(np.float64) / 2)
    top_indices = np.flatnonzero(values > 1e-5 * values.max(initial=0))[::-1][:max_rank]
    return values[top_indices].astype(np.float32), vectors[:, top_indices].astype(
        np.float32
    )


def _count_passage_frequencies(batches: Iterator[Passages]) -> np.ndarray:
    """Count the passages containing each feature. The padding row holds the total passage count."""
    counts = np.zeros((NUM_FEATURES + 1, 1))
    for passages in batches:
        features = passages.distinct_features()
        counts[:NUM_FEATURES, 0] += np.bincount(features, minlength=NUM_FEATURES)[
            :NUM_FEATURES
        ]
        counts[_PADDING_INDEX] += len(passages.firsts)
    return counts


def _accumulate_partial_matrices(
    texts: DataFrame,
    share: Callable[[Iterator[Passages]], np.ndarray],
    total: np.ndarray,
    weight: float = 1.0,
) -> None:
    """Run ``share`` per partition, sum the matrices by row strip in Spark, and add to ``total``."""

    def emit_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_batches(batches)
        matrix = share(
            passages
            for batch in text_batches
            for passages in Passages.of(*hash_words(batch))
        )
        starts = (
            np.unique(np.flatnonzero(matrix.any(axis=1)) // _ROWS_PER_STRIP)
            * _ROWS_PER_STRIP
        )
        strips = [
            matrix[start : start + _ROWS_PER_STRIP].astype("<f4").tobytes()
            for start in starts
        ]
        yield pa.record_batch({"first": starts, "strip": pa.array(strips, pa.binary())})

    def sum_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, strip in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + np.frombuffer(strip, "<f4").astype(
                    np.float64
                )
        strips = pa.array(
            [strip.astype("<f4").tobytes() for strip in sums.values()], pa.binary()
        )
        yield pa.record_batch({"first": pa.array(sums, pa.int64()), "strip": strips})

    schema = "first long, strip binary"
    sums_df = (
        texts.mapInArrow(emit_strips, schema)
        .repartition("first")
        .mapInArrow(sum_strips, schema)
    )
    for start, strip in sums_df.collect():
        rows = total[start : start + _ROWS_PER_STRIP]
        rows += weight * np.frombuffer(strip, "<f4").reshape(rows.shape)
