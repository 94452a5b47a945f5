"""A support vector machine on the gap-weighted subsequence kernel, with Nyström landmarks.

Two strings are similar if they share three-character subsequences, each down-weighted for every
character that it skips (Lodhi et al., 2002). For example, "idiot" and "idi0ot" are similar even
though they have only one trigram in common.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyhouse.llm.words import code_points, lengths_to_offsets, concat_ranges

_SUBSEQUENCE_LENGTH = 3
_CHARACTER_BITS = 21
_SUBSEQUENCES_PER_BATCH = 100_000
_STRINGS_PER_BATCH = 256
_NEWTON_STEPS = 50


class _SubsequenceFeatures(NamedTuple):
    """Features for a batch of equal-length strings. ``keys`` has one column per entry in ``rows``."""

    rows: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM expanded into per-subsequence weights, so scoring costs one kernel evaluation."""

    decay: float
    keys: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's decision value: roughly >= 1 for positives, <= -1 for negatives."""
        margins = np.full(len(strings), self.bias)
        weights = np.append(self.weights, 0.0)
        for batch in _extract_features(strings, self.decay):
            key_weights = weights[self.keys.get_indexer(batch.keys.ravel())].reshape(
                batch.keys.shape
            )
            margins[batch.rows] += batch.weights @ key_weights / batch.norms
        return margins


class Landmarks:
    """Landmark strings that span the feature space, with an inverted index of their subsequences."""

    def __init__(self, strings: Sequence[str], decay: float):
        self._strings, self._decay = strings, decay
        postings = pd.concat(
            pd.DataFrame(
                {
                    "key": batch.keys.ravel(),
                    "landmark": np.tile(batch.rows, len(batch.keys)),
                    "value": (batch.weights[:, None] / batch.norms).ravel(),
                }
            )
            for batch in _extract_features(strings, decay)
        )
        postings = postings.groupby(["key", "landmark"], as_index=False).sum()
        keys, counts = np.unique(postings["key"], return_counts=True)
        self._keys = pd.Index(keys)
        self._offsets = lengths_to_offsets(counts)
        self._landmarks = postings["landmark"].to_numpy()
        self._values = postings["value"].to_numpy()

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        """Compute the normalised kernel matrix between the strings and the landmarks."""
        num_landmarks = len(self._strings)
        kernel = np.empty((len(strings), num_landmarks), np.float32)
        # Use smaller batches because each subsequence fans out to every landmark containing it.
        for batch in _extract_features(
            strings, self._decay, _SUBSEQUENCES_PER_BATCH // 10
        ):
            key_indices = self._keys.get_indexer(batch.keys.ravel())
            matched = np.flatnonzero(key_indices >= 0)
            subsequences, columns = np.divmod(matched, len(batch.rows))
            counts = np.diff(self._offsets)[key_indices[matched]]
            posting_indices = concat_ranges(self._offsets[key_indices[matched]], counts)
            flat_indices = (
                np.repeat(columns * num_landmarks, counts)
                + self._landmarks[posting_indices]
            )
            products = (
                np.repeat(batch.weights[subsequences], counts)
                * self._values[posting_indices]
            )
            sums = np.bincount(flat_indices, products, len(batch.rows) * num_landmarks)
            kernel[batch.rows] = sums.reshape(-1, num_landmarks) / batch.norms[:, None]
        return kernel

    def fit(
        self, strings: Sequence[str], labels: np.ndarray, sample_weights: np.ndarray
    ) -> KernelMachine:
        """Fit an SVM with squared hinge loss on the Nyström features. Labels are +1 or -1."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self._strings).astype(np.float64)
        )
        above_cutoff = eigenvalues > 1e-4 * eigenvalues[-1]
        whitening = (
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        ).astype(np.float32)
        features = np.empty((len(strings), whitening.shape[1]), np.float32)
        for rows in _split_into_batches(
            np.argsort(list(map(len, strings)), kind="stable")
        ):
            features[rows] = self.kernel([strings[row] for row in rows]) @ whitening
        coefficients, bias = _fit_linear_svm(features, labels, sample_weights)
        contributions = (whitening @ coefficients)[self._landmarks] * self._values
        weights = np.add.reduceat(contributions, self._offsets[:-1])
        return KernelMachine(self._decay, self._keys, weights, bias)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _STRINGS_PER_BATCH + 1)


def _extract_features(
    strings: Sequence[str],
    decay: float,
    subsequences_per_batch: int = _SUBSEQUENCES_PER_BATCH,
) -> Iterator[_SubsequenceFeatures]:
    """Yield subsequence feature batches for non-empty strings, padded with a space at each end."""
    codepoints, offsets = code_points([f" {string} " for string in strings])
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        positions = np.array(list(combinations(range(length), _SUBSEQUENCE_LENGTH))).T
        weights = decay ** (positions[-1] - positions[0] - (_SUBSEQUENCE_LENGTH - 1))
        same_length_rows = np.flatnonzero(lengths == length)
        batch_size = subsequences_per_batch // len(weights) + 1
        for rows in np.split(
            same_length_rows, range(batch_size, len(same_length_rows), batch_size)
        ):
            characters = codepoints[offsets[rows] + np.arange(length)[:, None]].astype(
                np.int64
            )
            keys = characters[positions[0]]
            for i, char_positions in enumerate(positions[1:], start=1):
                keys |= (characters << i * _CHARACTER_BITS)[char_positions]
            yield _SubsequenceFeatures(
                rows, keys, weights, np.sqrt(_self_kernel(characters, decay))
            )


def _self_kernel(characters: np.ndarray, decay: float) -> np.ndarray:
    """Compute K(x, x) for each column by extending common subsequences one match at a time."""
    positions = np.arange(len(characters))
    gap_weights = np.tril(decay ** (positions[:, None] - positions - 1.0), -1).astype(
        np.float32
    )
    partial_kernel = matches = (characters[:, None] == characters).astype(np.float32)
    for _ in range(_SUBSEQUENCE_LENGTH - 1):
        partial_kernel = matches * (
            gap_weights @ np.tensordot(gap_weights, partial_kernel, 1)
        )
    return partial_kernel.sum(axis=(0, 1))


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the coefficients and bias by Newton's method on the rows that violate the margin."""
    l2_penalties = np.append(np.ones(features.shape[1]), 1e-3)

    def compute_slacks(theta: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ theta[:-1].astype(np.float32) + theta[-1]), 0
        )

    def compute_loss(theta: np.ndarray) -> float:
        return l2_penalties @ theta**2 + sample_weights @ compute_slacks(theta) ** 2

    params = np.zeros(len(l2_penalties))
    for _ in range(_NEWTON_STEPS):
        active_rows = np.flatnonzero(compute_slacks(params))
        hessian = np.diag(l2_penalties)
        rhs = np.zeros(len(params))
        for rows in _split_into_batches(active_rows):
            sqrt_weights = np.sqrt(sample_weights[rows])
            scaled = np.column_stack(
                [features[rows] * sqrt_weights[:, None], sqrt_weights]
            )
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (sqrt_weights * labels[rows])
        step = np.linalg.solve(hessian, rhs) - params
        best_params = min(
            (params + step * 0.5**halvings for halvings in range(6)), key=compute_loss
        )
        if compute_loss(best_params) > compute_loss(params) * (1 - 1e-4):
            break
        params = best_params
    return params[:-1], float(params[-1])
