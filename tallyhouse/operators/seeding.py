"""K-means centroid initialisation on a bounded-size summary of the data.

K-means is sensitive to initialisation, and restarts on the full data would cost many passes. Spark
therefore aggregates all rows into weighted grid cells, the restarts run on those cells, and only
the best result is used on the full data. Unlike a sample, the grid includes every outlier.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.scaling import Scaler

MAX_CELLS = 4096
RESTARTS = 16

# The finest cells are 2 ** -40 standard units wide. Each dropped bit doubles the width, and
# dropping 46 leaves only the sign of each feature.
_FINEST_BITS = 40
_DROPPED_BITS = (0, *range(20, 47))
_MAX_LOCAL_ITERATIONS = 100


def init_centroids(
    df: DataFrame, scaler: Scaler, k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return k unscaled centroids for each k in ``k_values``, at most one per distinct point."""
    if min(k_values) < 1:
        raise ValueError("k-means needs at least one centre")
    cell_means, weights = build_grid_summary(df, scaler)
    points = (cell_means - scaler.means) * scaler.factors
    initial_centroids = []
    for k in k_values:
        rng = np.random.default_rng([seed, k])
        runs = [
            _refine_centroids(
                points,
                weights,
                _init_kmeans_plus_plus(points, weights, k, rng),
                tolerance=1e-3,
            )
            for _ in range(RESTARTS)
        ]
        _, best_centroids = min(runs, key=lambda run: run[0])
        _, best_centroids = _refine_centroids(
            points, weights, best_centroids, tolerance=0.0
        )
        initial_centroids.append(best_centroids * scaler.deviations + scaler.means)
    return initial_centroids


def build_grid_summary(df: DataFrame, scaler: Scaler) -> tuple[np.ndarray, np.ndarray]:
    """Return per-cell means and row counts for the finest grid within about ``MAX_CELLS`` cells.

    Cells are uniform near the mean and widen toward the tails, as spending data is long-tailed.
    """
    cell_columns = {
        f"_cell_{axis}": F.floor(F.asinh(score) * 2.0**_FINEST_BITS)
        for axis, score in enumerate(scaler.scores())
    }
    binned = df.withColumns(cell_columns)

    def hash_cell(bits: int) -> Column:
        return F.expr(
            f"xxhash64({', '.join(f'{name} >> {bits}' for name in cell_columns)})"
        )

    dropped_bits = 0
    if scaler.row_count > MAX_CELLS:
        estimates = [
            F.hll_sketch_estimate(F.hll_sketch_agg(hash_cell(bits)))
            for bits in _DROPPED_BITS
        ]
        cell_counts = binned.agg(*estimates).first()
        dropped_bits = next(
            bits
            for bits, count in zip(_DROPPED_BITS, cell_counts)
            if count <= MAX_CELLS
        )

    means = [F.sum(name).cast("double") / F.count("*") for name in scaler.features]
    summary = sorted(
        binned.groupBy(hash_cell(dropped_bits)).agg(F.count("*"), *means).collect()
    )
    return np.array([row[2:] for row in summary]), np.array(
        [float(row[1]) for row in summary]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample a few distant candidates per centroid and keep the best."""
    selected = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = _compute_squared_distances(points, points[selected])[0]
    while len(selected) < k and min_distances.any():
        sampling_weights = weights * min_distances
        candidates = rng.choice(
            len(points), size=3, p=sampling_weights / sampling_weights.sum()
        )
        candidate_distances = np.minimum(
            min_distances, _compute_squared_distances(points, points[candidates])
        )
        best = np.argmin(candidate_distances @ weights)
        selected.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[selected]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations to convergence or the limit; return the cost and centroids."""
    centroids = centroids.copy()
    previous_cost = np.inf
    for _ in range(_MAX_LOCAL_ITERATIONS):
        distances = _compute_squared_distances(points, centroids)
        labels = distances.argmin(axis=0)
        cost = float(distances.min(axis=0) @ weights)
        if previous_cost - cost <= tolerance * cost:
            break
        cluster_weights = np.bincount(labels, weights, len(centroids))
        for axis, values in enumerate(points.T):
            weighted_sums = np.bincount(labels, weights * values, len(centroids))
            np.divide(
                weighted_sums,
                cluster_weights,
                out=centroids[:, axis],
                where=cluster_weights > 0,
            )
        previous_cost = cost
    return cost, centroids


def _compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centroid and one column per point."""
    return sum(
        np.subtract.outer(centroid, point) ** 2
        for centroid, point in zip(centroids.T, points.T)
    )
