"""Customer segmentation: model fitting, choice of k, segment profiles and assignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio
from tallyhouse.operators.kmeans import Clustering, fit_kmeans, with_nearest_centroid
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.sampling import SEED
from tallyhouse.operators.scaling import Scaler
from tallyhouse.operators.seeding import init_centroids
from tallyhouse.schemas import BOOLEAN, DOUBLE, DOUBLE_ARRAY, INT, build_schema
from tallyhouse.session import create_small_dataframe

SPEND_AND_COUNT = ("total_price", "transaction_count")
SPEND_FREQUENCY_RECENCY = ("total_price", "purchase_frequency", "recency_days")
SUMMARY_FEATURES = ("total_price", "transaction_count", "purchase_frequency")
DEFAULT_SEGMENT_COUNT = 3
CHART_GRID_SIZE = (1000, 600)
ELBOW_K_VALUES = range(1, 10)

CENTROIDS_SCHEMA = build_schema(segment=INT, centre=DOUBLE_ARRAY, anchor=DOUBLE_ARRAY)

# The elbow curve only needs the inertia to converge; segments also need stable assignments.
_CURVE_TOLERANCE = 1e-4
_SEGMENT_TOLERANCE = 1e-8


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model. Row i of ``centres`` is the unscaled mean of segment i.

    Customers are assigned to the segment with the nearest of the ``anchors``. These equal the
    centroids, unless a fit with fixed initialisation reached the iteration limit.
    """

    scaler: Scaler
    centres: np.ndarray
    anchors: np.ndarray

    @classmethod
    def from_tables(cls, stats_df: DataFrame, centroids_df: DataFrame) -> SegmentModel:
        """Load a model from its scaler table and the output of :meth:`centre_table`."""
        rows = sorted(centroids_df.collect())
        coordinates = [
            np.array([row[name] for row in rows]) for name in ("centre", "anchor")
        ]
        return cls(Scaler.from_table(stats_df), *coordinates)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment with its centroid and anchor."""
        pairs = zip(self.centres.tolist(), self.anchors.tolist())
        return create_small_dataframe(
            spark, [(i, *pair) for i, pair in enumerate(pairs)], CENTROIDS_SCHEMA
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add each customer's ``segment``, and that segment's centroid as ``center_<feature>``."""
        if len(self.centres):
            assigned = with_nearest_centroid(customers, self.scaler, [self.anchors])
            assigned = assigned.drop("model").withColumnRenamed("nearest", "segment")
        else:
            assigned = customers.withColumn("segment", F.lit(None).cast(INT))
        return assigned.withColumns(self.centre_columns())

    def centre_columns(self) -> dict[str, Column]:
        """Return one column per feature that looks up the centroid of the row's ``segment``."""
        return {
            f"center_{name}": F.get(
                F.lit([centroid[axis] for centroid in self.centres.tolist()]).cast(
                    DOUBLE_ARRAY
                ),
                "segment",
            )
            for axis, name in enumerate(self.scaler.features)
        }


def fit_segments(
    customers: DataFrame,
    features: Sequence[str] = SPEND_AND_COUNT,
    k: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> SegmentModel:
    """Fit ``k`` segments by k-means on the standardised features of checkpointed customers.

    Segments are numbered in ascending centroid order, so their IDs are stable across runs.
    """
    scaler = Scaler.fit(customers, features)
    if not scaler.row_count:
        return _build_empty_model(scaler)
    initial_centroids = init_centroids(customers, scaler, [k], seed)
    (clustering,) = fit_kmeans(customers, scaler, initial_centroids, _SEGMENT_TOLERANCE)
    order = sorted(
        np.flatnonzero(clustering.sizes), key=lambda i: clustering.centres[i].tolist()
    )
    return SegmentModel(scaler, clustering.centres[order], clustering.centres[order])


def fit_segments_from_fixed_start(
    customers: DataFrame, features: Sequence[str] = SPEND_AND_COUNT
) -> SegmentModel:
    """Fit three segments deterministically, starting at the lowest, median and highest spender."""
    scaler = Scaler.fit(customers, features)
    if not scaler.row_count:
        return _build_empty_model(scaler)
    points = customers.select("customer_id", *features)
    ranked, row_count = number_rows(points, [features[0], "customer_id"], "rank")
    ranks = [1, row_count // 2 + 1, row_count]
    rows_by_rank = {
        row["rank"]: row for row in ranked.filter(F.col("rank").isin(ranks)).collect()
    }
    initial_centroids = np.array(
        [[float(rows_by_rank[rank][name]) for name in features] for rank in ranks]
    )
    (clustering,) = fit_kmeans(ranked, scaler, [initial_centroids], tolerance=0.0)
    return SegmentModel(scaler, clustering.centres, clustering.anchors)


def inertia_by_size(
    customers: DataFrame,
    features: Sequence[str] = SPEND_AND_COUNT,
    sizes: Sequence[int] = ELBOW_K_VALUES,
    seed: int = SEED,
) -> dict[int, float]:
    """Compute the elbow curve: for each k, the lowest inertia found with at most k segments."""
    scaler = Scaler.fit(customers, features)
    sizes = sorted(sizes)
    if not scaler.row_count:
        return dict.fromkeys(sizes, 0.0)
    initial_centroids = init_centroids(customers, scaler, sizes, seed)
    fits = fit_kmeans(customers, scaler, initial_centroids, _CURVE_TOLERANCE)
    return dict(
        zip(
            sizes,
            np.minimum.accumulate([_get_inertia(fit, scaler) for fit in fits]).tolist(),
        )
    )


def build_elbow_curve_table(
    spark: SparkSession, curve: Mapping[int, float]
) -> DataFrame:
    """Convert an elbow curve to a DataFrame of ``k`` and ``inertia``."""
    return create_small_dataframe(
        spark, curve.items(), build_schema(k=INT, inertia=DOUBLE)
    )


def compute_elbow_scores(curve: Mapping[int, float]) -> dict[int, float]:
    """Return each point's distance below the line joining the endpoints, on axes scaled to 0..1.

    This is the Kneedle measure (Satopää et al., 2011). It peaks where adding a segment no
    longer reduces the inertia by more than the average per segment.
    """
    min_k, max_k = min(curve), max(curve)
    total_drop = curve[min_k] - curve[max_k]
    if not total_drop:
        return dict.fromkeys(curve, 0.0)
    return {
        k: (curve[min_k] - curve[k]) / total_drop - (k - min_k) / (max_k - min_k)
        for k in curve
    }


def find_elbow(curve: Mapping[int, float]) -> int:
    """Return the k at the elbow of the curve, preferring the smaller k on a tie."""
    scores = compute_elbow_scores(curve)
    return max(sorted(scores), key=scores.get)


def build_elbow_score_table(
    spark: SparkSession, curve: Mapping[int, float]
) -> DataFrame:
    """Return the curve with each point's ``elbow_score`` and ``is_chosen`` marking the elbow."""
    scores = compute_elbow_scores(curve)
    best_k = find_elbow(curve)
    rows = [(k, inertia, scores[k], k == best_k) for k, inertia in curve.items()]
    schema = build_schema(k=INT, inertia=DOUBLE, elbow_score=DOUBLE, is_chosen=BOOLEAN)
    return create_small_dataframe(spark, rows, schema)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, size rank, and mean spend, transaction count and frequency."""
    customer_count = F.count("*")
    segments = segmented.groupBy("segment").agg(
        customer_count.alias("customers"),
        *[ratio(F.sum(name), customer_count).alias(name) for name in SUMMARY_FEATURES],
    )
    entry = F.struct((-F.col("customers")).alias("_rank"), *segments.columns)
    sorted_by_size = segments.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_by_size.select(F.posexplode("entries")).select(
        *[f"col.{name}" for name in segments.columns],
        (F.col("pos") + 1).alias("size_place"),
    )


def scatter_points(
    segmented: DataFrame, grid_size: Sequence[int] = CHART_GRID_SIZE
) -> DataFrame:
    """Bin customers by segment and chart cell, returning each bin's count and mean position.

    ``cell_x`` bins spend and ``cell_y`` bins transaction count, each over its full range.
    """
    min_max_exprs = [agg(name) for name in SPEND_AND_COUNT for agg in (F.min, F.max)]
    bounds = segmented.agg(*min_max_exprs).first()
    cell_columns = []
    for axis, name, num_cells, (low, high) in zip(
        "xy", SPEND_AND_COUNT, grid_size, batched(bounds, 2)
    ):
        # Integer division keeps a value exactly on a cell boundary out of the cell below.
        span = high - low if high != low else 1
        cell = F.call_function(
            "div", (F.col(name) - (low or 0)) * num_cells, F.lit(span)
        )
        cell_columns.append(
            F.least(cell, F.lit(num_cells - 1)).cast(INT).alias(f"cell_{axis}")
        )
    customer_count = F.count("*")
    means = [ratio(F.sum(name), customer_count).alias(name) for name in SPEND_AND_COUNT]
    return segmented.groupBy("segment", *cell_columns).agg(
        customer_count.alias("customers"), *means
    )


def _build_empty_model(scaler: Scaler) -> SegmentModel:
    return SegmentModel(scaler, np.empty(0), np.empty(0))


def _get_inertia(clustering: Clustering, scaler: Scaler) -> float:
    """Return the inertia, known exactly for one centroid as each z-score has a mean square of 1."""
    if len(clustering.centres) == 1:
        return float(scaler.row_count * np.count_nonzero(scaler.deviations))
    return clustering.inertia
