"""K-means implemented as iterative Spark aggregations, fitting multiple models at once.

MLlib's ``KMeans`` fits one k at a time from one random initialization, rejects k = 1 and does not
accept initial centroids. An elbow curve would need nine separate runs, each sensitive to a few very
large customers. Here one pass over the data runs an iteration of Lloyd's algorithm for every model,
and only one row per centroid is collected to the driver.

Centroids are stored in the original feature units; distances use standardized units.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.scaling import Scaler

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each row to its nearest input centroid in ``anchors``.

    ``centres`` holds the updated centroids, i.e. the cluster means (an empty cluster keeps its
    input centroid). ``inertia`` is the sum of squared distances to the updated centroids.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def with_nearest_centroid(
    df: DataFrame, scaler: Scaler, models: Sequence[np.ndarray]
) -> DataFrame:
    """Return each row once per ``model``, with the index of its ``nearest`` centroid.

    Ties go to the lowest index. Centroids are passed as array values rather than inlined as
    constants, so Spark compiles the generated code once and reuses it as they change.
    """
    num_features = len(scaler.features)
    max_k = max(len(centroids) for centroids in models)

    def build_squared_distance_sql(cluster: int) -> str:
        diffs = [
            f"(`{name}` - get(_centres, {cluster * num_features + axis})) * {factor!r}D"
            for axis, (name, factor) in enumerate(
                zip(_get_axis_columns(scaler), scaler.factors)
            )
        ]
        return " + ".join(f"({diff}) * ({diff})" for diff in diffs)

    distances = {
        f"_distance_{cluster}": F.expr(build_squared_distance_sql(cluster))
        for cluster in range(max_k)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(distances)
    )
    centroid_literals = [
        ", ".join(f"{value!r}D" for value in centroids.ravel().tolist())
        for centroids in models
    ]
    explode_models_sql = f"posexplode(array({', '.join(f'array({values})' for values in centroid_literals)}))"
    cast_exprs = [
        f"double(`{name}`) AS {axis}"
        for name, axis in zip(scaler.features, _get_axis_columns(scaler))
    ]
    return (
        df.selectExpr("*", *cast_exprs, f"{explode_models_sql} AS (model, _centres)")
        .withColumns(distances)
        .withColumn("_least", F.expr(f"least({', '.join(distances)}, NULL)"))
        .select(
            *df.columns, "model", F.expr(f"CASE _least {when_clauses} END AS nearest")
        )
    )


def fit_kmeans(
    df: DataFrame,
    scaler: Scaler,
    initial_centroids: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm until each model's relative inertia reduction is at most ``tolerance``.

    Decimal and integer features are summed exactly, so for them a tolerance of 0 iterates until no
    cluster assignment changes. ``df`` is scanned once per iteration and should be checkpointed.
    """
    active_models, results = dict(enumerate(initial_centroids)), {}
    for _ in range(max_iterations):
        if not active_models:
            break
        updated = dict(
            zip(
                active_models,
                _run_lloyd_iteration(df, scaler, list(active_models.values())),
            )
        )
        results |= updated
        active_models = {
            model: clustering.centres
            for model, clustering in updated.items()
            if _compute_inertia_reduction(clustering, scaler)
            > tolerance * clustering.inertia
        }
    return [results[model] for model in range(len(initial_centroids))]


def _run_lloyd_iteration(
    df: DataFrame, scaler: Scaler, models: list[np.ndarray]
) -> list[Clustering]:
    sums = ", ".join(f"double(sum(`{name}`))" for name in scaler.features)
    variances = ", ".join(
        f"if(min(`{name}`) < max(`{name}`), var_pop(`{name}`), 0)"
        for name in scaler.features
    )
    cluster_stats = (
        with_nearest_centroid(df, scaler, models)
        .groupBy("model", "nearest")
        .agg(F.count("*"), F.expr(f"array({sums})"), F.expr(f"array({variances})"))
    )
    new_centroids = [centroids.copy() for centroids in models]
    sizes = [np.zeros(len(centroids), dtype=np.int64) for centroids in models]
    inertias = [0.0] * len(models)
    for model, cluster, size, total, variance in sorted(cluster_stats.collect()):
        new_centroids[model][cluster] = np.divide(total, size)
        sizes[model][cluster] = size
        inertias[model] += size * float(np.square(scaler.factors) @ variance)
    return [
        Clustering(*fields) for fields in zip(models, new_centroids, sizes, inertias)
    ]


def _compute_inertia_reduction(clustering: Clustering, scaler: Scaler) -> float:
    """Return the decrease in inertia from moving the centroids to their cluster means."""
    shifts = (clustering.centres - clustering.anchors) * scaler.factors
    return float(clustering.sizes @ np.square(shifts).sum(axis=1))


def _get_axis_columns(scaler: Scaler) -> list[str]:
    return [f"_axis_{axis}" for axis in range(len(scaler.features))]
