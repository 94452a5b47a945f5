"""Test the vector index against a brute-force NumPy search."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tallyhouse.llm.neighbours import VectorIndexConfig, build_index
from tests.llm.corpus import read_table_rows


def make_embeddings_df(spark, rows: list[tuple]):
    schema = "vec_id long, embedding array<double>, list int, score int, row int"
    return spark.createDataFrame([(*row, 0, 0, 0) for row in rows], schema)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def compute_recall(
    results: list, rows: list[tuple], query_stride: int, k: int = 5
) -> float:
    """Return recall@k, also asserting that the ranks, ordering and scores are correct."""
    ids = [row[0] for row in rows]
    vectors = l2_normalize(np.array([row[1] for row in rows]))
    hits = []
    for query_id, query in zip(ids, vectors):
        if query_id % query_stride == 0:
            similarities = dict(zip(ids, (vectors * query).sum(axis=1)))
            exact_ranking = sorted(
                similarities.keys() - {query_id}, key=lambda i: (-similarities[i], i)
            )
            query_results = sorted(row for row in results if row.query_id == query_id)
            retrieved_ids = [row.vec_id for row in query_results]
            assert [row.rank for row in query_results] == list(range(1, k + 1))
            assert retrieved_ids == [i for i in exact_ranking if i in retrieved_ids]
            assert [row.score for row in query_results] == pytest.approx(
                [similarities[i] for i in retrieved_ids], abs=1e-12
            )
            hits += [i in retrieved_ids for i in exact_ranking[:k]]
    return np.mean(hits)


def test_graph_finds_nearest_centroid_and_clusters_are_balanced():
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.standard_normal((6000, 8), np.float32))
    graph = CentroidGraph.of(fit_balanced_centroids(points, 200, rng), rng)
    nearest_centroids = (points @ graph.centroids.T).argmax(axis=1)
    assert np.mean(graph.nearest(points, 16)[0][:, 0] == nearest_centroids) > 0.99
    assert np.bincount(nearest_centroids).max() < 2 * 6000 / 200


def test_blockwise_search_handles_clustered_vectors_with_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((40, 16))[rng.integers(40, size=3000)]
    vectors += 0.3 * rng.standard_normal(vectors.shape)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        make_embeddings_df(spark, rows),
        VectorIndexConfig(max_sample=1000, list_size=40, block_rows=45),
    )
    results = index.search(make_embeddings_df(spark, rows[::20]), 5).collect()
    assert compute_recall(results, rows, 20) >= 0.9
    assert (
        index.postings.select("vec_id").distinct().count()
        == 3000
        < index.list_sizes.sum()
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 2.0]),
        (2, [1e300, 1e300]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    results_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id NOT BETWEEN 2 AND 4"), 5
    )
    assert sorted(
        (row.query_id, row.vec_id, round(row.score, 6)) for row in results_df.collect()
    ) == [
        (0, 2, 0.707107),
        (0, 3, 0.707107),
        (0, 4, -1),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(make_embeddings_df(spark, []))
        .search(make_embeddings_df(spark, [(0, [1.0])]), 5)
        .collect()
        == []
    )


def test_query_meets_recall_target_on_unclustered_vectors(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(queries.nearest_neighbours(spark, data_dir).collect(), rows, 50)
        >= 0.9
    )
