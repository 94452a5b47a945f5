"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

The design follows "SPANN" (Chen et al., 2021). Each vector is assigned to its nearest centroid, and
vectors near a boundary are replicated to a few more. A query finds centroids through an in-memory
graph and probes the lists whose distance is within a pruning ratio of the nearest one's. The ratio
is calibrated against an exhaustive search, so recall does not depend on how clustered the data is.

Input DataFrames have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is null, or
if its vector is null, is zero, contains a null or non-finite component, or does not have the most
common dimension. Rows that share an id are treated as one item, scored by its nearest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tallyhouse.llm.tables import stored
from tallyhouse.llm.tasks import CachedBroadcast

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_POSTING_BEAM_WIDTH = 24
_MIN_PROBED_LISTS = 4
_QUERIES_PER_BATCH = 32
_PAIRS_AT_ONCE = 4096
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndexConfig:
    """Configuration for building and searching a vector index.

    Centroids are fitted on at most ``max_sample`` vectors, targeting ``list_size`` vectors per
    list. Each vector is assigned to up to ``replicas`` lists within ``replica_ratio`` times the
    distance to its nearest centroid. The pruning ratio is the lowest that achieves
    ``target_recall`` on the top ``calibration_neighbours`` of ``calibration_queries`` sampled
    vectors. ``block_rows`` limits how many rows a task compares at once.
    """

    max_sample: int = 65_536
    list_size: int = 128
    replicas: int = 4
    replica_ratio: float = 1.2
    target_recall: float = 0.96
    calibration_queries: int = 256
    calibration_neighbours: int = 5
    block_rows: int = 2048
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """Materialized posting lists with their sizes, centroid graph and pruning ratio."""

    postings: DataFrame
    list_sizes: np.ndarray
    graph: CentroidGraph
    ratio: float
    rules: VectorIndexConfig

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours, excluding self-matches.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by
        the smaller id. To handle skew, large or heavily queried lists are split into blocks that
        are compared in separate tasks.
        """
        router = CachedBroadcast(queries.sparkSession, _QueryRouter(self, k))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, list_ids in router.value.choose(_normalize_embeddings(batch)):
                    yield batch.take(rows).append_column("list", pa.array(list_ids))

        def search_block(query_block: pa.Table, posting_block: pa.Table) -> pa.Table:
            return _find_nearest_in_block(query_block, posting_block, k)

        valid_queries = _filter_by_dimension(
            filter_valid_vectors(queries), self.graph.centroids.shape[1]
        )
        probes = stored(
            _with_row_id(
                valid_queries.mapInArrow(route_queries, _posting_schema(valid_queries))
            )
        )
        sizes = _count_list_sizes(probes, len(self.list_sizes)), self.list_sizes
        num_query_blocks, num_posting_blocks = (
            _block_counts(size, self.rules.block_rows) for size in sizes
        )
        probes = probes.withColumn("across", _assign_block(num_query_blocks))
        probes = probes.withColumn("down", _explode_blocks(num_posting_blocks))
        postings = self.postings.withColumn("down", _assign_block(num_posting_blocks))
        postings = postings.where(num_query_blocks > 0).withColumn(
            "across", _explode_blocks(num_query_blocks)
        )
        grouped = [df.groupBy("list", "across", "down") for df in (probes, postings)]
        return _rank_top_k(
            grouped[0].cogroup(grouped[1]).applyInArrow(search_block, _SCORES_SCHEMA), k
        )


def build_index(
    vectors: DataFrame, rules: VectorIndexConfig = VectorIndexConfig()
) -> VectorIndex:
    """Fit centroids on a bounded sample, index all valid rows, and calibrate the pruning ratio."""
    valid_df = filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = _filter_by_dimension(valid_df, dimension)

    # Downsample before the limit so that each task does not send a full-size sample.
    sample_hash = F.xxhash64("vec_id", "embedding", F.lit(rules.seed))
    downsampled_df = valid_df.where(
        sample_hash % max(count // rules.max_sample, 1) == 0
    ).distinct()
    sample = downsampled_df.orderBy(sample_hash).limit(rules.max_sample).toArrow()
    points = np.unique(_normalize_embeddings(sample).astype(np.float32), axis=0)
    points = points if len(points) else np.eye(1, dimension, dtype=np.float32)
    num_lists = max(min(count // rules.list_size, len(points) // 8), 1)
    rng = np.random.default_rng(rules.seed)
    graph = CentroidGraph.of(fit_balanced_centroids(points, num_lists, rng), rng)
    broadcast_graph = CachedBroadcast(vectors.sparkSession, graph)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, list_ids = _assign_posting_lists(
                _normalize_embeddings(batch), broadcast_graph.value, rules
            )
            yield batch.take(rows).append_column("list", pa.array(list_ids))

    postings = stored(
        _with_row_id(valid_df.mapInArrow(build_postings, _posting_schema(valid_df)))
    )
    index = VectorIndex(
        postings, _count_list_sizes(postings, num_lists), graph, math.inf, rules
    )
    if num_lists <= _MIN_PROBED_LISTS:
        return index
    return replace(
        index,
        ratio=_calibrate_pruning_ratio(
            index, valid_df, sample[: rules.calibration_queries]
        ),
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search over valid vectors for a small query set, to measure recall."""
    broadcast_queries = CachedBroadcast(
        vectors.sparkSession, queries.take(np.arange(len(queries)))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_in_block(
                broadcast_queries.value, batch, k
            ).to_batches()

    return _rank_top_k(vectors.mapInArrow(search_partition, _SCORES_SCHEMA), k)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


class _QueryRouter:
    """Routes queries to all lists within the pruning ratio, and enough for ``k`` neighbours."""

    def __init__(self, index: VectorIndex, k: int):
        self._graph = index.graph
        self._sizes = index.list_sizes
        self._ratio = index.ratio
        self._fewest_postings = (k + 1) * index.rules.replicas

    def choose(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and list ids, widening the beam until it covers the ratio."""
        step = 8 * _QUERIES_PER_BATCH
        for rows in np.split(np.arange(len(vectors)), range(step, len(vectors), step)):
            beam_width = _POSTING_BEAM_WIDTH
            while len(rows):
                list_ids, distances = self._graph.nearest(vectors[rows], beam_width)
                preceding_postings = (
                    np.cumsum(self._sizes[list_ids], axis=1) - self._sizes[list_ids]
                )
                selected = distances <= self._ratio * distances[:, :1]
                selected |= preceding_postings < self._fewest_postings
                selected[:, :_MIN_PROBED_LISTS] = True
                is_complete = ~selected[:, -1] | (beam_width >= len(self._sizes))
                selected &= is_complete[:, None] & (self._sizes[list_ids] > 0)
                yield rows[selected.nonzero()[0]], list_ids[selected]
                rows = rows[~is_complete]
                beam_width = 2 * beam_width


def _assign_posting_lists(
    vectors: np.ndarray, graph: CentroidGraph, rules: VectorIndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to posting lists, returning row indices and list ids.

    A list is skipped if its centroid is closer to an already selected centroid than to the vector.
    """
    list_ids, distances = graph.nearest(vectors, _POSTING_BEAM_WIDTH)
    eligible = distances <= rules.replica_ratio * distances[:, :1]
    selected = np.zeros_like(eligible)
    for _ in range(rules.replicas):
        rows = np.flatnonzero(eligible.any(axis=1))
        best_ranks = eligible[rows].argmax(axis=1)
        selected[rows, best_ranks], eligible[rows, best_ranks] = True, False
        best_centroids = graph.centroids[list_ids[rows, best_ranks]]
        for rank in range(list_ids.shape[1]):
            centroid_distances = 1 - np.einsum(
                "vd,vd->v", best_centroids, graph.centroids[list_ids[rows, rank]]
            )
            eligible[rows, rank] &= centroid_distances >= distances[rows, rank]
    return selected.nonzero()[0], list_ids[selected]


def _calibrate_pruning_ratio(
    index: VectorIndex, vectors: DataFrame, queries: pa.Table
) -> float:
    """Return the pruning ratio needed to reach the target recall on ``queries``."""
    ground_truth = find_exact_neighbours(
        vectors, queries, index.rules.calibration_neighbours
    )
    assignments = index.postings.join(F.broadcast(ground_truth), "vec_id").select(
        "query_id", "vec_id", "list"
    )
    assignments = assignments.distinct().toArrow().to_pandas()
    if assignments.empty:
        return math.inf
    distances = np.maximum(
        1 - _normalize_embeddings(queries) @ index.graph.centroids.T, 1e-6
    )
    ratios = distances / distances.min(axis=1, keepdims=True)
    row_by_query_id = {
        query_id: row for row, query_id in enumerate(queries["vec_id"].to_pylist())
    }
    assignments["ratio"] = ratios[
        assignments["query_id"].map(row_by_query_id), assignments["list"]
    ]
    min_ratios = assignments.groupby(["query_id", "vec_id"])["ratio"].min()
    return float(min_ratios.quantile(index.rules.target_recall, "higher"))


def _find_nearest_in_block(
    query_block: pa.Table, posting_block: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within one block.

    A matrix product selects the candidates. Its rounding depends on the block shape, so candidates
    are rescored pairwise to give identical vectors identical scores across blocks.
    """
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = posting_block["vec_id"].to_numpy()
    results = [
        pd.DataFrame(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.empty(0)}
        )
    ]
    queries = _normalize_embeddings(query_block)
    vectors = _normalize_embeddings(posting_block)
    num_candidates = min(k + 1 + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    for start in range(0, len(query_ids) if len(vec_ids) else 0, _QUERIES_PER_BATCH):
        approx_scores = queries[start : start + _QUERIES_PER_BATCH] @ vectors.T
        thresholds = np.partition(approx_scores, -num_candidates, axis=1)[
            :, [-num_candidates]
        ]
        pairs = np.argwhere(approx_scores >= thresholds - _ROUNDING_TOLERANCE) + (
            start,
            0,
        )
        batches = np.array_split(pairs, len(pairs) // _PAIRS_AT_ONCE + 1)
        scores = [
            (queries[batch[:, 0]] * vectors[batch[:, 1]]).sum(axis=1)
            for batch in batches
        ]
        columns = query_ids[pairs[:, 0]], vec_ids[pairs[:, 1]], np.concatenate(scores)
        scored = pd.DataFrame(dict(zip(results[0], columns)))[columns[0] != columns[1]]
        scored = scored.sort_values(["score", "vec_id"], ascending=[False, True])
        results.append(
            scored.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
    return pa.Table.from_pandas(pd.concat(results), preserve_index=False)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    max_scores = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _normalize_embeddings(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.chunked_array(batch["embedding"]).combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(batch), -1 if len(batch) else 1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.where(F.size("embedding") == dimension)


def _posting_schema(vectors: DataFrame) -> str:
    return f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, list long"


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("row", F.monotonically_increasing_id())


def _count_list_sizes(df: DataFrame, num_lists: int) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(num_lists)])


def _block_counts(sizes: np.ndarray, block_rows: int) -> Column:
    """Return a column with the number of blocks that each row's list is split into."""
    return F.expr(f"array({', '.join(map(str, -(-sizes // block_rows)))})")[
        F.col("list")
    ]


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("row"), num_blocks).cast("int")


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))
