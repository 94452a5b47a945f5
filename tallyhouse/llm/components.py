"""Distributed connected components.

Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The edge count never grows, and the algorithm converges in few
iterations even on long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored
from tallyhouse.operators.joins import lookup


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is an edge list with columns ``left`` and ``right``. Each iteration is materialized to
    truncate the lineage, and high-degree nodes are salted to mitigate skew.
    """
    edges = stored(_canonicalize_edges(pairs))
    while not _is_star_forest(edges):
        min_neighbors = stored(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        small_star_df = lookup(edges, min_neighbors, ["node"])
        source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        edges = stored(
            small_star_df.select(
                source_node.alias("node"), F.col("lowest").alias("root")
            )
        )

        min_neighbors = stored(
            edges.groupBy(F.col("node").alias("via")).agg(F.min("root").alias("root"))
        )
        large_star_df = lookup(
            edges.withColumnRenamed("root", "via"), min_neighbors, ["via"], "left"
        )
        edges = stored(
            large_star_df.select(
                "node", F.coalesce("root", "via").alias("root")
            ).distinct()
        )
    return edges


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("root")
    return pairs.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor must have degree 1."""
    endpoints = edges.select(F.posexplode(F.array("root", "node")).alias("down", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("down").alias("down"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("down") == 1) & (F.col("degree") > 1)).isEmpty()
