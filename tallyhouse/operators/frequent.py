"""Approximate the most frequent values of a column in bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches are merged in two stages to limit how many any single task has to merge.
_MERGE_GROUPS = 1024


def frequent_values(
    rows: DataFrame, value: Column, top_k: int, max_tracked: int
) -> DataFrame:
    """Return up to ``top_k`` rows of ``item``, estimated ``count`` and the exact row ``total``.

    The error in each count is at most 3.5 / ``max_tracked`` of the total.
    """
    sketches = rows.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", value, F.lit(max_tracked)).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Without a grouping key, the merge would also run on empty partitions, where Spark 4.1 fails.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return merged.select(F.inline(items), "total")
