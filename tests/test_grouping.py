"""Tests that large-table deduplication bounds task size and matches a plain aggregation."""

from pyspark.sql import functions as F

from tallyhouse.operators.dedup import deduplicate_rows
from tallyhouse.operators.grouping import ROWS_PER_TASK
from tests.compare import rows_of
from tests.workload import measure_peak_task_memory, collect_task_metrics


def test_deduplication_task_memory_stays_bounded_as_input_grows(spark):
    def measure_peak_memory(row_count: int) -> int:
        df = spark.range(row_count, numPartitions=1)
        df = df.selectExpr("id AS row_id", "lpad(id, 80, ' ') AS description")
        return measure_peak_task_memory(deduplicate_rows(df))

    rows_at_capacity = ROWS_PER_TASK * spark.sparkContext.defaultParallelism
    assert measure_peak_memory(2 * rows_at_capacity) < 1.25 * measure_peak_memory(
        rows_at_capacity
    )


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark):
    row_id = F.col("id")
    price = (
        F.when(row_id % 2 == 1, row_id % 1000)
        .when(row_id % 4 == 0, 0.0)
        .otherwise(-0.0)
    )
    df = spark.range(400_000).select(
        row_id.alias("row_id"),
        price.alias("price"),
        F.lit(None).cast("string").alias("code"),
    )
    deduplicated_df = deduplicate_rows(df)
    expected = [
        (0, 0.0, None, 200_000),
        *((n, float(n), None, 400) for n in range(1, 1000, 2)),
    ]
    task_metrics = collect_task_metrics(spark, deduplicated_df.collect)
    assert (
        max(task.shuffleReadMetrics().recordsRead() for task in task_metrics) < 200_000
    )
    assert sorted(rows_of(deduplicated_df)) == expected
