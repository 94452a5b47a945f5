"""Helpers for reading an action's task metrics from Spark's status store."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the metrics for each of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    task_lists = [status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    return [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]


def measure_peak_task_memory(df: DataFrame) -> int:
    """Evaluate the DataFrame and return the highest peak execution memory of any task, in bytes."""
    task_metrics = collect_task_metrics(
        df.sparkSession, df.write.format("noop").mode("overwrite").save
    )
    return max(metrics.peakExecutionMemory() for metrics in task_metrics)
