"""Data mining job: features, elbow curve, segments, spend model, forecast and summary report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.operators import segments, spend
from tallyhouse.operators.features import build_features
from tallyhouse.operators.sampling import PLOT_SAMPLE_SIZE, SEED, draw_sample
from tallyhouse.operators.scaling import SCALER_SCHEMA
from tallyhouse.operators.segments import (
    CENTROIDS_SCHEMA,
    DEFAULT_SEGMENT_COUNT,
    SegmentModel,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import publish_tables_atomically
from tallyhouse.sources.warehouse import Warehouse


def build_warehouse_features(warehouse: Warehouse) -> DataFrame:
    """Build features for every customer in the warehouse."""
    return build_features(warehouse.facts.read(), warehouse.times.read())


def mine(
    warehouse: Warehouse,
    output: str,
    segment_count: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Fit one segmentation model and one spend model, and write all results under ``output``.

    Returns the written tables by name. Use :func:`load_segment_model` to reload the segmentation
    model from ``output``.
    """
    spark = warehouse.spark
    customers = spend.split_customers(build_warehouse_features(warehouse), seed=seed)
    elbow_curve, segment_model, spend_model = run_concurrently(
        spark,
        partial(segments.inertia_by_size, customers, seed=seed),
        partial(segments.fit_segments, customers, k=segment_count, seed=seed),
        partial(spend.train, customers),
    )
    segmented = segment_model.assign(customers)
    segment_summary = segments.describe_segments(segmented)
    assignments = segmented.select(
        "customer_id", *segment_model.scaler.features, "segment"
    )
    tables = {
        "elbow_curve": segments.build_elbow_score_table(spark, elbow_curve),
        "segments": assignments,
        "scatter": partial(segments.scatter_points, assignments),
        "plot_sample": draw_sample(assignments, "customer_id", PLOT_SAMPLE_SIZE, seed),
        "coefficients": spend_model.to_table(spark),
        "predictions": spend.predict_test_set(customers, spend_model),
        "forecast": spend.forecast(customers, spend_model),
        "report": build_mining_report(
            segment_summary, spend.evaluate_test_set(customers, spend_model)
        ),
    }
    return publish_tables_atomically(
        spark, tables | _build_model_tables(spark, segment_model), output
    )


def build_mining_report(
    segment_summary: DataFrame, evaluation_metrics: DataFrame
) -> DataFrame:
    """Build a long-format report with ``section``, ``segment``, ``metric`` and ``value`` columns."""

    def build_section(name: str, df: DataFrame, *metrics: str) -> DataFrame:
        segment = (
            F.col("segment") if "segment" in df.columns else F.lit(None).cast("int")
        )
        wide_df = df.select(
            F.lit(name).alias("section"),
            segment.alias("segment"),
            *[F.col(metric).cast("double") for metric in metrics],
        )
        return wide_df.unpivot(["section", "segment"], None, "metric", "value")

    cluster_count_df = segment_summary.agg(F.count("*").alias("total_clusters"))
    cluster_stats_df = segment_summary.withColumnRenamed("customers", "count")
    return (
        build_section("segmentation", cluster_count_df, "total_clusters")
        .union(
            build_section(
                "cluster_summary", cluster_stats_df, "count", *segments.SUMMARY_FEATURES
            )
        )
        .union(build_section("prediction", evaluation_metrics, "mse", "r2"))
    )


def save_segment_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    """Save a model's scaler statistics and centroids, overwriting any previous model."""
    publish_tables_atomically(spark, _build_model_tables(spark, model), path)


def load_segment_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load a model saved by :func:`save_segment_model` or :func:`mine`."""
    folder = Folder(spark, path).current()
    return SegmentModel.from_tables(
        spark.read.schema(SCALER_SCHEMA).parquet((folder / "scaling").path),
        spark.read.schema(CENTROIDS_SCHEMA).parquet((folder / "centres").path),
    )


def _build_model_tables(
    spark: SparkSession, model: SegmentModel
) -> dict[str, DataFrame]:
    return {
        "scaling": model.scaler.to_table(spark),
        "centres": model.centre_table(spark),
    }
