"""Queries that replay stored tables through the streaming jobs.

Each input arrives in several micro-batches. The job is stopped after every batch and resumed from
its checkpoint, and the result is read from its sink after the last batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.facts import spelt_out
from tallyhouse.queries.inputs import (
    RULES,
    invoice_lines,
    make_output_path,
    staged_lines,
    workbook_files,
)
from tallyhouse.schemas import (
    FACT_KEY,
    RAW_LINES_SCHEMA,
    STAGED_LINES_SCHEMA,
    WORKBOOK_LINES_SCHEMA,
)
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import INVALID_FILES_SCHEMA
from tallyhouse.streaming import figures, intake
from tallyhouse.streaming.replay import replay_files, replay_table


def stream_validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed raw lines, and return each line's status and, if valid, typed values."""
    accepted = _create_table(spark, "accepted", intake.ACCEPTED_LINES_SCHEMA)
    quarantine = _create_table(spark, "quarantine", intake.QUARANTINED_LINES_SCHEMA)
    job = partial(
        intake.validate_lines, accepted=accepted, quarantine=quarantine, rules=RULES
    )
    replay_table(invoice_lines(spark, data_dir).to(RAW_LINES_SCHEMA), "row_id", job)
    valid_lines = accepted.read().select(
        "row_id",
        F.lit("ok").alias("status"),
        "customer_id",
        "invoice_date",
        "total_price",
    )
    invalid_lines = quarantine.read().select("row_id", F.col("reason").alias("status"))
    return valid_lines.unionByName(invalid_lines, allowMissingColumns=True)


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of lines and return the remaining rows."""
    sink = _create_table(spark, "lines", STAGED_LINES_SCHEMA)
    job = partial(intake.drop_repeated_lines, output=sink)
    replay_table(staged_lines(spark, data_dir), "row_id", job)
    key_columns = "customer_id", "invoice_date", "stock_code"
    return sink.read().select(
        "row_id", *key_columns, "invoice_no", "quantity", "unit_price"
    )


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines into an empty warehouse, and return denormalized totals per fact key."""
    root = make_output_path(spark, "warehouse")
    replay_table(
        staged_lines(spark, data_dir), "row_id", partial(intake.load_lines, root=root)
    )
    tables = Warehouse.at(spark, root).read()
    sums = [F.sum(name).alias(name) for name in ("quantity", "total_price")]
    return spelt_out(tables.facts.groupBy(*FACT_KEY).agg(*sums), tables, tables.facts)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily sales totals as lines arrive, including late data."""
    sink = _create_table(spark, "days", figures.DAILY_SALES_SCHEMA)
    job = partial(figures.track_daily_sales, output=sink)
    replay_table(staged_lines(spark, data_dir), "row_id", job)
    return sink.read()


def stream_country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each country's revenue, order count and customer count as lines arrive."""
    sink = _create_table(spark, "countries", figures.COUNTRY_KPIS_SCHEMA)
    job = partial(figures.track_country_kpis, output=sink)
    replay_table(staged_lines(spark, data_dir), "row_id", job)
    return sink.read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each month's top ten products by revenue as facts are appended."""
    warehouse = Warehouse.open(spark, data_dir)
    totals = _create_table(spark, "totals", figures.PRODUCT_TOTALS_SCHEMA)
    ranking = _create_table(spark, "ranking", figures.MONTHLY_RANKING_SCHEMA)
    job = partial(
        figures.track_top_products, warehouse=warehouse, totals=totals, ranking=ranking
    )
    replay_table(warehouse.facts.read(), "time_id", job)
    return ranking.read()


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer features as facts are appended."""
    warehouse = Warehouse.open(spark, data_dir)
    features = figures.get_feature_table(spark, make_output_path(spark, "features"))
    job = partial(
        figures.track_customer_features, warehouse=warehouse, features=features
    )
    replay_table(warehouse.facts.read(), "time_id", job)
    return features.read().drop("month", "year")


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive, and return per-file totals from the raw table."""
    lines = _create_table(spark, "lines", WORKBOOK_LINES_SCHEMA)
    quarantine = _create_table(spark, "quarantine", INVALID_FILES_SCHEMA)
    job = partial(intake.watch_workbooks, lines=lines, quarantine=quarantine)
    replay_files(workbook_files(spark, data_dir), job)
    lines_by_file = lines.read().groupBy("file_name")
    return lines_by_file.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        sum_or_zero("quantity").alias("quantity"),
    )


def stream_workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks into an empty warehouse, and return its denormalized facts."""
    warehouse = Warehouse.at(spark, make_output_path(spark, "warehouse"))
    sinks = {
        "warehouse": warehouse,
        "quarantine": make_output_path(spark, "quarantine"),
    }
    job = partial(intake.load_arriving_workbooks, **sinks, rules=RULES)
    replay_files(workbook_files(spark, data_dir), job)
    tables = warehouse.read()
    return spelt_out(tables.facts, tables)


def _create_table(spark: SparkSession, name: str, schema: StructType) -> ParquetTable:
    return ParquetTable(spark, make_output_path(spark, name), schema)
