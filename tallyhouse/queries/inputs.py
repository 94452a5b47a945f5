"""Readers for the input tables in a data directory, and scratch locations for job output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.cleaning import CleaningRules
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sources.warehouse import StarSchema, Warehouse

# Pin the as-of date so that query results do not depend on the run date.
RULES = CleaningRules(as_of=datetime(2025, 1, 1))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export without enforcing a schema, so cleaning can detect missing columns."""
    return spark.read.parquet(f"{data_dir}/invoice_lines.parquet")


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines staged for loading."""
    return spark.read.schema(schemas.STAGED_LINES_SCHEMA).parquet(
        f"{data_dir}/staged_lines.parquet"
    )


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of workbook exports, one row per file."""
    return spark.read.schema(schemas.BINARY_FILES_SCHEMA).parquet(
        f"{data_dir}/workbook_files.parquet"
    )


def staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV deliveries, one row per file."""
    return spark.read.schema(schemas.TEXT_FILES_SCHEMA).parquet(
        f"{data_dir}/staging_files.parquet"
    )


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the warehouse's fact and dimension tables."""
    return Warehouse.open(spark, data_dir).read()


def create_warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch copy of the warehouse that a job can safely modify."""
    return Warehouse.at(spark, create_scratch_dir(spark, "warehouse"), copy_of=data_dir)


def make_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path for one job output."""
    return f"{create_scratch_dir(spark, 'output')}/{name}"
