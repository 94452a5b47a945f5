"""End-to-end pipelines: clean a raw export, load it, and build reports from the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import CleaningRules
from tallyhouse.operators.metrics import compute_kpis, with_sales_month
from tallyhouse.operators.sales import aggregate_orders_with_dates
from tallyhouse.plans.clean import clean_batch, get_order_columns, ingest_workbooks
from tallyhouse.plans.load import MERGE, LoadResult, load_batch
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.tables import publish_table
from tallyhouse.sources.warehouse import Warehouse


def clean_and_merge(
    raw_df: DataFrame, warehouse: Warehouse, rules: CleaningRules | None = None
) -> list[LoadResult]:
    """Clean, stage and merge an export. Safe to rerun after an interruption at any point."""
    batch = clean_batch(raw_df, rules, get_order_columns(raw_df))
    return load_batch(batch.lines, warehouse, MERGE, batch.order)


def load_workbooks(
    inbox: Inbox,
    warehouse: Warehouse,
    quarantine: str,
    rules: CleaningRules | None = None,
) -> list[LoadResult]:
    """Clean a folder of workbooks as one batch and merge it idempotently into the warehouse.

    Invalid files are listed in ``quarantine``, and rejected customer rows in the warehouse's
    rejection log.
    """
    raw_df = ingest_workbooks(warehouse.spark, inbox, quarantine).lines
    warehouse.create()
    return clean_and_merge(raw_df, warehouse, rules)


def run_initial_load(
    raw_df: DataFrame, warehouse: Warehouse, rules: CleaningRules | None = None
) -> DataFrame:
    """Load an export into a new warehouse and return revenue, orders and customers by country."""
    warehouse.create()
    clean_and_merge(raw_df, warehouse, rules)
    star = warehouse.read()
    kpis = compute_kpis(
        star.facts.withColumn("fact_rows", F.lit(1)), ["country_id"], ["fact_rows"]
    )
    kpis = kpis.withColumnRenamed("total_sales", "total_price")
    return (
        star.countries.dropna(subset="country")
        .join(kpis, "country_id")
        .drop("country_id")
    )


def run_nightly_load(
    raw_df: DataFrame,
    warehouse: Warehouse,
    report_path: str,
    rules: CleaningRules | None = None,
) -> DataFrame:
    """Merge a new export and overwrite the monthly KPI report at ``report_path``."""
    clean_and_merge(raw_df, warehouse, rules)
    orders = with_sales_month(aggregate_orders_with_dates(warehouse.read()))
    return publish_table(compute_kpis(orders, ["month"]), report_path)
