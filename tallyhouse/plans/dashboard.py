"""Jobs that prepare the data for the sales dashboard. Rendering is left to any BI tool."""

from calendar import monthrange
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.folders import Folder
from tallyhouse.functions.dates import month_label
from tallyhouse.operators import cohorts, metrics, sketches
from tallyhouse.operators.sales import (
    NO_FILTER,
    SALES_SCHEMA,
    Selection,
    select_sales,
    get_filter_options,
    sorted_sales,
    with_string_ids,
)
from tallyhouse.scratch import staged
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.tables import publish_table, publish_tables_atomically
from tallyhouse.sources.warehouse import Warehouse

PANELS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "sales": sorted_sales,
    "kpis": lambda sales: metrics.with_formatted_kpis(metrics.compute_kpis(sales)),
    "countries": metrics.country_shares,
    "top_products": metrics.best_products,
    "top_customers": metrics.best_customers,
    "days": metrics.daily_revenue,
    "months": cohorts.monthly_curves,
}

_MONTH_PARTITION_COLUMN = "sales_month"


def refresh_panels(
    warehouse: Warehouse, output: str, sales_filter: Selection = NO_FILTER
) -> dict[str, DataFrame]:
    """Write one table per panel, and the unfiltered ``filter_options``, under ``output``.

    The filtered sales are joined once for all panels. The panels share one warehouse snapshot
    and replace their previous versions atomically. Returns the written tables by name.
    """
    snapshot = warehouse.read()
    with staged(select_sales(snapshot, sales_filter)) as sales:
        panels = {name: partial(build, sales) for name, build in PANELS.items()}
        options = get_filter_options(
            sales if sales_filter == NO_FILTER else select_sales(snapshot)
        )
        return publish_tables_atomically(
            warehouse.spark, panels | {"filter_options": options}, output
        )


def combine_panel_metrics(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all chart metrics into one table of ``panel``, ``label`` and ``value``."""

    def build_series(
        panel: str, df: DataFrame, label: Column, value_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            label.cast("string").alias("label"),
            F.col(value_column).cast("double").alias("value"),
        )

    kpi_columns = ["total_sales", "total_orders", "unique_customers"]
    unpivoted_kpis = panels["kpis"].unpivot([], kpi_columns, "name", "figure")
    month = month_label(F.col("month"))
    series = [
        build_series("kpi", unpivoted_kpis, F.col("name"), "figure"),
        build_series("country", panels["countries"], F.col("country"), "total_price"),
        build_series(
            "top_product",
            panels["top_products"],
            F.col("product_description"),
            "total_price",
        ),
        build_series(
            "top_customer", panels["top_customers"], F.col("customer_id"), "total_price"
        ),
        build_series("day", panels["days"], F.col("invoice_date"), "total_price"),
        build_series("clv", panels["months"], month, "clv"),
        build_series("retention", panels["months"], month, "retention_rate"),
    ]
    return reduce(DataFrame.union, series)


def refresh_kpi_summaries(warehouse: Warehouse, output: str) -> DataFrame:
    """Write mergeable KPI summaries per country and month to ``output``, and return them."""
    sales = select_sales(warehouse.read(), products=False)
    return publish_table(sketches.build_kpi_summaries(sales), output)


class MonthlyExport:
    """The denormalised sales table, partitioned by month to allow partition pruning."""

    def __init__(self, warehouse: Warehouse, path: str):
        self.warehouse = warehouse
        self.folder = Folder(warehouse.spark, path)

    def write_all(self) -> None:
        """Export every month. Large partitions are split across tasks; small ones get one file."""
        with self.folder.publication() as staging_dir:
            rebalanced = self._sales().hint("rebalance", _MONTH_PARTITION_COLUMN)
            rebalanced.write.partitionBy(_MONTH_PARTITION_COLUMN).parquet(
                staging_dir.path
            )

    def rewrite_month(self, month: date) -> None:
        """Overwrite only the partition for the month containing the given date."""
        days_in_month = monthrange(month.year, month.month)[1]
        month_filter = Selection(
            first_day=month.replace(day=1), last_day=month.replace(day=days_in_month)
        )
        self.folder.finish_replacement()
        if not self.folder.exists():
            raise FileNotFoundError(f"no export at {self.folder.path}")
        with (
            self.folder / f"{_MONTH_PARTITION_COLUMN}={month.isoformat()[:7]}"
        ).replacement() as staging_dir:
            self._sales(month_filter).drop(_MONTH_PARTITION_COLUMN).hint(
                "rebalance"
            ).write.parquet(staging_dir.path)

    def months(self) -> list[date]:
        """Return the first day of each exported month, in ascending order."""
        parts = [name.partition("=") for name in self.folder.current().subfolders()]
        return [
            date.fromisoformat(f"{value}-01")
            for key, _, value in parts
            if key == _MONTH_PARTITION_COLUMN
        ]

    def read(self) -> DataFrame:
        """Read the exported sales. Filtering on ``sales_month`` (``yyyy-MM``) prunes partitions."""
        spark = self.warehouse.spark
        schema = _format_for_export(
            create_small_dataframe(spark, [], SALES_SCHEMA)
        ).schema
        return spark.read.schema(schema).parquet(self.folder.current().path)

    def contents(self) -> DataFrame:
        """Return each month partition's row count, quantity, revenue, and first and last date."""
        return (
            self.read()
            .groupBy(F.col(_MONTH_PARTITION_COLUMN).alias("month"))
            .agg(
                F.count("*").alias("row_count"),
                F.sum("quantity").alias("quantity"),
                F.sum("total_price").alias("total_price"),
                F.min("invoice_date").alias("first_date"),
                F.max("invoice_date").alias("last_date"),
            )
        )

    def _sales(self, sales_filter: Selection = NO_FILTER) -> DataFrame:
        return _format_for_export(select_sales(self.warehouse.read(), sales_filter))


def _format_for_export(sales: DataFrame) -> DataFrame:
    return with_string_ids(sales).withColumn(
        _MONTH_PARTITION_COLUMN, month_label(F.col("invoice_date"))
    )
