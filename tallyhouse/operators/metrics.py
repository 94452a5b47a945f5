"""Revenue metrics over the denormalized sales table.

Functions that accept ``by`` compute their metrics for each group of those columns.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, week_parts
from tallyhouse.functions.money import (
    amount_text,
    format_count,
    dollar_text,
    order_size,
    ratio,
    sum_or_zero,
)
from tallyhouse.operators.ranking import group_total, top_n
from tallyhouse.operators.sales import Selection, with_string_ids
from tallyhouse.schemas import MONEY_SUM, TEXT, build_schema
from tallyhouse.scratch import materialize
from tallyhouse.session import create_small_dataframe

TOP_N = 10
MINOR_SHARE_THRESHOLD = Decimal("0.05")

_DISTINCT_COUNT_COLUMNS = {
    "total_orders": "invoice_no",
    "unique_customers": "customer_id",
}


def aggregate_revenue(sales: DataFrame, *by: str) -> DataFrame:
    """Sum ``total_price`` per group, excluding sales with a null in any grouping column."""
    non_null_sales = sales.dropna(subset=list(by))
    return non_null_sales.groupBy(*by).agg(
        F.sum("total_price").cast(MONEY_SUM).alias("total_price")
    )


def with_sales_month(sales: DataFrame) -> DataFrame:
    """Set ``month`` to the first day of each sale's calendar month."""
    return sales.withColumn("month", month_start(F.col("invoice_date")))


def compute_kpis(
    sales: DataFrame, by: Sequence[str] = (), sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute revenue, exact distinct order and customer counts, and totals of ``sum_columns``.

    Spark expands each row once per distinct count, so sales are pre-aggregated to order level.
    """
    sums = [F.sum(name).alias(name) for name in sum_columns]
    orders = sales.groupBy(*by, "invoice_no", "customer_id").agg(
        _sum_total_price(), *sums
    )
    return orders.groupBy(*by).agg(
        sum_or_zero("total_price").cast(MONEY_SUM).alias("total_sales"),
        *sums,
        *[
            F.count_distinct(id_column).alias(name)
            for name, id_column in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )


def with_formatted_kpis(kpis: DataFrame) -> DataFrame:
    """Add KPI columns formatted for dashboard display."""
    return kpis.withColumns(
        {
            "sales_text": dollar_text(F.col("total_sales")),
            "orders_text": format_count(F.col("total_orders")),
            "customers_text": format_count(F.col("unique_customers")),
        }
    )


def compute_kpis_per_selection(
    sales: DataFrame, filters: Mapping[str, Selection]
) -> DataFrame:
    """Compute KPIs for each named filter in one pass. Filters that match no sales get zeros."""
    names = F.array(
        *[
            F.when(sales_filter.matches(), name)
            for name, sales_filter in filters.items()
        ]
    )
    matched_sales = sales.withColumn("selection", F.explode(names)).dropna(
        subset="selection"
    )
    placeholders = create_small_dataframe(
        sales.sparkSession, zip(filters), build_schema(selection=TEXT)
    )
    return compute_kpis(
        matched_sales.unionByName(placeholders, allowMissingColumns=True), ["selection"]
    )


def expand_grouping_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replicate each row for every grouping set of ``columns``, with null meaning "all".

    Unlike a cube, a null in the input neither forms its own group nor causes double counting.
    One all-null row is appended so that the grand total group always exists.
    """
    for name in columns:
        value = F.col(name)
        levels = F.when(value.isNull(), F.array(value)).otherwise(
            F.array(value, F.lit(None))
        )
        df = df.withColumn(name, F.explode(levels))
    return df.unionByName(df.sparkSession.range(1).drop("id"), allowMissingColumns=True)


def compute_kpi_cube(sales: DataFrame) -> DataFrame:
    """Compute KPIs for every grouping set of country and product, with null meaning "all".

    Each metric is pre-aggregated at its own grain before being expanded to the "all" levels.
    """
    cube_columns = ["country", "product_description"]
    sales = materialize(
        sales.select(*cube_columns, *_DISTINCT_COUNT_COLUMNS.values(), "total_price")
    )
    partial_kpis = expand_grouping_sets(
        sales.groupBy(*cube_columns).agg(_sum_total_price()), cube_columns
    )
    # The set collected per order or customer is bounded by the number of countries.
    countries = F.array_append(F.collect_set("country"), F.lit(None).cast(TEXT)).alias(
        "countries"
    )
    for (name, id_column), by in product(
        _DISTINCT_COUNT_COLUMNS.items(), ([], ["product_description"])
    ):
        countries_by_id = sales.dropna(subset=by).groupBy(*by, id_column).agg(countries)
        exploded = countries_by_id.withColumn("country", F.explode("countries"))
        counts = exploded.groupBy("country", *by).agg(F.count(id_column).alias(name))
        partial_kpis = partial_kpis.unionByName(counts, allowMissingColumns=True)
    return partial_kpis.groupBy(*cube_columns).agg(
        sum_or_zero("total_price").cast(MONEY_SUM).alias("total_sales"),
        *[sum_or_zero(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS],
    )


def country_shares(
    sales: DataFrame, by: Sequence[str] = (), threshold: Decimal = MINOR_SHARE_THRESHOLD
) -> DataFrame:
    """Compute revenue and percentage by country; ``is_minor`` flags shares below ``threshold``."""
    countries = aggregate_revenue(sales, *by, "country")
    revenue = F.col("total_price")
    total = F.col("whole")
    return (
        countries.withColumn(
            "whole", group_total(countries, "total_price", by).cast(MONEY_SUM)
        )
        .withColumns(
            {
                "pct": ratio(revenue * 100, total),
                "is_minor": revenue < total * F.lit(threshold),
            }
        )
        .drop("whole")
    )


def best_products(
    sales: DataFrame, by: Sequence[str] = (), n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` products by revenue, merging stock codes that share a description."""
    products = aggregate_revenue(sales, *by, "product_description")
    return top_n(products, n, "total_price", "product_description", by)


def best_customers(
    sales: DataFrame, by: Sequence[str] = (), n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` customers by spend, with string ids and a formatted ``total_text``."""
    customers = with_string_ids(aggregate_revenue(sales, *by, "customer_id"))
    top_customers = top_n(customers, n, "total_price", "customer_id", by)
    return top_customers.withColumn("total_text", amount_text(F.col("total_price")))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue for each day with sales, in ascending date order."""
    return aggregate_revenue(sales, "invoice_date").orderBy("invoice_date")


def compute_revenue_trend(sales: DataFrame, by: str) -> DataFrame:
    """Compute gap-filled daily revenue, its 7-day moving average and running total per ``by``.

    The windows run over daily aggregates, so each window partition has at most one row per day.
    """
    day = F.col("invoice_date")
    amount = F.col("total_price")
    date_window = Window.partitionBy(by).orderBy("invoice_date")
    gap_end_date = F.coalesce(F.date_sub(F.lead(day).over(date_window), 1), day)
    gap_filled = (
        aggregate_revenue(sales, by, "invoice_date")
        .withColumn("days", F.sequence(day, gap_end_date))
        .select(by, amount, F.posexplode("days").alias("days_quiet", "invoice_date"))
        .select(
            by,
            day,
            F.when(F.col("days_quiet") == 0, amount).otherwise(0).alias("total_price"),
        )
    )
    rolling_window = date_window.rowsBetween(-6, 0)
    return gap_filled.withColumns(
        {
            "avg_7_days": ratio(
                F.sum(amount).over(rolling_window), F.count("*").over(rolling_window)
            ),
            "running_total": F.sum(amount).over(date_window).cast(MONEY_SUM),
        }
    )


def aggregate_order_sizes_by_month(sales: DataFrame) -> DataFrame:
    """Compute order count, revenue and average line count by month and order size."""
    orders = sales.groupBy("invoice_no").agg(
        month_start(F.min("invoice_date")).alias("month"),
        order_size(F.sum("total_price")).alias("order_size"),
        _sum_total_price(),
        F.count("*").alias("lines"),
    )
    return (
        orders.dropna(subset="order_size")
        .groupBy("month", "order_size")
        .agg(
            F.count("*").alias("order_count"),
            _sum_total_price(),
            F.avg("lines").alias("avg_lines"),
        )
    )


def aggregate_revenue_by_season(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and trading days by ISO week and weekday across all years."""
    invoices = sales.groupBy("invoice_date", "invoice_no").agg(_sum_total_price())
    seasonal_totals = (
        invoices.withColumns(week_parts(F.col("invoice_date")))
        .groupBy("week_of_year", "day_of_week")
        .agg(
            _sum_total_price(),
            F.count_distinct("invoice_no").alias("total_orders"),
            F.count_distinct("invoice_date").alias("trading_days"),
        )
    )
    return seasonal_totals.withColumn(
        "avg_daily_sales", ratio(F.col("total_price"), F.col("trading_days"))
    )


def _sum_total_price() -> Column:
    return F.sum("total_price").cast(MONEY_SUM).alias("total_price")
