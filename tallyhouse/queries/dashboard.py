"""Sales dashboard queries: full refresh, individual panels, and metrics for every filter value."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cohorts, metrics, sketches
from tallyhouse.operators.sales import (
    NO_FILTER,
    Selection,
    build_sales_listing,
    select_sales,
    get_filter_options,
    with_string_ids,
)
from tallyhouse.plans.dashboard import (
    combine_panel_metrics,
    refresh_kpi_summaries,
    refresh_panels,
)
from tallyhouse.queries.inputs import make_output_path, read_star_schema
from tallyhouse.sources.warehouse import Warehouse

# Default report filters. Callers can override them through each function's arguments.
HOME_MARKET = Selection(country="Avelmark")
LEAD_PRODUCT = Selection(product="Ochre Otter Linen Apron")
KPI_SELECTIONS = {
    "all": NO_FILTER,
    "country": Selection(country="Borvenia"),
    "product": Selection(product="Two-Tone Heron Soup Ladle"),
    "both": Selection(country="Avelmark", product="Two-Tone Heron Soup Ladle"),
    "period": Selection(first_day=date(2021, 1, 1), last_day=date(2021, 11, 30)),
    "unknown": Selection(country="Nowhere"),
}


def refresh_dashboard(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Write the data for every panel and return all panel metrics in one table."""
    warehouse = Warehouse.open(spark, data_dir)
    return combine_panel_metrics(
        refresh_panels(warehouse, make_output_path(spark, "dashboard"), selection)
    )


def sales_detail(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the denormalized sales table used by every panel."""
    sales = select_sales(read_star_schema(spark, data_dir), selection)
    return with_string_ids(sales)


def filtered_sales_listing(
    spark: SparkSession, data_dir: str, selection: Selection = HOME_MARKET
) -> DataFrame:
    """Return filtered sales, sorted by customer id as a string and numbered for pagination."""
    sales = select_sales(read_star_schema(spark, data_dir), selection)
    return build_sales_listing(sales)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, countries and products available as filters."""
    sales = select_sales(read_star_schema(spark, data_dir))
    return get_filter_options(sales)


def sales_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = KPI_SELECTIONS,
) -> DataFrame:
    """Compute revenue, order and customer KPIs per named selection, as numbers and display text."""
    sales = select_sales(read_star_schema(spark, data_dir))
    return metrics.with_formatted_kpis(
        metrics.compute_kpis_per_selection(sales, selections)
    )


def sales_by_country(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Aggregate revenue by country of sale."""
    sales = select_sales(
        read_star_schema(spark, data_dir), selection, dates=False, products=False
    )
    return metrics.aggregate_revenue(sales, "country")


def country_share(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Compute each country's revenue share, flagging those under five percent."""
    sales = select_sales(
        read_star_schema(spark, data_dir), selection, dates=False, products=False
    )
    return metrics.country_shares(sales)


def top_products(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the top ten products by revenue."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, dates=False)
    return metrics.best_products(sales)


def top_customers(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the top ten customers by spend."""
    sales = select_sales(
        read_star_schema(spark, data_dir), selection, dates=False, products=False
    )
    return metrics.best_customers(sales)


def daily_sales(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Aggregate revenue by day for the sales trend."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return metrics.daily_revenue(sales)


def first_purchase(
    spark: SparkSession, data_dir: str, selection: Selection = LEAD_PRODUCT
) -> DataFrame:
    """Return each customer's first purchase date within the selection."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return with_string_ids(cohorts.get_first_purchases(sales))


def monthly_metrics(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Compute spend per active customer and new-customer share for months with new customers."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return cohorts.monthly_curves(sales)


def monthly_clv(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Compute the :func:`monthly_metrics` values and customer counts for every month with sales."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return cohorts.compute_monthly_activity(sales)


def kpis_for_every_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPI cube by country and product, so changing a filter needs only a lookup."""
    sales = select_sales(read_star_schema(spark, data_dir), dates=False)
    return metrics.compute_kpi_cube(sales)


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country."""
    sales = select_sales(read_star_schema(spark, data_dir), dates=False)
    return metrics.best_products(sales, by=["country"])


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each product."""
    sales = select_sales(read_star_schema(spark, data_dir), dates=False)
    ranked_customers = metrics.best_customers(sales, by=["product_description"])
    return ranked_customers.drop("total_text")


def country_share_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's revenue share per product."""
    sales = select_sales(read_star_schema(spark, data_dir), dates=False)
    return metrics.country_shares(sales, by=["product_description"])


def monthly_metrics_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`monthly_metrics` independently for each country."""
    sales = select_sales(read_star_schema(spark, data_dir), products=False)
    return cohorts.monthly_curves(sales, by=["country"])


def sales_trend_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue by country, with a 7-day moving average and running total."""
    sales = select_sales(read_star_schema(spark, data_dir), products=False)
    return metrics.compute_revenue_trend(sales, by="country")


def cohort_retention(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Compute retention and cumulative spend for each monthly acquisition cohort."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return cohorts.build_cohort_table(sales)


def order_size_mix(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the monthly breakdown of small, medium and large orders."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return metrics.aggregate_order_sizes_by_month(sales)


def seasonal_profile(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Aggregate revenue by week of year and day of week across all years."""
    sales = select_sales(read_star_schema(spark, data_dir), selection, products=False)
    return metrics.aggregate_revenue_by_season(sales)


def approx_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact summaries per country and month, and roll them up into approximate KPIs."""
    warehouse = Warehouse.open(spark, data_dir)
    summaries = refresh_kpi_summaries(warehouse, make_output_path(spark, "summaries"))
    return sketches.estimate_kpis_from_summaries(summaries)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent products (more than 0.5% of sales rows) using bounded memory."""
    sales = select_sales(read_star_schema(spark, data_dir), dates=False)
    return sketches.find_frequent_products(sales)
