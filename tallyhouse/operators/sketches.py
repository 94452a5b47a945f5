"""Approximate metrics from sketches whose size is bounded regardless of sales volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.frequent import frequent_values
from tallyhouse.operators.metrics import expand_grouping_sets, with_sales_month
from tallyhouse.schemas import MONEY_SUM

# 2 ** 14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8%.
_REGISTER_BITS = 14
_SUMMARY_KEY = ("country", "month")


def build_kpi_summaries(sales: DataFrame) -> DataFrame:
    """Aggregate exact revenue and mergeable order and customer sketches by country and month."""
    # HLL sketches ignore empty strings, so hash the invoice numbers first.
    return (
        with_sales_month(sales)
        .groupBy(*_SUMMARY_KEY)
        .agg(
            F.sum("total_price").alias("total_sales"),
            F.hll_sketch_agg(F.xxhash64("invoice_no"), _REGISTER_BITS).alias("orders"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        )
    )


def estimate_kpis_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate KPIs for every grouping set of country and month; a null key means all values."""
    return (
        expand_grouping_sets(summaries, _SUMMARY_KEY)
        .groupBy(*_SUMMARY_KEY)
        .agg(
            sum_or_zero("total_sales").cast(MONEY_SUM).alias("total_sales"),
            _estimate_distinct_count("orders").alias("approx_orders"),
            _estimate_distinct_count("customers").alias("approx_customers"),
        )
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch_column)), F.lit(0))


def find_frequent_products(
    sales: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all product descriptions that appear on more than ``support`` of the sales lines.

    Descriptions below ``support - error`` are never returned. The sketch is sized for half the
    allowed error, and the threshold is halfway between the two bounds.
    """
    max_reported = math.ceil(1 / (support - error))
    max_tracked = math.ceil(7 / error)
    described_sales = sales.dropna(subset="product_description")
    products = frequent_values(
        described_sales, F.col("product_description"), max_reported, max_tracked
    )
    frequent = products.filter(F.col("count") > (support - error / 2) * F.col("total"))
    return frequent.toDF("product_description", "approx_lines", "total_lines")
