"""Customer cohort analysis: acquisition, retention and lifetime value.

Sales are first aggregated to one row per customer and month, so high-volume customers do not
cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import ratio
from tallyhouse.operators.metrics import aggregate_revenue, with_sales_month
from tallyhouse.operators.ranking import group_total
from tallyhouse.scratch import checkpoint


def get_first_purchases(sales: DataFrame) -> DataFrame:
    """Return each customer's first purchase as ``first_date``, and the start of its ``month``."""
    first_date = F.min("invoice_date")
    return sales.groupBy("customer_id").agg(
        first_date.alias("first_date"), month_start(first_date).alias("month")
    )


def compute_monthly_activity(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute active and new customer counts and two dashboard metrics for each month with sales.

    The metrics keep their legacy names, which are misleading. ``clv`` is the month's revenue per
    active customer. ``retention_rate`` is the percentage of all customers who were new in the
    month. For true retention and lifetime value see :func:`build_cohort_table`.
    """
    monthly = (
        _aggregate_customer_months(sales, by)
        .groupBy(*by, "month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("month") == F.col("cohort_month")).alias("new_customers"),
            ratio(F.sum("total_price"), F.count("*")).alias("clv"),
        )
    )
    if not by:
        # Checkpoint so the grand total subquery does not join and aggregate all sales again.
        monthly = checkpoint(monthly)
    new_customer_pct = ratio(
        F.col("new_customers") * 100, group_total(monthly, "new_customers", by)
    )
    return monthly.withColumn("retention_rate", new_customer_pct)


def monthly_curves(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the dashboard's ``clv`` and ``retention_rate`` for months with new customers."""
    monthly = compute_monthly_activity(sales, by).filter(F.col("new_customers") > 0)
    return monthly.select(*by, "month", "clv", "retention_rate")


def build_cohort_table(sales: DataFrame) -> DataFrame:
    """Compute retention and cumulative spend per customer by cohort and months since acquisition."""
    activity = checkpoint(
        _aggregate_customer_months(sales)
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"), F.sum("total_price").alias("spent")
        )
    )
    month = F.col("month")
    cohort = F.col("cohort_month")
    cohort_size = F.col("cohort_size")
    cohorts = activity.filter(month == cohort).select(
        cohort,
        F.col("active_customers").alias("cohort_size"),
        activity.agg(F.max(month)).scalar().alias("last_month"),
    )
    months = F.posexplode(F.sequence(cohort, "last_month", F.expr("INTERVAL 1 MONTH")))
    calendar = cohorts.select(
        cohort, cohort_size, months.alias("months_since", "month")
    )
    filled = calendar.join(activity, ["cohort_month", "month"], "left").fillna(
        0, "active_customers"
    )
    cumulative_spend = F.sum("spent").over(Window.partitionBy(cohort).orderBy(month))
    return filled.select(
        cohort,
        "months_since",
        cohort_size,
        "active_customers",
        ratio(F.col("active_customers") * 100, cohort_size).alias("retention_pct"),
        ratio(cumulative_spend, cohort_size).alias("lifetime_value"),
    )


def _aggregate_customer_months(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    monthly_spend = aggregate_revenue(
        with_sales_month(sales), *by, "customer_id", "month"
    )
    first_month = F.min("month").over(Window.partitionBy(*by, "customer_id"))
    return monthly_spend.withColumn("cohort_month", first_month)
