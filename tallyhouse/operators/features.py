"""Customer-level features used by segmentation and the spend model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import trend_and_seasonality_features, full_days_between
from tallyhouse.functions.money import checked_line_total, ratio
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import TIMESTAMP_NTZ, DOUBLE, INT, LONG, MONEY_SUM, build_schema

CUSTOMER_FEATURES_SCHEMA = build_schema(
    customer_id=LONG,
    total_price=MONEY_SUM,
    avg_sales=DOUBLE,
    transaction_count=LONG,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
    month=INT,
    year=INT,
    customer_lifetime=LONG,
    purchase_frequency=DOUBLE,
)


def build_features(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Compute spend, transaction count, lifetime and purchase frequency for each customer.

    Facts with no match in the time dimension are excluded. Facts are pre-aggregated by customer
    and timestamp, so the join shuffles one row per invoice instead of one per line.
    """
    visits = facts.groupBy("customer_id", "time_id").agg(
        F.sum("total_price").alias("total_price"),
        F.count("*").alias("transaction_count"),
    )
    invoice_ts = F.col("invoice_date")
    joined = lookup(
        visits, time_dim.select("time_id", invoice_ts), ["time_id"], source=facts
    )
    return combine_features(
        joined.withColumns({"first_purchase": invoice_ts, "last_purchase": invoice_ts})
    )


def combine_features(partial_features: DataFrame) -> DataFrame:
    """Merge partial aggregates, such as per-visit or per-batch features, into one row per customer.

    ``transaction_count`` counts fact rows, not invoices. ``month`` and ``year`` come from the
    first purchase. The lifetime is in whole days and at least 1, so the frequency is always
    defined.
    """
    totals = partial_features.groupBy("customer_id").agg(
        F.sum("total_price").cast(MONEY_SUM).alias("total_price"),
        F.sum("transaction_count").alias("transaction_count"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )
    first_purchase = F.col("first_purchase")
    transaction_count = F.col("transaction_count")
    lifetime = F.greatest(
        full_days_between(first_purchase, F.col("last_purchase")), F.lit(1)
    )
    derived_columns = {
        "avg_sales": ratio(F.col("total_price"), transaction_count),
        "month": F.month(first_purchase),
        "year": F.year(first_purchase),
        "customer_lifetime": lifetime,
        "purchase_frequency": transaction_count / lifetime,
    }
    return totals.withColumns(derived_columns).select(*CUSTOMER_FEATURES_SCHEMA.names)


def with_recency(features: DataFrame) -> DataFrame:
    """Add ``recency_days``: whole days from a customer's last purchase to the latest overall."""
    latest = features.agg(F.max("last_purchase")).scalar()
    return features.withColumn(
        "recency_days", full_days_between(F.col("last_purchase"), latest)
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the spend model's trend and seasonality features, derived from ``year`` and ``month``."""
    return df.withColumns(trend_and_seasonality_features(F.col("year"), F.col("month")))


def build_new_customer_features(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute spend and invoiced line count for a batch's customers not yet in the fact table."""
    customer_totals = (
        lines.filter(F.col("invoice_no") != "")
        .groupBy("customer_id")
        .agg(
            F.sum(checked_line_total()).alias("total_price"),
            F.count("*").alias("transaction_count"),
        )
    )
    return customer_totals.join(
        facts.select("customer_id").distinct(), "customer_id", "left_anti"
    )
