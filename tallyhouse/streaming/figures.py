"""Streaming jobs that maintain dashboard metrics and customer features.

None uses a watermark: invoices can arrive years late and must still count toward their own date.
Fact streams reload the dimensions for every batch. A stream-static join would reuse the file
listing from startup and silently drop facts whose time dimension rows were loaded later. Fact
streams require an append-only source and fail if an upsert or repair rewrites the fact table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import checked_line_total
from tallyhouse.operators.features import (
    CUSTOMER_FEATURES_SCHEMA,
    build_features,
    combine_features,
)
from tallyhouse.operators.metrics import TOP_N, aggregate_revenue, with_sales_month
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.sales import select_sales
from tallyhouse.schemas import DATE, INT, LONG, MONEY_SUM, TEXT, build_schema
from tallyhouse.scratch import staged
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    Batch,
    StreamChain,
    StreamRun,
    read_parquet_stream,
)
from tallyhouse.streaming.state import (
    UpsertTable,
    batch_timestamp,
    aggregate_new_keys,
    append_batch,
)

DAILY_SALES_SCHEMA = build_schema(
    invoice_date=DATE, line_count=LONG, total_price=MONEY_SUM
)
COUNTRY_KPIS_SCHEMA = build_schema(
    country=TEXT, total_sales=MONEY_SUM, total_orders=LONG, unique_customers=LONG
)
MONTHLY_RANKING_SCHEMA = build_schema(
    month=DATE, place=INT, product_description=TEXT, total_price=MONEY_SUM
)
PRODUCT_TOTALS_SCHEMA = build_schema(
    month=DATE, product_description=TEXT, total_price=MONEY_SUM
)


def get_feature_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the feature table maintained by :func:`track_customer_features`."""
    return UpsertTable(spark, path, CUSTOMER_FEATURES_SCHEMA, ["customer_id"])


def track_daily_sales(
    lines: DataFrame, run: StreamRun, output: ParquetTable
) -> StreamingQuery:
    """Maintain daily line counts and revenue in ``output``. Late lines update past dates."""
    daily_sales = (
        lines.filter(F.col("invoice_no") != "")
        .groupBy(F.col("invoice_date").cast("date").alias("invoice_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(checked_line_total()).alias("total_price"),
        )
    )
    return run.start_stateful(daily_sales, "complete", output, output.replace)


def track_country_kpis(
    lines: DataFrame, run: StreamRun, output: ParquetTable
) -> StreamingQuery:
    """Maintain revenue and exact distinct order and customer counts per country in ``output``.

    State holds one small entry per order and per customer in each country, rather than a set per
    country, so the largest market is spread across all tasks. Each batch adds its deltas to the
    stored KPIs. Revenue is keyed by batch timestamp, so it is also counted exactly once.
    """

    def build_entry(metric: str, distinct_key: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("figure"),
            distinct_key.cast("string").alias("member"),
            amount.alias("amount"),
        )

    entries = F.array(
        build_entry("revenue", F.unix_micros(batch_timestamp()), checked_line_total()),
        build_entry("order", F.col("invoice_no"), F.lit(0)),
        build_entry("customer", F.col("customer_id"), F.lit(0)),
    )
    valid_lines = lines.filter((F.col("invoice_no") != "") & (F.col("country") != ""))
    new_entries = aggregate_new_keys(
        valid_lines.select("country", F.inline(entries)),
        ["country", "figure", "member"],
        total_sales=F.sum("amount"),
    )
    deltas = new_entries.select(
        "country",
        "total_sales",
        (F.col("figure") == "order").cast("long").alias("total_orders"),
        (F.col("figure") == "customer").cast("long").alias("unique_customers"),
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        sums = [F.sum(name).alias(name) for name in COUNTRY_KPIS_SCHEMA.names[1:]]
        output.replace(
            output.read().unionByName(batch_df).groupBy("country").agg(*sums), load_id
        )

    return run.start_stateful(deltas, "update", output, write_batch)


def track_top_products(
    facts: DataFrame,
    run: StreamRun,
    warehouse: Warehouse,
    totals: ParquetTable,
    ranking: ParquetTable,
    n: int = TOP_N,
) -> StreamingQuery:
    """Maintain each month's top products by revenue in ``ranking``, reranking only changed months.

    ``totals`` stores partial sums for all products, since any of them may later enter the top N.
    """

    def aggregate_by_product(sales: DataFrame) -> DataFrame:
        return aggregate_revenue(sales, "month", "product_description")

    def write_batch(batch: Batch) -> None:
        sales = with_sales_month(
            select_sales(warehouse.read()._replace(facts=batch.rows))
        )
        with staged(aggregate_by_product(sales), warehouse.spark) as deltas:
            append_batch(totals, deltas, batch, aggregate_by_product)
            # Safe to collect: the number of distinct months is bounded regardless of batch size.
            months = [row.month for row in deltas.select("month").distinct().collect()]
        is_changed = F.col("month").isin(months)
        product_totals = aggregate_by_product(totals.read().filter(is_changed))
        top_products = top_n(
            product_totals, n, "total_price", "product_description", ["month"]
        )
        ranking.replace(
            ranking.read().filter(~is_changed).unionByName(top_products), batch.load_id
        )

    return run.start_following(warehouse.facts, facts, write_batch)


def track_customer_features(
    facts: DataFrame, run: StreamRun, warehouse: Warehouse, features: UpsertTable
) -> StreamChain:
    """Upsert features for each batch's customers without rereading old facts or features.

    The first stream aggregates each batch by customer. The second adds those deltas to the running
    totals in its state and emits only the customers that changed.
    """
    deltas = ParquetTable(
        warehouse.spark, f"{run.checkpoint}/gains", CUSTOMER_FEATURES_SCHEMA
    )
    deltas.create()

    def write_batch(batch: Batch) -> None:
        deltas.append(build_features(batch.rows, warehouse.times.read()), batch.load_id)

    totals = combine_features(
        read_parquet_stream(
            warehouse.spark, deltas.folder.path, CUSTOMER_FEATURES_SCHEMA
        )
    )
    return StreamChain(
        run,
        facts=lambda step: step.start_following(warehouse.facts, facts, write_batch),
        totals=lambda step: step.start(totals, features.upsert, "update"),
    )
