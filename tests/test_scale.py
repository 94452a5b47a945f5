"""Scalability tests for join skew handling, scan pruning and retry safety."""

import re
import subprocess
import sys
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.cleaning import clean_lines
from tallyhouse.operators.joins import Lookup, lookup, lookup_all
from tallyhouse.operators.sales import aggregate_orders_with_dates, select_sales
from tallyhouse.plans.load import load_batch
from tallyhouse.queries import dashboard, inputs, streams
from tests import tables
from tests.compare import assert_matches_sql, sort_rows, rows_of
from tests.test_queries_match_sql import SQL_BY_QUERY

# Simulate tables too large to broadcast and partitions too large to coalesce.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
BATCH_QUERIES = [
    query for query in SQL_BY_QUERY if query.__module__ != streams.__name__
]


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share a null join key, and a lookup table."""
    join_key = F.when(F.col("id") % 3 > 0, (F.col("id") % 5_000).cast("string"))
    df = spark.range(60_000, numPartitions=32).select(join_key.alias("code"))
    lookup_key = F.when(F.col("id") > 0, F.col("id").cast("string"))
    return df, spark.range(4_000).select(lookup_key.alias("code"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(skewed, configure, how):
    broadcast_df = lookup(*skewed, ["code"], how)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    configure(LARGE_TABLE_CONF)
    salted_df = lookup(*skewed, ["code"], how)
    assert "_salt" in get_executed_plan(
        salted_df
    ) and "Broadcast" not in get_executed_plan(salted_df)
    assert rows_of(salted_df) == rows_of(broadcast_df)


def test_salted_join_matches_int_and_long_keys(spark, configure):
    configure(LARGE_TABLE_CONF)
    df = spark.range(800, numPartitions=8).select(
        (F.col("id") % 2).cast("int").alias("id")
    )
    assert lookup(df, spark.range(5), ["id"]).count() == 800


def test_hot_key_is_spread_across_partitions_without_aqe(skewed, configure):
    configure(LARGE_TABLE_CONF)
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    partition_counts_df = (
        lookup(*skewed, ["code"], "left").groupBy(F.spark_partition_id()).count()
    )
    assert max(rows_of(partition_counts_df, "count")) < (6_000,)


def test_lookup_all_detects_hot_keys_in_one_pass(spark, skewed, configure):
    df = skewed[0].withColumn("size", F.length("code"))
    sizes_df = spark.range(4).toDF("size")
    lookups = [
        Lookup(skewed[1], ["code"], "left"),
        Lookup(sizes_df, ["size"], "left_anti"),
    ]
    expected = rows_of(lookup_all(df, lookups))
    configure(LARGE_TABLE_CONF)
    with patch.object(
        joins, "frequent_values", wraps=joins.frequent_values
    ) as sketch_spy:
        salted_df = lookup_all(df, lookups)
    assert (
        sketch_spy.call_count == 1
        and len(re.findall("Join .*_salt", get_executed_plan(salted_df))) == 2
    )
    assert rows_of(salted_df) == expected


def test_facts_are_aggregated_before_distinct_count_expand(spark, sample_dir):
    assert "Expand" not in get_executed_plan(
        dashboard.kpis_for_every_selection(spark, sample_dir)
    )
    (expand_child,) = re.findall(
        "Expand .*\n(.*)", get_executed_plan(dashboard.sales_kpis(spark, sample_dir))
    )
    assert "HashAggregate" in expand_child


def test_salted_join_recovers_from_lost_shuffle_output(spark, skewed, configure):
    expected = rows_of(lookup(*skewed, ["code"], "left"))
    configure(LARGE_TABLE_CONF)
    salted_df = lookup(*skewed, ["code"], "left")
    salted_df.collect()

    # Unregister map outputs, as Spark does when it loses an executor.
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_ids = sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
    )
    for shuffle_id in shuffle_ids[-2:]:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
    assert sort_rows(list(map(tuple, salted_df.collect()))) == expected


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_with_large_table_plan(spark, awkward_dir, configure, query):
    configure(LARGE_TABLE_CONF)
    result_df = query(spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow", get_executed_plan(result_df)
    )
    assert_matches_sql(result_df, SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize("name", dashboard.KPI_SELECTIONS)
def test_omitting_large_dimensions_preserves_sales_rows(
    spark, awkward_dir, configure, name
):
    star = inputs.read_star_schema(spark, awkward_dir)
    sales_filter = dashboard.KPI_SELECTIONS[name]
    expected_df = select_sales(star).filter(sales_filter.matches())
    configure(LARGE_TABLE_CONF)
    pruned_df = select_sales(star, sales_filter, dates=False, products=False)
    assert rows_of(pruned_df) == rows_of(expected_df, *pruned_df.columns)


def test_omitted_dimensions_do_not_trigger_fact_shuffle(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 3000})
    star = inputs.read_star_schema(spark, sample_dir)
    assert "hashpartitioning" in get_executed_plan(
        select_sales(star).select("total_price")
    )
    assert "hashpartitioning" not in get_executed_plan(
        select_sales(star, dates=False, products=False)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(
        dashboard.daily_sales(spark, sample_dir, dashboard.HOME_MARKET)
    )
    assert "EqualTo(country,Avelmark)" in plan
    assert not re.search("invoice_no|description|customer_id", plan)


def test_cleaning_avoids_python_udfs_and_shuffles_full_rows_once(spark, sample_dir):
    plan = get_executed_plan(
        clean_lines(inputs.invoice_lines(spark, sample_dir), inputs.RULES)
    )
    assert sorted(re.findall(r"hashpartitioning\((\w+)", plan)) == [
        "invoice_date",
        "stock_code",
    ]
    assert "Python" not in plan


def test_orders_are_aggregated_before_time_dimension_join(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 3000})
    plan = get_executed_plan(
        aggregate_orders_with_dates(inputs.read_star_schema(spark, sample_dir))
    )
    assert plan.index("SortMergeJoin [time_id") < plan.index("sum(total_price")


def test_rankings_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        dashboard.top_products(spark, sample_dir)
    )
    grouped_plan = get_executed_plan(
        dashboard.top_customers_per_product(spark, sample_dir)
    )
    assert re.search("WindowGroupLimit.*Partial", grouped_plan)


def test_filter_options_join_star_schema_once(spark, sample_dir):
    options_df = dashboard.filter_options(spark, sample_dir)
    options_df.collect()
    assert "ReusedExchange [field" in get_executed_plan(options_df)
