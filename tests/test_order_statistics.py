"""Tests for quantiles, row numbering and rankings against an in-memory sort."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quantiles import (
    compute_exact_quantiles,
    compute_sequential_fences,
    remove_outliers,
)
from tallyhouse.operators.ranking import number_rows, top_n
from tallyhouse.schemas import DOUBLE, LONG, TEXT, build_schema
from tallyhouse.session import create_small_dataframe
from tests.compare import rows_of

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "one value": np.array([4.2]),
    "long tail": RNG.lognormal(0, 3, 20_000),
    "both signs": RNG.normal(0, 1e-3, 5_000),
    "neighbouring floats": 1 + np.arange(9_000) * 2.0**-52,
    "beyond the first histogram": 10 ** RNG.uniform(14, 25, 500),
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("spread", DISTRIBUTIONS)
def test_exact_quantiles_match_numpy(spark, spread):
    values = DISTRIBUTIONS[spread]
    weights = 1 + np.arange(len(values)) % 3
    df = create_small_dataframe(
        spark, zip(values, weights), build_schema(price=DOUBLE, lines=LONG)
    )
    probabilities = [0, 0.25, 0.75, 1]
    total_weight, quantiles = compute_exact_quantiles(
        df, "price", "lines", probabilities
    )
    assert total_weight == weights.sum()
    np.testing.assert_array_max_ulp(
        quantiles, np.quantile(np.repeat(values, weights), probabilities), 1
    )


def test_fences_interpolate_between_values(spark):
    df = create_small_dataframe(
        spark, zip([1, 2, 3, 10, None]), build_schema(units=LONG)
    )
    (fences,) = compute_sequential_fences(df, ["units"])
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (
        1.75,
        4.75,
        -2.75,
        9.25,
    )


def test_outlier_fences_are_inclusive(spark):
    df = create_small_dataframe(spark, zip([5, 5, 5, 5, 6]), build_schema(units=LONG))
    assert rows_of(remove_outliers(df, ["units"])) == [(5,)] * 4


def test_row_numbers_follow_sort_order_across_range_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(5_000, numPartitions=5).selectExpr("md5(string(id)) AS key")
    numbered_df, row_count = number_rows(df, ["key"], "n")
    assert row_count == 5_000
    assert rows_of(numbered_df) == [
        (n, key) for n, (key,) in enumerate(rows_of(df), start=1)
    ]


def test_identical_rows_are_numbered_across_multiple_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(8_000, numPartitions=16).select((F.col("id") * 0).alias("key"))
    numbered_df = number_rows(df, ["key"], "n").rows
    assert rows_of(numbered_df, "n") == [(n,) for n in range(1, 8_001)]
    assert max(
        rows_of(numbered_df.groupBy(F.spark_partition_id()).count(), "count")
    ) <= (2_000,)


@pytest.mark.parametrize("by", [(), ("shop",)])
def test_top_n_breaks_ties_lexicographically(spark, by):
    purchases = [("a", "9", 5), ("a", "100", 5), ("a", "10", 5), ("a", "7", 6)]
    df = create_small_dataframe(
        spark, purchases, build_schema(shop=TEXT, buyer=TEXT, spent=LONG)
    )
    top_df = top_n(df, 3, "spent", "buyer", by)
    assert rows_of(top_df, "place", "buyer") == [(1, "7"), (2, "10"), (3, "100")]
