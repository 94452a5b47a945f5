"""Seeded splits and samples. Hashing the key makes them deterministic across clusters."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import NumberedRows, number_rows

SEED = 42
TEST_FRACTION = 0.3
PLOT_SAMPLE_SIZE = 200


def split_train_test(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_fraction`` of the rows, rounded up.

    ``randomSplit`` would only approximate that size, and would depend on the partitioning.
    """
    shuffled, row_count = _number_rows_randomly(df, key, seed)
    test_count = math.ceil(Fraction(str(test_fraction)) * row_count)
    return shuffled.withColumn("is_test", F.col("_draw") <= test_count).drop("_draw")


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``, assigning shuffled rows round-robin to balance the folds."""
    shuffled = _number_rows_randomly(df, key, seed).rows
    return shuffled.withColumn(
        "fold", ((F.col("_draw") - 1) % num_folds).cast("int")
    ).drop("_draw")


def draw_sample(
    df: DataFrame, key: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly and add the input row count as ``population``."""
    sampled = df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(sample_size)
    return sampled.withColumn("population", df.agg(F.count("*")).scalar())


def _number_rows_randomly(df: DataFrame, key: str, seed: int) -> NumberedRows:
    key_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    shuffled, row_count = number_rows(
        df.withColumn("_ticket", key_hash), ["_ticket", key], "_draw"
    )
    return NumberedRows(shuffled.drop("_ticket"), row_count)
