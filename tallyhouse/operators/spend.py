"""Linear regression on a customer's total spend: training, evaluation and forecasting.

Total spend is the product of two of the features, so a high R squared shows a good fit to known
customers, not an ability to predict future spend. Likewise the forecast is not the shop's revenue:
it is the expected total spend of an average customer acquired in each month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.features import with_calendar_features
from tallyhouse.operators.regression import (
    build_error_metrics,
    build_moment_aggregates,
    prediction,
    solve,
    solve_per_group,
)
from tallyhouse.operators.sampling import (
    SEED,
    TEST_FRACTION,
    assign_folds,
    split_train_test,
)
from tallyhouse.schemas import DOUBLE, DOUBLE_ARRAY, TEXT, build_schema
from tallyhouse.session import create_small_dataframe

TARGET = "total_price"
BEHAVIOUR_FEATURES = ("avg_sales", "transaction_count", "purchase_frequency")
MODEL_FEATURES = (*BEHAVIOUR_FEATURES, "fractional_year", "month_sin", "month_cos")
FORECAST_MONTHS = 12
NUM_FOLDS = 5
MIN_GROUP_SIZE = 10


@dataclass(frozen=True)
class SpendModel:
    """A linear model's intercept and per-feature coefficients; None without training data."""

    coefficients: Sequence[float] | None

    @classmethod
    def fit(cls, customers: DataFrame) -> SpendModel:
        """Fit the model on all the given customers in a single pass."""
        stats = customers.agg(
            F.count("*").alias("size"), *build_moment_aggregates(MODEL_FEATURES, TARGET)
        ).first()
        return cls(solve(stats.means, stats.covariances) if stats.size else None)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coefficient``."""
        terms = zip(("intercept", *MODEL_FEATURES), self.coefficients or ())
        return create_small_dataframe(
            spark, terms, build_schema(term=TEXT, coefficient=DOUBLE)
        )

    def prediction(self) -> Column:
        """Return the prediction column, which may be negative and is null without coefficients."""
        return prediction(F.lit(self.coefficients).cast(DOUBLE_ARRAY), MODEL_FEATURES)


def split_customers(
    features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return customers with all model features and ``is_test``, materialized for cheap reuse."""
    return with_calendar_features(
        split_train_test(features, "customer_id", test_fraction, seed)
    )


def train(split: DataFrame) -> SpendModel:
    """Fit the model on the training set."""
    return SpendModel.fit(split.filter(~F.col("is_test")))


def predict_test_set(split: DataFrame, model: SpendModel) -> DataFrame:
    """Return the test set's ``actual`` and ``predicted`` spend, and the range of actual spend."""
    test_df = split.filter("is_test")
    scored = test_df.select(
        "customer_id",
        F.col(TARGET).alias("actual"),
        model.prediction().alias("predicted"),
        test_df.agg(F.min(TARGET)).scalar().alias("lo"),
        test_df.agg(F.max(TARGET)).scalar().alias("hi"),
    )
    return scored.dropna(subset="predicted")


def evaluate_test_set(split: DataFrame, model: SpendModel) -> DataFrame:
    """Return one row with the train and test row counts, and the test ``mse`` and ``r2``."""
    is_test = F.col("is_test")
    scored = split.withColumns(
        {"actual": F.when(is_test, F.col(TARGET)), "predicted": model.prediction()}
    )
    return scored.agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        *build_error_metrics("actual", "predicted"),
    )


def cross_validate(
    features: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return the out-of-fold ``mse`` and ``r2`` for each fold, fitting all models in one pass."""
    with_folds = with_calendar_features(
        assign_folds(features, "customer_id", num_folds, seed)
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold")
    )
    models = (
        with_folds.withColumn("fold", F.explode(other_folds))
        .groupBy("fold")
        .agg(*build_moment_aggregates(MODEL_FEATURES, TARGET))
        .select("fold", solve_per_group().alias("coefficients"))
    )
    # Safe to broadcast: there is one model per fold, regardless of the number of customers.
    scored = with_folds.join(F.broadcast(models), "fold", "left")
    return (
        scored.withColumn(
            "predicted", prediction(F.col("coefficients"), MODEL_FEATURES)
        )
        .groupBy("fold")
        .agg(F.count("*").alias("test_rows"), *build_error_metrics(TARGET, "predicted"))
    )


def compute_baseline(features: DataFrame) -> DataFrame:
    """Return the one-row forecast baseline: ``first_month`` and the mean behaviour features."""
    return features.agg(*_build_baseline_aggregates())


def forecast(
    features: DataFrame,
    model: SpendModel,
    months: int = FORECAST_MONTHS,
    start: date | None = None,
) -> DataFrame:
    """Forecast ``predicted_sales`` for ``months`` months from ``start`` or the baseline month."""
    baseline = compute_baseline(features)
    if start:
        baseline = baseline.withColumn("first_month", F.lit(start))
    predicted = expand_future_months(baseline, months).withColumn(
        "predicted_sales", model.prediction()
    )
    columns = "month_end", "year", "month", *BEHAVIOUR_FEATURES, "predicted_sales"
    return predicted.dropna(subset="predicted_sales").select(*columns)


def forecast_per_group(
    features: DataFrame,
    by: str,
    months: int = FORECAST_MONTHS,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Forecast each group of at least ``min_group_size``, fitting a model on all its customers."""
    groups = (
        with_calendar_features(features.dropna(subset=by))
        .groupBy(by)
        .agg(
            F.count("*").alias("customers"),
            *build_moment_aggregates(MODEL_FEATURES, TARGET),
            *_build_baseline_aggregates(),
        )
        .filter(F.col("customers") >= min_group_size)
        .withColumn("coefficients", solve_per_group())
    )
    predicted = prediction(F.col("coefficients"), MODEL_FEATURES).alias(
        "predicted_sales"
    )
    return expand_future_months(groups, months).select(
        by, "month_end", "customers", predicted
    )


def expand_future_months(baselines: DataFrame, months: int) -> DataFrame:
    """Expand each baseline to one row per month from ``first_month``, with calendar features."""
    month_end = F.last_day(F.add_months("first_month", F.col("months_ahead")))
    expanded = baselines.withColumn(
        "months_ahead", F.explode(F.lit(list(range(months))))
    )
    calendar_columns = {
        "month_end": month_end,
        "year": F.year(month_end),
        "month": F.month(month_end),
    }
    return with_calendar_features(expanded.withColumns(calendar_columns))


def _build_baseline_aggregates() -> list[Column]:
    # The maximum first-purchase year and month are computed independently, so with a full year of
    # history the forecast starts in December of the latest year.
    first_month = F.make_date(F.max("year"), F.max("month"), F.lit(1)).alias(
        "first_month"
    )
    return [first_month, *[F.avg(name).alias(name) for name in BEHAVIOUR_FEATURES]]
