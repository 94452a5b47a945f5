"""Tests for the spend model against a NumPy least-squares fit on the same customers."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators import spend
from tallyhouse.operators.regression import solve
from tallyhouse.operators.sampling import split_train_test
from tallyhouse.queries import mining
from tests import tables
from tests.compare import assert_same_rows, rows_of
from tests.customers import load_customer_features, write_customer_spend_data

INPUT_COLUMNS = list(spend.MODEL_FEATURES)
BEHAVIOUR_COLUMNS = list(spend.BEHAVIOUR_FEATURES)
TOLERANCE = 1e-8


def fit_least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    coefficients = np.linalg.lstsq(
        features - features.mean(axis=0), target - target.mean(), rcond=1e-11
    )[0]
    return np.array(
        [target.mean() - coefficients @ features.mean(axis=0), *coefficients]
    )


def fit(customers: pd.DataFrame) -> np.ndarray:
    return fit_least_squares(
        customers[INPUT_COLUMNS].to_numpy(), customers.total_price.to_numpy()
    )


def predict(model: np.ndarray, features: pd.DataFrame) -> pd.Series:
    return model[0] + features[INPUT_COLUMNS] @ model[1:]


def compute_mse_and_r2(
    model: np.ndarray, test_set: pd.DataFrame
) -> tuple[float, float]:
    mse = ((test_set.total_price - predict(model, test_set)) ** 2).mean()
    return mse, 1 - mse / test_set.total_price.var(ddof=0)


def predict_year_ahead(customers: pd.DataFrame, model: np.ndarray) -> pd.DataFrame:
    first_month = date(customers.year.max(), customers.month.max(), 1)
    month_ends = pd.date_range(first_month, periods=12, freq="ME")
    months = pd.DataFrame(
        {"year": month_ends.year, "month": month_ends.month}, index=month_ends.date
    )
    features = months.assign(
        **customers[BEHAVIOUR_COLUMNS].mean(),
        fractional_year=months.year + (months.month - 1) / 12,
        month_sin=np.sin(months.month * np.pi / 6),
        month_cos=np.cos(months.month * np.pi / 6),
    )
    return features[["year", "month", *BEHAVIOUR_COLUMNS]].assign(
        predicted=predict(model, features)
    )


@pytest.fixture(scope="module")
def split(data_dir):
    customers = load_customer_features(data_dir)
    test_size = math.ceil(len(customers) * 3 / 10)
    return customers.iloc[test_size:], customers.iloc[:test_size]


def test_coefficients(spark, data_dir, split):
    expected = list(zip(["intercept", *INPUT_COLUMNS], fit(split[0])))
    assert_same_rows(
        rows_of(mining.fit_sales_model(spark, data_dir)), expected, TOLERANCE
    )


def test_predictions(spark, data_dir, split):
    train_set, test_set = split
    actual = test_set.total_price
    expected = [
        (*row, actual.min(), actual.max())
        for row in zip(test_set.index, actual, predict(fit(train_set), test_set))
    ]
    rows = rows_of(mining.actual_vs_predicted(spark, data_dir))
    assert_same_rows(
        [(row[0], *map(float, row[1:])) for row in rows], expected, TOLERANCE
    )


def test_regression_metrics_on_holdout_set(spark, data_dir, split):
    train_set, test_set = split
    expected = [
        (len(train_set), len(test_set), *compute_mse_and_r2(fit(train_set), test_set))
    ]
    assert_same_rows(
        rows_of(mining.regression_metrics(spark, data_dir)), expected, TOLERANCE
    )


def test_forecast(spark, data_dir, split):
    expected = list(predict_year_ahead(pd.concat(split), fit(split[0])).itertuples())
    assert_same_rows(
        rows_of(mining.forecast_sales(spark, data_dir)), expected, TOLERANCE
    )


def test_cross_validation(spark, data_dir):
    customers = load_customer_features(data_dir)
    folds = np.arange(len(customers)) % 5
    expected = [
        (
            fold,
            len(test_set),
            *compute_mse_and_r2(fit(customers[folds != fold]), test_set),
        )
        for fold, test_set in customers.groupby(folds)
    ]
    actual = rows_of(mining.cross_validate_sales_model(spark, data_dir))
    assert_same_rows(actual, expected, TOLERANCE)


def test_forecast_per_country(spark, data_dir):
    country_names = dict(tables.read(data_dir, "country_dimension"))
    country_by_customer = {
        customer_id: country_names.get(country_id)
        for customer_id, country_id in tables.read(data_dir, "customer_dimension")
    }
    expected = [
        (country, month_end, len(group), predicted)
        for country, group in load_customer_features(data_dir).groupby(
            country_by_customer.get
        )
        if len(group) >= 10
        for month_end, predicted in predict_year_ahead(
            group, fit(group)
        ).predicted.items()
    ]
    assert expected
    assert_same_rows(
        rows_of(mining.forecast_per_country(spark, data_dir)), expected, TOLERANCE
    )


@pytest.mark.parametrize("rows", [1, 2, 3, 50])
def test_collinear_and_constant_features_give_minimum_norm_solution(rows):
    a, b = np.random.default_rng(2).normal(size=(2, rows))
    features = np.column_stack([a, 2 * a, np.full(rows, 2020.25), 1e4 * b])
    target = 3 * a + b + 1
    matrix = np.column_stack([features, target])
    centred = matrix - matrix.mean(axis=0)
    covariances = (centred.T @ centred / rows)[np.triu_indices(5)]
    assert solve(matrix.mean(axis=0), covariances) == pytest.approx(
        fit_least_squares(features, target)
    )


@pytest.mark.parametrize(
    ("size", "held_out"), [(0, 0), (1, 1), (10, 3), (11, 4), (1000, 300)]
)
def test_holdout_size_is_exact_regardless_of_partitioning(spark, size, held_out):
    single_partition, multi_partition = (
        split_train_test(spark.range(size, numPartitions=n), "id") for n in (1, 7)
    )
    assert single_partition.where("is_test").count() == held_out
    assert rows_of(single_partition) == rows_of(multi_partition)


@pytest.mark.parametrize("amounts", [(), (5,)])
def test_empty_training_set_produces_no_model(spark, tmp_path, amounts):
    data_dir = write_customer_spend_data(tmp_path, *amounts)
    for query in (
        mining.fit_sales_model,
        mining.actual_vs_predicted,
        mining.forecast_sales,
        mining.forecast_per_country,
    ):
        assert query(spark, data_dir).isEmpty()
    assert rows_of(mining.regression_metrics(spark, data_dir)) == [
        (0, len(amounts), None, None)
    ]
    folds = rows_of(mining.cross_validate_sales_model(spark, data_dir))
    assert folds == [(0, 1, None, None)] * len(amounts)


def test_r_squared_is_null_for_constant_target(spark, tmp_path):
    metrics = mining.regression_metrics(
        spark, write_customer_spend_data(tmp_path, *[5] * 10)
    )
    assert_same_rows(rows_of(metrics), [(7, 3, 0.0, None)])


def test_forecast_starts_at_max_year_and_max_month_unless_overridden(spark, tmp_path):
    features = mining.customer_features(
        spark, write_customer_spend_data(tmp_path, *range(1, 8))
    )
    model = spend.SpendModel([1.0] * 7)
    assert max(rows_of(features, "year", "month")) == (2023, 2)
    assert min(rows_of(spend.forecast(features, model), "month_end")) == (
        date(2023, 12, 31),
    )
    custom_forecast = spend.forecast(features, model, months=2, start=date(2024, 1, 31))
    assert rows_of(custom_forecast, "month_end") == [
        (date(2024, 1, 31),),
        (date(2024, 2, 29),),
    ]
