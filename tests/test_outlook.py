"""Tests for the revenue forecast against NumPy's least squares fit of each zero-filled series."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.load import load_batch
from tallyhouse.queries import dashboard_sql, mining
from tallyhouse.sources.warehouse import Warehouse
from tests import tables
from tests.compare import assert_same_rows, rows_of, run_sql


def build_design_matrix(months: pd.PeriodIndex) -> np.ndarray:
    fractional_year = months.year + (months.month - 1) / 12
    angle = months.month * np.pi / 6
    return np.column_stack(
        [np.ones(len(months)), fractional_year - 2020, np.sin(angle), np.cos(angle)]
    )


def test_forecast_matches_least_squares_fit_per_series(spark, data_dir):
    sales = run_sql(dashboard_sql.SALES_DETAIL, data_dir).to_pandas()
    sales["month"] = pd.to_datetime(sales.invoice_date).dt.to_period("M")
    history_months = pd.period_range(sales.month.min(), sales.month.max())
    forecast_months = pd.period_range(history_months[-1] + 1, periods=12)
    series = [(None, None, sales)]
    series += [(country, None, group) for country, group in sales.groupby("country")]
    series += [
        (None, product, group)
        for product, group in sales.groupby("product_description")
    ]

    expected = []
    for country, product, group in series:
        revenue = (
            group.groupby("month")
            .total_price.sum()
            .reindex(history_months, fill_value=0)
            .astype(float)
        )
        predicted = (
            build_design_matrix(forecast_months)
            @ np.linalg.lstsq(build_design_matrix(history_months), revenue)[0]
        )
        expected += [
            (country, product, *row)
            for row in zip(forecast_months.end_time.date, predicted)
        ]
    assert_same_rows(
        rows_of(mining.forecast_monthly_revenue(spark, data_dir)), expected, 1e-8
    )


@pytest.mark.parametrize(("months", "rows"), [([], 0), ([1, 3], 0), ([1, 4], 36)])
def test_forecast_requires_four_months_of_history(spark, tmp_path, months, rows):
    warehouse = Warehouse.at(spark, str(tmp_path))
    warehouse.create()
    load_batch(
        tables.make_staged_df(
            spark, *[{"invoice_date": datetime(2022, month, 9)} for month in months]
        ),
        warehouse,
    )
    assert mining.forecast_monthly_revenue(spark, str(tmp_path)).count() == rows
