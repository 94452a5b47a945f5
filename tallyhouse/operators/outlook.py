"""Monthly revenue forecasts from a linear trend and yearly seasonality, for all series at once.

All series cover the same months and so share one design matrix. Least squares then needs only four
sums per series. Months without sales contribute nothing to those sums, so no gap filling is needed.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.metrics import with_sales_month
from tallyhouse.schemas import DATE, DOUBLE, TEXT, build_schema
from tallyhouse.scratch import materialize
from tallyhouse.session import create_small_dataframe

REVENUE_FORECAST_SCHEMA = build_schema(
    country=TEXT, product_description=TEXT, month_end=DATE, predicted_sales=DOUBLE
)
MONTHS_AHEAD = 12

_SERIES_KEY = ("country", "product_description")
_NUM_MODEL_TERMS = 4


def forecast_revenue(sales: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Forecast monthly revenue overall, per country and per product, with null meaning "all".

    Returns no rows if the history spans fewer than four months, as the model is underdetermined.
    """
    monthly = materialize(_build_monthly_series(sales))
    first_month, last_month = monthly.agg(F.min("month"), F.max("month")).first()
    history_months = (
        _to_month_index(last_month) - _to_month_index(first_month) + 1
        if first_month
        else 0
    )
    if history_months < _NUM_MODEL_TERMS:
        return create_small_dataframe(sales.sparkSession, [], REVENUE_FORECAST_SCHEMA)

    steps = np.arange(history_months + months_ahead)
    angles = 2 * np.pi * (first_month.month + steps) / 12
    design = np.column_stack(
        [np.ones(len(steps)), steps / 12, np.sin(angles), np.cos(angles)]
    )
    q_matrix, r_matrix = np.linalg.qr(design[:history_months])
    forecast_basis = design[history_months:] @ np.linalg.inv(r_matrix)

    step = F.months_between("month", F.lit(first_month)).cast("int")
    coefficients = [
        F.sum(F.lit(column)[step] * F.col("total_price")) for column in q_matrix.T
    ]
    fitted = monthly.groupBy(*_SERIES_KEY).agg(F.array(*coefficients).alias("shares"))
    future = fitted.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(months_ahead - 1)))
    )
    step = F.col("step")
    terms = (
        F.lit(column)[step] * F.col("shares")[index]
        for index, column in enumerate(forecast_basis.T)
    )
    month_end = F.last_day(F.add_months(F.lit(last_month), step + 1))
    return future.select(
        *_SERIES_KEY, month_end.alias("month_end"), sum(terms).alias("predicted_sales")
    )


def _build_monthly_series(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by series and month, omitting months without sales."""
    country, product, null_string = *map(F.col, _SERIES_KEY), F.lit(None).cast(TEXT)
    grouping_sets = F.array(
        F.array(null_string, null_string),
        F.when(country.isNotNull(), F.array(country, null_string)),
        F.when(product.isNotNull(), F.array(null_string, product)),
    )
    total = F.sum("total_price").alias("total_price")
    monthly_totals = with_sales_month(sales).groupBy("month", *_SERIES_KEY).agg(total)
    exploded = monthly_totals.withColumn("series", F.explode(grouping_sets)).dropna(
        subset="series"
    )
    keys = [
        F.col("series")[index].alias(name) for index, name in enumerate(_SERIES_KEY)
    ]
    return exploded.groupBy("month", *keys).agg(total)


def _to_month_index(month: date) -> int:
    return 12 * month.year + month.month
