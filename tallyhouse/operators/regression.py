"""Ordinary least squares from means and covariances.

One aggregation reduces any number of rows to a few dozen sufficient statistics, for one model or
thousands of groups at once. That leaves a linear system with one equation per feature. MLlib's
``LinearRegression`` cannot fit per group, and abandons its exact solver for collinear features.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import DOUBLE_ARRAY
from tallyhouse.session import register_module_by_value

register_module_by_value(__name__)

# Relative variation below this threshold is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


def build_moment_aggregates(features: Sequence[str], target: str) -> list[Column]:
    """Build ``means`` and ``covariances`` (upper triangle) aggregates for features and target."""
    values = [f"double(`{name}`)" for name in (*features, target)]
    means = [f"avg({value})" for value in values]
    covariances = [
        f"covar_pop({values[i]}, {values[j]})"
        for i, j in zip(*np.triu_indices(len(values)))
    ]
    return [
        F.expr(f"array({', '.join(means)})").alias("means"),
        F.expr(f"array({', '.join(covariances)})").alias("covariances"),
    ]


def solve(means: Sequence[float], covariances: Sequence[float]) -> list[float]:
    """Return the intercept and slopes, choosing minimum-norm slopes if the fit is not unique."""
    feature_means = np.array(means[:-1])
    size = len(means)
    cov_matrix = np.zeros((size, size))
    cov_matrix[np.triu_indices(size)] = covariances
    cov_matrix += np.triu(cov_matrix, 1).T

    # Feature scales differ by many orders of magnitude, so solve using the correlation matrix.
    stddevs = np.sqrt(cov_matrix.diagonal()[:-1])
    non_constant = np.flatnonzero(
        stddevs > _NUMERICAL_TOLERANCE * np.abs(feature_means)
    )
    stddevs = stddevs[non_constant]
    eigenvalues, eigenvectors = np.linalg.eigh(
        cov_matrix[np.ix_(non_constant, non_constant)] / np.outer(stddevs, stddevs)
    )
    eigenvectors = eigenvectors / stddevs[:, None]
    is_nonzero = eigenvalues > _NUMERICAL_TOLERANCE
    principal_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    solution = principal_basis @ (
        principal_basis.T @ cov_matrix[non_constant, -1] / eigenvalues[is_nonzero]
    )

    slopes = np.zeros(size - 1)
    slopes[non_constant] = (
        solution - null_basis @ np.linalg.lstsq(null_basis, solution)[0]
    )
    return [float(means[-1] - slopes @ feature_means), *slopes.tolist()]


def solve_per_group() -> Column:
    """Run :func:`solve` on the executors for each group's :func:`build_moment_aggregates` row."""

    @F.arrow_udf(DOUBLE_ARRAY)
    def solve_groups(means: pa.Array, covariances: pa.Array) -> pa.Array:
        solutions = map(solve, means.to_pylist(), covariances.to_pylist())
        return pa.array(solutions, pa.list_(pa.float64()))

    return solve_groups("means", "covariances")


def prediction(coefficients: Column, features: Sequence[str]) -> Column:
    """Return a linear model's prediction, given an array of its intercept and slopes."""
    terms = (
        coefficients[index] * F.col(name)
        for index, name in enumerate(features, start=1)
    )
    return sum(terms, coefficients[0])


def build_error_metrics(actual: str, predicted: str) -> list[Column]:
    """Build the ``mse`` and ``r2`` aggregates. R squared is null if all actual values are equal."""
    error = F.col(actual) - F.col(predicted)
    mse = F.avg(error * error)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return [mse.alias("mse"), r2.alias("r2")]
