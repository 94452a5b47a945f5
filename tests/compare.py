"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, exposing each Parquet file in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    return sort_rows(to_tuples(df.select(*columns or "*").toArrow()))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows ascending with nulls first, comparing floats to nine significant digits."""

    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-11
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        is_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert is_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
