"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (value != value, value if value == value else 0)
        for value in _rounded_floats(row)
    ]


def _rounded_floats(row: tuple) -> list[float]:
    return [float(f"{value:.9g}") for value in row if isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
