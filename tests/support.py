"""Helpers for comparing Spark results with DuckDB queries over the same tables and inspecting query plans."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory under `TEST_DATA_DIR` for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of plain tuples."""
    return _sort_rows(map(tuple, df.collect()))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that both lists contain the same rows, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for left, right in (
        zip(actual, expected)
        if ordered
        else zip(_sort_rows(actual), _sort_rows(expected))
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame's schema and rows match the result of running `sql` on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(
            [tuple(row) for row in actual_df.collect()], expected.fetchall(), ordered
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return (value is None, round(value, 6) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
