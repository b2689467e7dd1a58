"""Assertions for comparing Spark results with DuckDB results or hand-written expected rows."""

import bz2
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from replaylake.schemas import TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string"}


def is_intact(content: bytes) -> bool:
    """Return whether a download decompresses to non-empty data, using decoders independent of the library's."""
    try:
        if content.startswith(b"BZh"):
            return bool(bz2.decompress(content))
        return bool(pa.CompressedInputStream(pa.BufferReader(content), "zstd").read())
    except (OSError, ValueError):
        return False


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.create_function("is_intact", is_intact)
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> list:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | list, expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for doubles because summation order can vary."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows = sorted(map(tuple, rows), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types)), (
            actual.dtypes,
            expected.columns,
            types,
        )
        expected_rows = expected.fetchall()
    assert expected_rows, "an empty result would prove nothing"
    assert_rows_equal(actual, expected_rows)
