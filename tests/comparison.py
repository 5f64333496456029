"""Compare tables as multisets of rows, with a tolerance for floating-point rounding errors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Callable[[Callable], tuple[list[str], list[Row]]]:
    """Run queries concurrently, since small queries leave most cores idle.

    Return a function that looks up a query's columns and rows, or re-raises its exception.
    """

    def run_query(query: Callable) -> tuple[list[str], list[Row]]:
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
    return lambda query: futures[query].result()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    columns: list[str], rows: list[Row], data_dir: str, sql: str
) -> None:
    """Assert that the columns and rows match the result of running ``sql`` on ``data_dir``."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        assert columns == [column[0] for column in result.description]
        assert_rows_equal(rows, result.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return [
            non_floats,
            [repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)],
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
