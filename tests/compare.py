"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.shops import SCHEMAS


class Result(NamedTuple):
    """The column names and rows of a query result."""

    columns: list[str]
    rows: list[tuple]


def collect_result(df: DataFrame) -> Result:
    """Collect a DataFrame into a `Result`."""
    return Result(df.columns, [tuple(row) for row in df.collect()])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    return _sort_rows(collect_result(df).rows)


def query_duckdb(data_dir: str, query: str) -> Result:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(query)
        return Result(relation.columns, relation.fetchall())


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    assert actual.columns == expected.columns
    assert len(actual.rows) == len(expected.rows)
    for actual_row, expected_row in zip(
        _sort_rows(actual.rows), _sort_rows(expected.rows)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, work: Callable[[Any], Any]
) -> Iterator[dict[Any, Future]]:
    """Run `work` concurrently for the `case` parameter of each selected test in the module.

    A query on a small table uses only about one core, so this makes the run several times faster.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(work, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _values_equal(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def _sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(rows, key=sort_key)
