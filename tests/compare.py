"""Helpers for comparing results against DuckDB and pure-Python reference implementations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from fractions import Fraction

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.catalog import expected_sql
from tickloom.sources.tables import SCHEMAS, table_path


def query(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def flat_ticks(data_dir: str, condition: str) -> list[dict]:
    """Return the flattened ticks that match a SQL ``condition``, in arrival order."""
    ticks_sql = expected_sql("flat_ticks")
    statement = f"FROM ({ticks_sql}) WHERE {condition} ORDER BY arrived_at, tick_id"
    return query(data_dir, statement).to_pylist()


def exact(value: float) -> Fraction:
    """Convert the decimal repr of ``value`` to a Fraction, rounded half up to 8 decimal places."""
    magnitude = Fraction(
        math.floor(Fraction(repr(abs(value))) * 10**8 + Fraction(1, 2)), 10**8
    )
    return magnitude if value >= 0 else -magnitude


def as_double(value: Fraction) -> float:
    """Convert ``value`` to the nearest double, or to signed infinity on overflow."""
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def grouped(rows: Iterable, key: Callable) -> dict[object, list]:
    """Group ``rows`` by ``key``, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def arrival_hour(tick: dict) -> datetime:
    """Return the arrival time of ``tick`` truncated to the hour."""
    return tick["arrived_at"].replace(minute=0, second=0, microsecond=0)


def assert_is_percentile(estimate: float, values: list[float], quantile: float) -> None:
    """Assert that ``estimate`` is one of ``values`` and has a rank error of at most 0.5%."""
    assert estimate in values
    assert sum(value < estimate for value in values) / len(values) <= quantile + 0.005
    assert sum(value <= estimate for value in values) / len(values) >= quantile - 0.005


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the reference SQL query's column names, types and rows."""
    actual = result.toArrow()
    expected = query(data_dir, expected_sql(query_name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> Iterable[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return zip(*(column.to_pylist() for column in rows.columns))
    return map(tuple, rows)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right
