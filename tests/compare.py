"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from importlib import import_module

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from phrasemill.catalog import all_queries
from tests.odd_tables import TABLE_FIELDS


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as plain tuples, preserving order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert _is_close(
            row, expected_row, tolerance
        ), f"got {row!r:.400}, expected {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that running ``sql`` in DuckDB over ``data_dir`` gives the same schema and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with duckdb.connect() as conn:
        for name in TABLE_FIELDS:
            conn.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).to_table(name)
        expected = conn.sql(sql)
        assert actual.column_names == expected.columns
        assert conn.from_arrow(actual).types == expected.types
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    """Build a key that compares non-float values first, so rounding errors do not affect order."""
    exact_values = [_canonical_repr(value) for value in row]
    return exact_values, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _canonical_repr(value: object) -> str:
    if isinstance(value, float):
        return "number"
    return repr(value.timestamp() if hasattr(value, "timestamp") else value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-9
        )
    return actual == expected


def load_sql_statements() -> dict[str, str]:
    """Load each query's DuckDB SQL, if defined, from its sibling ``_sql`` module."""
    modules = {
        name: f"{query.run.__module__}_sql" for name, query in all_queries().items()
    }
    statements = {
        name: getattr(import_module(module), name.upper(), None)
        for name, module in modules.items()
    }
    return {name: sql for name, sql in statements.items() if sql}
