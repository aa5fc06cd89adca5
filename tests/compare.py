"""Helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from brocante.plans.definitions import prepend_views


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a query that may reference shared views such as ``clean_events``."""
    return collect_sorted_rows(run_duckdb_query(data_dir, prepend_views(query)))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as epoch microseconds."""
    columns = [column.to_pylist() for column in _normalize_table(table).columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
