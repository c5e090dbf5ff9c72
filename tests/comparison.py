"""Assertion helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.sources.schemas import SCHEMAS


def run_sql(query: str, source_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the source tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, query: str, source_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the query, ignoring order."""
    assert_same_table(actual.toArrow(), run_sql(query, source_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables hold the same multiset of rows, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    names = [field.name for field in fields]
    for row, expected_row in zip(
        _sorted_rows(actual, names), _sorted_rows(expected, names)
    ):
        if row != expected_row:
            diffs = {
                name: (a, b)
                for name, a, b in zip(names, row, expected_row)
                if not _is_close(a, b)
            }
            assert not diffs, f"(result, expected) differ in {diffs} at {row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    rows = zip(*(_column_values(table[name]) for name in names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _column_values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
