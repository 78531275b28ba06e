"""Helpers to inspect rows, plans and files, and to compare a DataFrame with DuckDB's result on the same data lake."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.plain_sql import prepend_shared_definitions
from tillroll.sources.schemas import ALL_TABLES

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def connect(lake_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(
            str(Path(lake_dir, f"{table.name}.parquet"))
        ).create_view(table.name)
    return connection


def answer(sql: str, lake_dir: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared SQL definitions."""
    return connect(lake_dir).sql(prepend_shared_definitions(sql)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return sort_rows(df.select(*columns or df.columns).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution (AQE) modifies it."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_parquet_bytes(folder: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, lake_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect(lake_dir).sql(sql)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(df.collect(), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
