"""Result comparison helpers that ignore row order and allow a tolerance only for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from swaptally.jobs import render_sql

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def fetch_sql_records(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    result = connect(data_dir).sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: Iterable, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the result of the named SQL query."""
    expected = connect(data_dir).sql(render_sql(query_name))
    types = [str(data_type).lower() for data_type in expected.types]
    assert dtypes == list(
        zip(expected.columns, (_DUCKDB_TO_SPARK_TYPES.get(t, t) for t in types))
    )
    assert_same_rows(rows, expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 relative tolerance for doubles."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> list:
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return [exact_key, [value for value in row if isinstance(value, float)]]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
