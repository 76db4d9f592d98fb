"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketgrain.sources.schemas import FILE_STEMS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each input table in ``source_dir``."""
    db = duckdb.connect()
    for stem in FILE_STEMS.values():
        db.execute(
            f"CREATE VIEW {stem} AS FROM read_parquet('{source_dir}/{stem}.parquet')"
        )
    return db


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance of 1e-12."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect(source_dir) as db:
        expected = db.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual.dtypes} != {expected.columns} {types}"
        assert_rows_equal(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        numbers = [value for value in row if isinstance(value, (int, float))]
        non_numeric = [
            "" if isinstance(value, (int, float)) else repr(value) for value in row
        ]
        return non_numeric, [
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in numbers
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
