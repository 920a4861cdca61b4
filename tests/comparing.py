"""Compare results as multisets of rows, with a tolerance for floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from ipanchor import definitions
from ipanchor.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def evaluate_definition(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL definition in DuckDB and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(definitions.statement(name))
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = evaluate_definition(name, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
        # The offset moves values with few decimal places away from rounding boundaries.
        floats = [round(value + 3e-10, 9) for value in row if isinstance(value, float)]
        return non_floats, [
            (1, 0.0) if math.isnan(value) else (0, value) for value in floats
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=5e-9, abs_tol=1e-7)
    return got == wanted
