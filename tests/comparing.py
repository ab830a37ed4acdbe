"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema(
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        )
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order, with timestamps as naive UTC."""
    table = _normalize_timestamps(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    """Sort rows by their non-float columns first, so floating-point error can't reorder them."""
    rows = list(rows)
    float_columns = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: Sequence) -> list:
        column_order = sorted(range(len(row)), key=float_columns.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, in any order."""
    actual_rows = _sort_rows(collect_rows(result))
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query."""
    actual = _normalize_timestamps(result.toArrow())
    expected = _normalize_timestamps(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"found\n{actual.schema}\nexpected\n{expected.schema}"
    assert_rows(actual, collect_rows(expected))
