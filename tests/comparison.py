"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def require_data_folder(name: str) -> str:
    """One of the generated data sets, such as ``sf0.01``. Without them the test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated data sets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the query's columns, types and rows, ignoring row order."""
    assert_tables_equal(result_df.toArrow(), run_sql(query, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match exactly, except for a float tolerance for summation order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in floats_last])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
