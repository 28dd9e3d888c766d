"""Helpers for comparing query results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.sources.schemas import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
# Differences of large sums are often expected to be 0, so they use an absolute tolerance of a tenth of a cent.
DIFFERENCE_SUFFIXES = (
    "balance_check",
    "ppe_net",
    "_change",
    "_delta",
    "_effect",
    "_gap",
    "variance",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(table: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    """Return the rows as dictionaries, sorted by the given columns."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return sorted(rows, key=lambda row: [row[column] for column in order_by])


def index_by_key(table: DataFrame | pa.Table, *keys: str) -> dict:
    """Index the rows by key, asserting that keys are unique. Composite keys are tuples."""
    rows = records(table)
    by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def column(
    table: DataFrame | pa.Table, name: str, order_by: str = "month_start"
) -> list:
    """Return the values of a column, sorted by ``order_by``."""
    return [row[name] for row in records(table, order_by)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and small floating-point errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [str(row[name]) for name in non_float_cols],
        )

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name, value in row.items():
            assert values_match(
                name, value, expected_row[name]
            ), f"{name} is {value!r}, not {expected_row[name]!r}, in {row}"


def values_match(name: str, actual, expected) -> bool:
    """Return whether two values match, comparing floats with the tolerance for the named column."""
    if isinstance(actual, float) and isinstance(expected, float):
        abs_tol = 1e-3 if name.endswith(DIFFERENCE_SUFFIXES) else 1e-9
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol
        )
    return actual == expected
