"""Helpers for order-insensitive table comparison with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TOLERANCE = 1e-9


def run_sql(statement: str, source: str | Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``source`` and return the result."""
    with duckdb.connect() as connection:
        for table_path in Path(source).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def _sort_key(value: object) -> object:
    if isinstance(value, list):
        return [_sort_key(item) for item in value]
    return f"{value + 0.0:.6e}" if isinstance(value, float) else value


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first so that floating-point error cannot reorder them."""
    columns = sorted(
        table.column_names, key=lambda name: "double" in str(table[name].type)
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: repr([_sort_key(row[name]) for name in columns]),
    )


def same(actual: object, expected: object) -> bool:
    """Check equality within floating-point tolerance, treating NaNs as equal."""
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same multiset of rows over the columns of ``expected``."""
    columns = [name for name in actual.column_names if name in expected.column_names]
    assert columns == expected.column_names, f"{columns} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    row_pairs = zip(
        _sorted_rows(actual.select(columns)), _sorted_rows(expected), strict=True
    )
    for actual_row, expected_row in row_pairs:
        differences = {
            k: (actual_row[k], expected_row[k])
            for k in columns
            if not same(actual_row[k], expected_row[k])
        }
        assert not differences, f"{differences} in {actual_row}"
