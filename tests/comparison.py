"""Helpers for comparing Spark results with reference SQL run in DuckDB, ignoring row order."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa

from shelfspark.queries.catalog import QUERIES
from shelfspark.sources.schemas import SCHEMAS

# Reference SQL by query name, for the catalog queries that define it.
SQL_QUERIES = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_keys = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_keys + [
            (value is None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=2e-9)
    return left == right


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, label: str = "result"
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{label}: {schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{label}: {actual.num_rows} rows instead of {expected.num_rows}"
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in row_pairs
        if not all(map(_values_match, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{label}: {len(mismatches)} rows differ, such as {mismatches[0][0]} instead of {mismatches[0][1]}"
