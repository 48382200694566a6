"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same lake folder."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hangarlake.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.execute(
                    f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the query result, ignoring row order."""
    expected = run_sql(query, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(result.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"[:2000]


def _sorted_rows(table: pa.Table) -> list[dict]:
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in table.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]

    def sort_key(row: dict) -> list:
        return [
            *(repr(row[name]) for name in exact_columns),
            *((row[name] is None, row[name] or 0) for name in float_columns),
        ]

    return sorted(table.cast(pa.schema(utc_fields)).to_pylist(), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
