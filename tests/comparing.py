"""Comparing a query's rows with those of a DuckDB statement over the same tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from songshelf.sources.schemas import TABLES

JSON_COLUMNS = {"body", "attributes"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert equal columns, types and rows, in any order, and return the number of rows."""
    actual = _normalize_timestamps(result.toArrow())
    expected = _normalize_timestamps(run_sql(sql, data_dir))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """The table with its times as plain UTC."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def cell(name, value):
        return (
            json.dumps(json.loads(value), sort_keys=True)
            if name in JSON_COLUMNS and value
            else value
        )

    rows = [
        tuple(cell(name, value) for name, value in row.items())
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10)
    return got == wanted
