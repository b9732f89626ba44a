"""Helpers for building small test inputs and reading job outputs independently of the library's readers."""

import csv
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from songshelf.sources.schemas import TABLES, to_ddl

csv.field_size_limit(2**30)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of a synthetic load."""
    return datetime(2024, 4, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def arrow_table(name: str, records) -> pa.Table:
    """Build an Arrow table with the named schema, null-filling missing columns. Requires an active SparkSession."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )


def table(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), to_ddl(TABLES[name]))


def with_row_numbers(column: str, *records: dict) -> list[dict]:
    """Add a 1-based row number as ``column`` to each record that does not already set it."""
    return [
        {column: row_number, **record}
        for row_number, record in enumerate(records, start=1)
    ]


def children(*ids: str | None) -> list[dict]:
    return [{"id": child_id, "target_revision_id": 1} for child_id in ids]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sort_nulls_first(tuple(record.values()) for record in records)


def sort_nulls_first(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def select_columns(records: list[dict], *columns: str) -> list[tuple]:
    return sort_nulls_first(
        tuple(record.get(column) for column in columns) for record in records
    )


def write_parquet(path: Path, name: str, *records: dict) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, records), path)
    return str(path)


def write_csv(path: Path, *records: dict) -> str:
    """Write records as CSV with CRLF line endings, like a spreadsheet export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list({name: None for record in records for name in record})
        )
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def published_path(output_dir: Path, name: str = "") -> Path:
    """Return the path of ``name`` in the latest published version of a job's output."""
    return (
        max(marker.parent for marker in Path(output_dir).glob("v*/_PUBLISHED")) / name
    )


def read_csv(output_dir: Path, name: str) -> list[dict]:
    records = []
    path = published_path(output_dir, name)
    for part in [path] if path.is_file() else sorted(path.rglob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def read_parquet(output_dir: Path, name: str) -> list[dict]:
    return pq.read_table(published_path(output_dir, name)).to_pylist()


def read_requests(output_dir: Path) -> list[dict]:
    """Read a job's requests in file and line order, each with its phase and parsed body."""
    requests = []
    for part in sorted(
        published_path(output_dir, "requests").glob("phase=*/part-*.json")
    ):
        for line in part.read_bytes().splitlines():
            request = json.loads(line)
            body = json.loads(request.get("body", "null"))
            requests.append(
                {
                    **request,
                    "body": body,
                    "phase": int(part.parent.name.removeprefix("phase=")),
                }
            )
    return requests


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan. After an action on it, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def downstream_operators(plan: str, scan_text: str) -> list[list[str]]:
    """For each scan whose plan line contains ``scan_text``, return its downstream operators in execution order."""
    chains, ancestors = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        ancestors = [
            (depth, ancestor)
            for depth, ancestor in ancestors
            if depth < len(line) - len(operator)
        ]
        if "Scan" in operator and scan_text in operator:
            chains.append([ancestor for _, ancestor in reversed(ancestors)])
        ancestors.append((len(line) - len(operator), operator))
    return chains


def count_downstream_shuffles(df: DataFrame, scan_text: str) -> list[int]:
    return [
        sum(op.startswith("Exchange") for op in chain)
        for chain in downstream_operators(physical_plan(df), scan_text)
    ]
