"""Readers for the declared tables, from a shared data directory or from individual paths."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.operators import changes
from songshelf.operators.load.log import get_active_entries
from songshelf.operators.reshape import union_by_name
from songshelf.session import apply_required_settings
from songshelf.sources import files
from songshelf.sources.buckets import BucketedTable, StoredTable, is_bucketed
from songshelf.sources.numbering import number_records
from songshelf.sources.schemas import TABLES, to_ddl
from songshelf.sources.sheets import is_csv, read_sheet, require_columns
from songshelf.sources.stored import resolve_path

# Maps header aliases used in manually created lists to their canonical column names.
LIST_HEADERS = {
    "subject": "subjects",
    "subjectsToAdd": "subjects",
    "item_identifier": "item_id",
    "item_uuid": "item_id",
    "paragraph_uuid": "paragraph_id",
    "file_uuid": "file_id",
    "old_id": "file_id",
}
# These tables are entered manually, so their CSV values are read as strings and written back unchanged.
_MANUAL_INPUT_TABLES = ("raw_sheet", "load_sheet", "work_lists")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return files.child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared columns from ``data_dir``, which may be a job's output folder."""
    location = resolve_path(apply_required_settings(spark), table_path(data_dir, name))
    if is_bucketed(spark, location):
        return BucketedTable(spark, location).rows.select(*TABLES[name])
    return spark.read.schema(to_ddl(TABLES[name])).parquet(location)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named Parquet tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_work_list(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the rows of one kind from ``work_lists``, the union of all search and edit lists."""
    return read_table(spark, data_dir, "work_lists").filter(F.col("kind") == kind)


def read_input(
    spark: SparkSession,
    path: str,
    name: str,
    needed: Iterable[str] | None = None,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Read a job input with all of its columns, typed according to the named table's schema.

    The ``needed`` columns (by default, all declared columns) are required; missing ``optional`` columns are added as
    nulls. Paths ending in ``.csv`` are read as CSV, and all others as Parquet. The path may refer to an upstream job's
    output. Values in a CSV sheet or list are read as strings.
    """
    schema = TABLES[name]
    location = resolve_path(apply_required_settings(spark), path)
    if is_csv(location):
        is_list = name == "work_lists"
        column_types = {"row_id": "bigint"} if name in _MANUAL_INPUT_TABLES else schema
        df = read_sheet(
            spark,
            location,
            column_types,
            LIST_HEADERS if is_list else None,
            renumber=is_list,
        )
    else:
        df = open_parquet(spark, location).rows
    require_columns(df, schema if needed is None else needed, str(path))
    return _with_missing_columns(df, {column: schema[column] for column in optional})


def open_parquet(spark: SparkSession, location: str) -> StoredTable:
    """Open the plain or bucketed table at ``location``, without resolving versions."""
    return (
        BucketedTable(spark, location)
        if is_bucketed(spark, location)
        else StoredTable(spark.read.parquet(location))
    )


def open_input(
    spark: SparkSession, path: str, name: str, needed: Iterable[str] | None = None
) -> StoredTable:
    """Like ``read_input``, but return a table that supports row lookups and edits."""
    location = resolve_path(apply_required_settings(spark), path)
    if not is_bucketed(spark, location):
        return StoredTable(read_input(spark, path, name, needed))
    table = BucketedTable(spark, location)
    require_columns(table.rows, TABLES[name] if needed is None else needed, str(path))
    return table


def open_site(spark: SparkSession, **paths: str) -> list[StoredTable]:
    """Like ``read_site``, but return tables that support row lookups and edits."""
    return [open_input(spark, path, f"site_{name}") for name, path in paths.items()]


def read_site(spark: SparkSession, **paths: str) -> list[DataFrame]:
    """Read site tables in argument order. For example, ``items=path`` reads ``site_items`` from that path."""
    return [read_input(spark, path, f"site_{name}") for name, path in paths.items()]


def prefilter_item_assets(
    work_list: DataFrame,
    items: StoredTable,
    images: StoredTable,
    site_files: StoredTable,
) -> list[DataFrame]:
    """Prefilter the tables to the listed items, their image records and the files of both. Extra rows may remain."""
    listed_items = items.named_in(work_list, "item_id")
    item_images = images.named_in(listed_items, F.explode("field_images.id"))
    file_ids = listed_items.select("field_pdf").union(
        item_images.select("field_item_image.id")
    )
    return [listed_items, item_images, site_files.named_in(file_ids, "field_pdf")]


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the term authority from the site's term table or an exported term list."""
    return read_input(spark, path, "site_terms", ["id", "taxonomy", "name"])


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Read the name authority from the site's people table or an exported list of people."""
    return read_input(spark, path, "site_people", ["id", "title"])


def read_full_log(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a load log, null-filling columns that a single step's log omits. Return an empty log if ``path`` is None."""
    if path is None:
        return empty_table(spark, TABLES["load_log"])
    return read_input(
        spark, path, "load_log", ["seq", "kind", "new_id"], optional=TABLES["load_log"]
    )


def read_log(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the active entries of a load log, excluding those that were rolled back."""
    entries = read_full_log(spark, path)
    return entries if path is None else get_active_entries(entries)


def read_run_logs(spark: SparkSession, runs: Iterable[str]) -> DataFrame:
    """Union the logs of any number of runs. ``3=path`` reads a load log as run 3, with ``seq`` as the line number."""
    logs = [empty_table(spark, TABLES["run_logs"])]
    schema = TABLES["run_logs"]
    for run in map(str, runs):
        if match := re.fullmatch(r"(\d+)=(.+)", run):
            entries = read_full_log(spark, match[2]).withColumnRenamed("seq", "line")
            logs.append(entries.withColumn("run_id", F.lit(int(match[1]))))
        else:
            logs.append(
                read_input(
                    spark,
                    run,
                    "run_logs",
                    ["run_id", "line", "entry_id", "kind"],
                    schema,
                )
            )
    return union_by_name(logs)


def read_list(
    spark: SparkSession,
    path: str,
    kind: str | None,
    needed: Iterable[str],
    optional: Iterable[str] = (),
) -> DataFrame:
    """Read a search or edit list, with nulls for missing ``optional`` columns and a unique ``row_id`` for each row.

    If ``kind`` is given, the input is treated as a union of lists and filtered to that kind. Otherwise all rows are
    kept and renumbered, because a list derived from another job's output may contain duplicate row IDs.
    """
    if kind is not None:
        work_list = read_input(
            spark, path, "work_lists", ["row_id", "kind", *needed], optional
        )
        return work_list.filter(F.col("kind") == kind).drop("kind")
    work_list = read_input(spark, path, "work_lists", needed, optional)
    return work_list if is_csv(path) else number_records(work_list, "row_id")


def read_change_set(spark: SparkSession, path: str) -> DataFrame:
    """Read requests and their targets from a job's ``requests`` output, or from a ``.parquet`` or ``.csv`` table."""
    if is_csv(path) or str(path).rstrip("/").endswith(".parquet"):
        return _with_missing_columns(
            read_input(spark, path, "change_set"), changes.COLUMNS
        )
    requests = spark.read.schema(to_ddl(changes.COLUMNS)).json(
        resolve_path(spark, path)
    )
    return changes.with_targets(requests.select(*changes.COLUMNS))


def empty_table(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return _with_missing_columns(spark.range(0).drop("id"), schema)


def _with_missing_columns(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    missing = {
        name: data_type for name, data_type in schema.items() if name not in df.columns
    }
    return df.select(
        "*",
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in missing.items()
        ),
    )
