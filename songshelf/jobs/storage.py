"""Job that buckets the catalog tables for efficient lookups and incremental updates."""

from pyspark.sql import SparkSession

from songshelf.jobs.replies import MARKS, NUMBERS
from songshelf.operators.export.snapshot import SUMMARY_COLUMNS_BY_TABLE
from songshelf.sources import files
from songshelf.sources.buckets import write_bucketed
from songshelf.sources.outputs import publishing
from songshelf.sources.schemas import INDEXED_COLUMNS
from songshelf.sources.stored import resolve_path
from songshelf.sources.tables import open_parquet


def store_catalog(
    spark: SparkSession,
    tables: str,
    output: str,
    buckets: int = 256,
    plain: bool = False,
) -> None:
    """Write each ``site_*.parquet`` in the ``tables`` directory bucketed by id and indexed by shelf mark and file name.

    Searches and updates then access only the relevant buckets; set ``buckets`` to target a few hundred megabytes each.
    The output is self-contained, so rerunning this job on an updated catalog makes all earlier versions safe to delete.
    Set ``plain`` to write unbucketed Parquet for external tools.
    """
    table_names = [
        *(f"{name}.parquet" for name in SUMMARY_COLUMNS_BY_TABLE),
        MARKS,
        NUMBERS,
    ]
    paths = {
        name: resolve_path(spark, files.child(tables, name)) for name in table_names
    }
    existing_tables = {
        name: open_parquet(spark, path).rows
        for name, path in paths.items()
        if files.exists(spark, path)
    }
    if not existing_tables:
        raise FileNotFoundError(f"{tables} has none of {table_names}.")
    with publishing(spark, output) as out:
        for name, df in existing_tables.items():
            if plain or name == NUMBERS:
                out.table(name, df)
            else:
                write_bucketed(
                    df,
                    out.path(name),
                    buckets,
                    INDEXED_COLUMNS.get(name.removesuffix(".parquet"), ()),
                )
