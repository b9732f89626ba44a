"""Read and write folders of inverted indexes, with one CSV per sheet column."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.operators.reshape import union_by_name
from songshelf.site import ROLE_FIELDS, TERM_FIELDS
from songshelf.sources import files
from songshelf.sources.scratch import materialize
from songshelf.sources.sheets import read_sheet, require_columns, write_sheet
from songshelf.sources.stored import resolve_path
from songshelf.sources.tables import empty_table

_INDEX_FILENAME_PATTERN = re.compile(r"AggregatedBy(.+)\.csv")
_COLUMNS = {
    **dict.fromkeys(["field", "title", "name", "file_identifiers"], "string"),
    "item_count": "bigint",
}
_RENAMES = {"fileIdentifier": "file_identifiers", "count": "item_count"}


def write_indexes(index_df: DataFrame, roles_folder: str, terms_folder: str) -> None:
    """Write ``AggregatedBy<field>.csv`` for each field that has rows, sorted by term.

    The term column's header is ``title`` for people and ``name`` for terms, matching their authority tables.
    """
    index_df = materialize(index_df)
    fields = [*ROLE_FIELDS, *TERM_FIELDS]
    row_counts = index_df.agg(
        *(F.count_if(F.col("field") == field).alias(field) for field in fields)
    ).first()
    for field in (field for field in fields if row_counts[field]):
        folder, term_header = (
            (roles_folder, "title") if field in ROLE_FIELDS else (terms_folder, "name")
        )
        field_df = (
            index_df.filter(F.col("field") == field)
            .select("term", "file_identifiers", "item_count")
            .orderBy("term")
        )
        write_sheet(
            field_df.toDF(term_header, *_RENAMES),
            files.child(folder, f"AggregatedBy{field}.csv"),
        )


def read_index_folder(
    spark: SparkSession, folder: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Read all indexes in a folder, or only those for ``fields``, unioned by name with a ``field`` column added.

    A missing index is not an error, because columns without values have no index. Other files are ignored.
    """
    folder = resolve_path(spark, folder)
    filenames = {
        match[1]: name
        for name in files.list_names(spark, folder)
        if (match := _INDEX_FILENAME_PATTERN.fullmatch(name))
    }
    dfs = [empty_table(spark, _COLUMNS)]
    for field in sorted(
        filenames if fields is None else filenames.keys() & set(fields)
    ):
        path = files.child(folder, filenames[field])
        index_df = read_sheet(spark, path, _COLUMNS, _RENAMES)
        require_columns(index_df, _RENAMES.values(), path)
        dfs.append(index_df.withColumn("field", F.lit(field)))
    return union_by_name(dfs)
