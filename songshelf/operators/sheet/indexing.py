"""Convert multi-valued sheet columns to long-format postings and to inverted indexes from each value to its items.

All downstream joins use the postings. The indexes, which list all of a value's items in one cell, are only for people
to read.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions.columns import mapped
from songshelf.functions.lists import join_cell, split_cell
from songshelf.functions.text import trim
from songshelf.operators.skew import with_range_buckets
from songshelf.site import ROLE_FIELDS, TERM_FIELDS

INDEXED_FIELDS = (*ROLE_FIELDS, *TERM_FIELDS)

# Maximum size of a single Spark string value.
_MAX_CELL_BYTES = 2**31 - 16


def explode_cells(
    sheet: DataFrame, fields: Iterable[str], keep: Sequence[str]
) -> DataFrame:
    """Explode cells into one row per value: the ``keep`` columns, ``field``, ``pos`` and the unmodified ``piece``.

    A null cell yields one row with a null ``piece``. Cells are unpivoted before they are split, so the output size for
    a sheet row is the sum of its list lengths rather than their product.
    """
    cells = sheet.unpivot(list(keep), list(fields), "field", "cell")
    return cells.select(
        *keep, "field", F.posexplode_outer(split_cell("cell")).alias("pos", "piece")
    )


def build_postings(
    sheet: DataFrame, fields: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``file_identifier``, ``field`` and ``piece`` for the non-empty cells of rows with a non-null key.

    Each cell is trimmed as a whole, but its values are not: the site treats ``" Love"`` and ``"Love"`` as two terms.
    """
    keyed = sheet.filter(F.col("file_identifier").isNotNull())
    cells = keyed.unpivot(
        ["file_identifier", *keep], list(fields), "field", "cell"
    ).filter(F.col("cell") != "")
    return cells.select(
        "file_identifier",
        *keep,
        "field",
        F.explode(split_cell(trim("cell"))).alias("piece")
    )


def build_term_postings(sheet: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``file_identifier``, ``field``, ``taxonomy`` and ``name`` for every occurrence of a term."""
    postings = build_postings(sheet, TERM_FIELDS, keep).filter(F.col("piece") != "")
    return postings.withColumnRenamed("piece", "name").withColumn(
        "taxonomy", mapped("field", TERM_FIELDS)
    )


def build_person_postings(sheet: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``file_identifier``, ``role``, the raw ``piece`` and the trimmed ``title`` for every credited name."""
    postings = (
        build_postings(sheet, ROLE_FIELDS, keep)
        .withColumnRenamed("field", "role")
        .withColumn("title", trim("piece"))
    )
    return postings.filter(F.col("title") != "")


def aggregate_item_lists(postings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per value, with its sorted distinct items in ``file_identifiers`` and their ``item_count``.

    Items are sorted and concatenated within sampled key ranges, which spreads a skewed value over many tasks; only the
    finished chunks are combined. A cell over Spark's size limit raises an error and is never truncated.
    """
    keys = F.sort_array(F.collect_set("file_identifier")).alias("keys")
    ranges = (
        with_range_buckets(postings, by, "file_identifier")
        .groupBy(*by, "range")
        .agg(keys)
    )
    chunks = ranges.select(
        *by, "range", join_cell("keys").alias("run"), F.size("keys").alias("items")
    )
    sized_chunks = chunks.withColumn(
        "bytes", F.sum(F.octet_length("run") + 1).over(Window.partitionBy(*by))
    )
    error_message = F.concat_ws(
        " ",
        F.lit("Use the long table of index_entries; one cell cannot hold the items of"),
        *by
    )
    chunk = (
        F.when(F.col("bytes") > _MAX_CELL_BYTES, F.raise_error(error_message))
        .otherwise(F.col("run"))
        .alias("run")
    )
    cell = join_cell(F.sort_array(F.collect_list(F.struct("range", chunk)))["run"])
    return sized_chunks.groupBy(*by).agg(
        cell.alias("file_identifiers"), F.sum("items").alias("item_count")
    )


def build_inverted_indexes(
    sheet: DataFrame, fields: Iterable[str] = INDEXED_FIELDS, trim_pieces: bool = False
) -> DataFrame:
    """Build one index row per ``field`` and ``term``, including empty terms. Terms are trimmed only if ``trim_pieces``."""
    term = trim("piece") if trim_pieces else F.col("piece")
    index = aggregate_item_lists(
        build_postings(sheet, fields).withColumn("term", term), ["term", "field"]
    )
    return index.select("field", "term", "file_identifiers", "item_count")


def index_entries(
    sheet: DataFrame, fields: Iterable[str] = INDEXED_FIELDS
) -> DataFrame:
    """Return the indexes in long format: one row per ``field``, ``term`` and item, with no limit on items per term."""
    return (
        build_postings(sheet, fields)
        .select("field", F.col("piece").alias("term"), "file_identifier")
        .distinct()
    )


def value_counts(sheet: DataFrame, fields: Iterable[str] = INDEXED_FIELDS) -> DataFrame:
    """Return the distinct values of each field and their ``item_count``, without building the item lists."""
    grouped = build_postings(sheet, fields).groupBy(
        "field", F.col("piece").alias("term")
    )
    return grouped.agg(F.count_distinct("file_identifier").alias("item_count"))
