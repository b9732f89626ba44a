"""Jobs that query the site's tables using search lists.

All rows of a list are used. If a table holds several lists, ``kind`` selects one. Searches by id, link or file name
do not shuffle tables written by ``store_catalog``.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from songshelf.functions.text import trim
from songshelf.operators.catalog import audits, readable, searching
from songshelf.operators.export.snapshot import expand_other_attributes
from songshelf.sources.outputs import publishing
from songshelf.sources.tables import (
    open_input,
    open_site,
    prefilter_item_assets,
    read_list,
    read_site,
    read_terms,
)


def find_items_by_subject(
    spark: SparkSession,
    wanted: str,
    terms: str,
    items: str,
    output: str,
    cap: int | None = None,
    kind: str | None = None,
) -> None:
    """Write items matching each listed subject to ``items.csv``, with all attributes, up to ``cap`` per subject."""
    search_df = read_list(spark, wanted, kind, ["subjects"])
    [items_df] = read_site(spark, items=items)
    matches_df = searching.items_by_subject(
        search_df, read_terms(spark, terms), items_df
    )
    limited_df = searching.limit_results(
        matches_df, cap, ["nid", "item_id"], per=["subject_searched"]
    )
    with publishing(spark, output) as out:
        out.sheet("items.csv", expand_other_attributes(limited_df, items_df))


def find_items_by_year(
    spark: SparkSession,
    items: str,
    output: str,
    years: Sequence[str] = searching.YEARS_LEAVING_COPYRIGHT,
    cap: int | None = None,
    wanted: str | None = None,
) -> None:
    """Write items whose date contains each year to ``items.csv``, with all attributes, up to ``cap`` per year.

    ``wanted`` overrides ``years`` with a list of any length whose ``year`` column holds years or other date substrings.
    """
    [items_df] = read_site(spark, items=items)
    if wanted:
        matches_df = searching.find_items_by_year_table(
            read_list(spark, wanted, None, ["year"]), items_df
        )
    else:
        matches_df = searching.items_by_year(items_df, years)
    limited_df = searching.limit_results(
        matches_df, cap, ["nid", "item_id"], per=["year_searched"]
    )
    with publishing(spark, output) as out:
        out.sheet("items.csv", expand_other_attributes(limited_df, items_df))


def find_items_by_url(
    spark: SparkSession, wanted: str, items: str, output: str, kind: str | None = None
) -> None:
    """Write items matching each listed ``link`` to ``items.csv``, with all attributes."""
    search_df = read_list(spark, wanted, kind, ["link"])
    [items_table] = open_site(spark, items=items)
    candidates_df = items_table.having(
        searching.parse_shelf_marks(search_df).drop("row_id")
    )
    with publishing(spark, output) as out:
        out.lines(
            "items.csv",
            expand_other_attributes(
                searching.items_by_url(search_df, candidates_df), candidates_df
            ),
        )


def find_files_by_name(
    spark: SparkSession, wanted: str, files: str, output: str, kind: str | None = None
) -> None:
    """Write stored files matching each listed ``filename`` to ``files.csv``, including unmatched names."""
    search_df = read_list(spark, wanted, kind, ["filename"])
    [files_table] = open_site(spark, files=files)
    candidates_df = files_table.having(
        search_df.select(trim("filename").alias("filename"))
    )
    with publishing(spark, output) as out:
        out.sheet("files.csv", searching.files_by_name(search_df, candidates_df))


def look_up_records(
    spark: SparkSession,
    wanted: str,
    records: str,
    output: str,
    id_column: str = "item_id",
    columns: Sequence[str] = ("nid", "title", "path.alias"),
    kind: str | None = None,
) -> None:
    """Enrich the list with the current ``columns`` of matching records from any table, and write ``records.csv``."""
    search_df = read_list(spark, wanted, kind, [id_column])
    candidates_df = open_input(spark, records, "site_items", ["id"]).named_in(
        search_df, id_column
    )
    with publishing(spark, output) as out:
        out.lines(
            "records.csv",
            searching.look_up_records(search_df, candidates_df, id_column, columns),
        )


def list_item_assets(
    spark: SparkSession,
    wanted: str,
    items: str,
    images: str,
    files: str,
    output: str,
    kind: str | None = None,
) -> None:
    """Write the image records and files of each listed ``item_id`` to ``assets.csv``, keeping all list columns."""
    search_df = read_list(spark, wanted, kind, ["item_id"])
    tables = prefilter_item_assets(
        search_df, *open_site(spark, items=items, images=images, files=files)
    )
    with publishing(spark, output) as out:
        out.lines("assets.csv", searching.get_item_assets(search_df, *tables))


def export_first_items_per_subject(
    spark: SparkSession,
    items: str,
    terms: str,
    output: str,
    cap: int = searching.PAGE_SIZE,
) -> None:
    """Write the first ``cap`` items of every subject to ``items.csv``."""
    with publishing(spark, output) as out:
        out.sheet(
            "items.csv",
            searching.get_first_items_per_subject(
                *read_site(spark, items=items, terms=terms), cap
            ),
        )


def find_orphan_files(
    spark: SparkSession, files: str, images: str, items: str, output: str
) -> None:
    """Write files not referenced by any item to ``orphans.csv``, which can be passed to ``delete_files``."""
    with publishing(spark, output) as out:
        out.sheet(
            "orphans.csv",
            audits.orphan_files(
                *read_site(spark, files=files, images=images, items=items)
            ),
        )


def catalog_to_sheet(
    spark: SparkSession,
    items: str,
    terms: str,
    credits: str,
    people: str,
    images: str,
    files: str,
    output: str,
) -> None:
    """Export the full catalog to ``catalog.csv``, with ids resolved to names."""
    tables = read_site(
        spark,
        items=items,
        terms=terms,
        credits=credits,
        people=people,
        images=images,
        files=files,
    )
    with publishing(spark, output) as out:
        out.sheet("catalog.csv", readable.build_readable_sheet(*tables))
