"""Enrich the sheet with term, credit, PDF and image ids.

Ids are aggregated by item, so rows that share a ``file_identifier`` get the same lists. A list is empty if the
item needs ids but has none yet, and null if it needs none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind
from songshelf.functions.lists import collect_in_order, join_cell
from songshelf.operators.load.authorities import get_known_term_ids
from songshelf.operators.load.log import made, get_created_in_page_order
from songshelf.operators.load.reconciling import TERM_KEY
from songshelf.operators.reshape import enrich, union_by_name
from songshelf.operators.sheet.indexing import build_term_postings
from songshelf.operators.skew import lookup_join
from songshelf.site import TERM_FIELDS

_ASSET_KINDS = ("pdf", "scan", "image")


def get_term_ids_by_item(
    sheet: DataFrame, terms: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each item's term ids in one ``<field>_id`` column per term field, ordered by name and id."""
    return (
        _match_terms(sheet, terms, log)
        .groupBy("file_identifier")
        .agg(*map(_term_ids, TERM_FIELDS))
    )


def get_credit_ids_by_item(log: DataFrame) -> DataFrame:
    """Return each item's credit record ids as ``paragraph_id``, in creation order."""
    return (
        _select_entries(log, "credit")
        .groupBy("file_identifier")
        .agg(_collect_created_ids("credit").alias("paragraph_id"))
    )


def get_asset_ids_by_item(log: DataFrame) -> DataFrame:
    """Return each item's ``pdf_id`` list in upload order and ``image_id`` list in page order."""
    by_item = get_created_in_page_order(log, "pdf", "image").groupBy("file_identifier")
    return by_item.agg(
        _collect_created_ids("pdf").alias("pdf_id"),
        _collect_created_ids("image", "place").alias("image_id"),
    )


def add_ids(sheet: DataFrame, *id_tables: DataFrame) -> DataFrame:
    """Join each id table to the sheet on ``file_identifier``, preserving all sheet rows and columns."""
    for id_table in id_tables:
        sheet = enrich(sheet, id_table, "file_identifier")
    return sheet


def build_load_ready_sheet(
    sheet: DataFrame, terms: DataFrame, log: DataFrame
) -> DataFrame:
    """Add term, credit, PDF and image ids to the sheet, replacing any id columns from an earlier run."""
    return _replace_ids(
        sheet,
        get_term_ids_by_item(sheet, terms, log),
        get_credit_ids_by_item(log),
        get_asset_ids_by_item(log),
    )


def with_linked_ids(sheet: DataFrame, terms: DataFrame, log: DataFrame) -> DataFrame:
    """Return rows with a non-null key, adding the term and PDF ids needed to create the item and a ``created`` flag.

    Terms and log entries are grouped by item in a single aggregation and joined to the sheet once.
    """
    terms_and_entries = union_by_name(
        [_match_terms(sheet, terms, log), _select_entries(log, "item", *_ASSET_KINDS)]
    )
    ids_by_item = terms_and_entries.groupBy("file_identifier").agg(
        *map(_term_ids, TERM_FIELDS),
        F.when(
            F.bool_or(F.col("kind").isin(*_ASSET_KINDS)), _collect_created_ids("pdf")
        ).alias("pdf_id"),
        F.bool_or(made("item")).alias("created"),
    )
    enriched = _replace_ids(
        sheet.filter(F.col("file_identifier").isNotNull()), ids_by_item
    )
    return enriched.withColumn("created", F.col("created").eqNullSafe(True))


def _replace_ids(sheet: DataFrame, *id_tables: DataFrame) -> DataFrame:
    stale_columns = [
        name
        for id_table in id_tables
        for name in id_table.columns
        if name != "file_identifier"
    ]
    return add_ids(sheet.drop(*stale_columns), *id_tables)


def _match_terms(sheet: DataFrame, terms: DataFrame, log: DataFrame) -> DataFrame:
    matched = lookup_join(
        build_term_postings(sheet), get_known_term_ids(terms, log), TERM_KEY
    )
    return matched.select(
        "file_identifier", F.struct("name", "term_id", "field").alias("term")
    )


def _term_ids(field: str) -> Column:
    field_terms = F.sort_array(
        F.filter(F.collect_set("term"), lambda term: term["field"] == field)
    )
    return bind(
        field_terms,
        lambda terms: F.when(F.size(terms) > 0, join_cell(terms["term_id"])),
    ).alias(f"{field}_id")


def _select_entries(log: DataFrame, *kinds: str) -> DataFrame:
    item_entries = log.filter(
        F.col("kind").isin(*kinds) & F.col("file_identifier").isNotNull()
    )
    return item_entries.select("file_identifier", "seq", "kind", "new_id")


def _collect_created_ids(kind: str, order_by: str = "seq") -> Column:
    return join_cell(collect_in_order(F.when(made(kind), F.col("new_id")), order_by))
