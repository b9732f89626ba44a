"""Ingest a cleaned sheet directly into catalog tables, for catalogs stored in tables rather than on a site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.operators.load.authorities import derive_person_id, derive_term_id
from songshelf.operators.load.reconciling import (
    TERM_KEY,
    select_person_ids,
    select_term_ids,
)
from songshelf.operators.reshape import union_by_name
from songshelf.operators.sheet.indexing import (
    build_person_postings,
    build_term_postings,
)
from songshelf.operators.skew import last_per_key, lookup_join, match_all


def item_links(sheet: DataFrame, terms: DataFrame, people: DataFrame) -> DataFrame:
    """Return one link per item, field, name and matching record. Unmatched names link to their derived ids."""
    term_postings = build_term_postings(sheet).distinct()
    term_links = lookup_join(term_postings, select_term_ids(terms), TERM_KEY).select(
        "file_identifier",
        "field",
        "name",
        F.col("term_id").alias("existing_id"),
        F.coalesce("term_id", derive_term_id()).alias("target_id"),
    )
    credits = build_person_postings(sheet).drop("piece").distinct()
    person_links = match_all(
        credits, select_person_ids(people), "title", "left", spread_by="person_id"
    ).select(
        "file_identifier",
        F.col("role").alias("field"),
        F.col("title").alias("name"),
        F.col("person_id").alias("existing_id"),
        F.coalesce("person_id", derive_person_id()).alias("target_id"),
    )
    return term_links.unionByName(person_links)


def upsert_items(existing: DataFrame, sheet: DataFrame) -> DataFrame:
    """Upsert the sheet into the existing items, keeping the last sheet row for each item."""
    return replace_items(
        existing, last_per_key(sheet, "file_identifier", "row_id"), sheet
    )


def replace_items(
    existing: DataFrame, replacements: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Drop the ``existing`` rows of items that appear in the sheet and append ``replacements``."""
    unchanged = lookup_join(
        existing,
        sheet.select("file_identifier").distinct(),
        "file_identifier",
        "left_anti",
    )
    return union_by_name([unchanged, replacements])
