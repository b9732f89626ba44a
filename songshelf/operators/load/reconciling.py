"""Reconcile a batch's terms and people against the site's authorities.

Names are matched exactly. A name shared by several records matches all of them, so catalogers see every homonym.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import mapped
from songshelf.functions.text import trim
from songshelf.operators.sheet.indexing import (
    aggregate_item_lists,
    build_person_postings,
    build_term_postings,
)
from songshelf.operators.skew import lookup_join, match_all
from songshelf.site import ROLE_VOCABULARY, TERM_FIELDS

TERM_KEY = ("taxonomy", "name")
DONE, TO_CREATE = "done", "to_create"


def select_term_ids(terms: DataFrame) -> DataFrame:
    """Select ``taxonomy``, ``name`` and ``term_id`` from the term authority."""
    return terms.select(*TERM_KEY, F.col("id").alias("term_id"))


def select_person_ids(people: DataFrame) -> DataFrame:
    """Select the trimmed ``title`` and ``person_id`` from the name authority."""
    return people.select(trim("title").alias("title"), F.col("id").alias("person_id"))


def attach_roles(credits: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``role_id`` by looking up each row's ``role`` in the role vocabulary; null for an unknown role."""
    roles = terms.filter(F.col("taxonomy") == ROLE_VOCABULARY)
    return lookup_join(
        credits,
        roles.select(F.col("name").alias("role"), F.col("id").alias("role_id")),
        "role",
    )


def reconcile_terms(sheet: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each term used in the sheet with its items, ``term_id`` and ``status`` (done or to_create)."""
    index = aggregate_item_lists(
        build_term_postings(sheet), ["name", "field"]
    ).withColumn("taxonomy", mapped("field", TERM_FIELDS))
    matched = index.join(select_term_ids(terms), list(TERM_KEY), "left")
    return matched.select(
        *TERM_KEY,
        "term_id",
        "field",
        _status("term_id"),
        "file_identifiers",
        "item_count"
    )


def reconcile_people(
    sheet: DataFrame, people: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return each name and role credited in the sheet with its items, ids and ``status`` (done or to_create).

    Items are grouped by raw spelling, so ``A`` and ``" A"`` appear as two rows with the same trimmed ``title``.
    """
    items_by_spelling = aggregate_item_lists(
        build_person_postings(sheet), ["piece", "role"]
    )
    index = (
        items_by_spelling.withColumn("title", trim("piece")).drop("piece").distinct()
    )
    matched = attach_roles(
        match_all(
            index, select_person_ids(people), "title", "left", spread_by="person_id"
        ),
        terms,
    )
    return matched.select(
        "role",
        "title",
        "file_identifiers",
        "person_id",
        F.col("role_id").alias("creator_role_id"),
        _status("person_id"),
        "item_count",
    )


def split_by_match_status(reconciled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a reconciled index into its ``done`` rows and its ``to_create`` rows."""
    return reconciled.filter(F.col("status") == DONE), reconciled.filter(
        F.col("status") == TO_CREATE
    )


def _status(id_column: str) -> Column:
    return F.when(F.col(id_column).isNull(), TO_CREATE).otherwise(DONE).alias("status")
