"""Upsert into the term and name authorities, using ids from the load log or ids derived from the names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.text import trim
from songshelf.operators.load.log import get_first_created, good_entries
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
from songshelf.operators.skew import lookup_join

_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def derive_term_id() -> Column:
    """Derive a deterministic term id from ``taxonomy`` and ``name``, so it is stable across runs and batches."""
    return _derive_id("term", *TERM_KEY)


def derive_person_id() -> Column:
    """Derive a deterministic person id from ``title``, so it is stable across runs and batches."""
    return _derive_id("person", "title")


def find_new_terms(sheet: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``taxonomy``, ``name`` and a derived ``id`` for each distinct sheet term missing from the authority."""
    sheet_terms = build_term_postings(sheet).select(*TERM_KEY).distinct()
    return sheet_terms.join(
        terms.select(*TERM_KEY), list(TERM_KEY), "left_anti"
    ).withColumn("id", derive_term_id())


def find_new_people(sheet: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``title`` and a derived ``id`` for each distinct name in the sheet that is missing from the authority."""
    credited_names = build_person_postings(sheet).select("title").distinct()
    return _anti_join(credited_names, select_person_ids(people), ["title"]).withColumn(
        "id", derive_person_id()
    )


def upsert_terms(sheet: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the term authority plus the sheet's new terms, which have ``is_new`` set and a null ``existing_id``."""
    combined = union_by_name(
        [
            terms.select(*TERM_KEY, F.col("id").alias("existing_id"), "id"),
            find_new_terms(sheet, terms),
        ]
    )
    return combined.withColumn("is_new", F.col("existing_id").isNull())


def upsert_people(people: DataFrame, log: DataFrame) -> DataFrame:
    """Return the name authority plus the people created by a load. Site ids take precedence over logged ids.

    ``times_created`` above 1, or above 0 for a person already on the site, indicates that a duplicate was created.
    """
    entries = good_entries(log, "person").filter(F.col("name").isNotNull())
    created = (
        entries.select("seq", "new_id", trim("name").alias("title"))
        .distinct()
        .groupBy("title")
        .agg(F.min_by("new_id", "seq").alias("id"), F.count("*").alias("times_created"))
    )
    existing = select_person_ids(people).withColumnRenamed("person_id", "id")
    from_site = lookup_join(existing, created.drop("id"), "title").fillna(
        0, "times_created"
    )
    from_log = _anti_join(created, existing, ["title"])
    combined = union_by_name(
        [
            from_site.withColumn("source", F.lit("site")),
            from_log.withColumn("source", F.lit("log")),
        ]
    )
    return combined.select("source", "title", "id", "times_created")


def get_known_term_ids(terms: DataFrame, log: DataFrame) -> DataFrame:
    """Return all site ids for each term, falling back to the first id created by the load."""
    created = get_first_created(log, "term", TERM_KEY).withColumnRenamed(
        "new_id", "term_id"
    )
    return _append_missing(select_term_ids(terms), created, list(TERM_KEY))


def get_known_person_ids(people: DataFrame, log: DataFrame) -> DataFrame:
    """Return all site ids for each name, falling back to the first id created by the load."""
    created = get_first_created(log, "person", ["name"]).withColumnsRenamed(
        {"name": "title", "new_id": "person_id"}
    )
    return _append_missing(select_person_ids(people), created, ["title"])


def _append_missing(
    authority: DataFrame, created: DataFrame, join_keys: list[str]
) -> DataFrame:
    return authority.unionByName(_anti_join(created, authority, join_keys))


def _anti_join(df: DataFrame, authority: DataFrame, join_keys: list[str]) -> DataFrame:
    return df.join(authority.select(*join_keys).distinct(), join_keys, "left_anti")


def _derive_id(kind: str, *key_columns: str) -> Column:
    digest = F.sha2(F.to_json(F.array(F.lit(kind), *key_columns)), 256)
    return F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    )
