"""Bulk-add subjects to items from a list of ``item_id`` and ``subjects``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import quoted, record
from songshelf.functions.links import non_deleted_ids
from songshelf.functions.lists import (
    SEPARATOR,
    split_non_empty,
    join_cell,
    join_or_null,
)
from songshelf.functions.text import trim
from songshelf.operators.catalog.links import listed, select_subject_terms
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.containment import find_phrases
from songshelf.operators.reshape import update
from songshelf.operators.skew import flag_matches, lookup_join
from songshelf.site import DEFAULT_SITE, SUBJECT_VOCABULARY, TERM_TYPE_PREFIX, Site

SEARCH_COLUMNS = (
    "title",
    "field_full_title",
    "field_first_line",
    "field_first_line_of_chorus",
)

_LIST_COLUMNS = ("subjects_to_add", "new_subjects", "unresolved_names")


def find_subject_mentions(
    items: DataFrame, terms: DataFrame, columns: Sequence[str] = SEARCH_COLUMNS
) -> DataFrame:
    """Return one row per item and subject name found in its ``columns``, ignoring case.

    ``found_in`` lists the matching columns. Names that differ only by case or surrounding whitespace normalize to one
    ``phrase``, represented by the term with the highest id. ``tagged`` is true if the item has any of those terms.
    """
    subjects = select_subject_terms(terms).withColumn("phrase", F.lower(trim("name")))
    canonical_terms = subjects.groupBy("phrase").agg(
        F.max(F.struct("subject_id", "name")).alias("term")
    )
    texts = items.select(
        F.col("id").alias("item_id"),
        *(F.lower(quoted(name)).alias(name) for name in columns)
    )
    matches = find_phrases(texts, columns, subjects).select(
        "item_id", "phrase", join_cell("found_in").alias("found_in")
    )
    tags = lookup_join(
        listed(items, "field_subjects", "subject_id"), subjects, "subject_id", "inner"
    )
    flagged = flag_matches(
        lookup_join(matches, canonical_terms, "phrase"),
        tags.select("item_id", "phrase").distinct(),
        "tagged",
    )
    term_columns = F.col("term.subject_id").alias("term_id"), F.col("term.name").alias(
        "subject"
    )
    return flagged.select(*matches.columns, *term_columns, "tagged")


def get_untagged_mentions(mentions: DataFrame) -> DataFrame:
    """Return untagged mentions as a tagging list, excluding names that contain the list separator ``|``."""
    untagged = mentions.filter(~F.col("tagged") & ~F.col("subject").contains(SEPARATOR))
    return untagged.select("item_id", F.col("subject").alias("subjects"), "found_in")


def resolve_subjects(additions: DataFrame, terms: DataFrame) -> DataFrame:
    """Explode ``subjects`` into ``pos``, ``name`` and ``subject_id``. A row without subjects is kept, with nulls.

    A name shared by several subjects resolves to the highest id, so the result is deterministic. An unknown name
    has a null id.
    """
    subject_ids = (
        select_subject_terms(terms)
        .groupBy("name")
        .agg(F.max("subject_id").alias("subject_id"))
    )
    names = additions.select(
        "*", F.posexplode_outer(split_non_empty("subjects")).alias("pos", "name")
    ).drop("subjects")
    return lookup_join(names, subject_ids, "name")


def plan_tagging(additions: DataFrame, items: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each listed item's ``status`` (patched, already_existed or item_not_found) and its id and name lists.

    ``new_subjects`` holds the item's non-deleted subjects in their original order, followed by the added ones.
    Unknown names are reported in ``unresolved_names`` and do not block the other additions.
    """
    requested = (
        resolve_subjects(
            additions.filter(F.col("item_id").isNotNull()).select(
                "item_id", "subjects"
            ),
            terms,
        )
        .groupBy("item_id")
        .agg(
            F.sort_array(F.collect_set("subject_id")).alias("asked"),
            F.sort_array(
                F.collect_set(F.when(F.col("subject_id").isNull(), F.col("name")))
            ).alias("unresolved_names"),
        )
    )
    current = items.select(
        F.col("id").alias("item_id"),
        "title",
        F.col("path.alias").alias("url"),
        non_deleted_ids(F.col("field_subjects")).alias("existing"),
    )
    has_additions = F.array_size("subjects_to_add") > 0
    status = (
        F.when(F.col("existing").isNull(), "item_not_found")
        .when(has_additions, "patched")
        .otherwise("already_existed")
    )
    return (
        requested.join(current, "item_id", "left")
        .withColumn("subjects_to_add", F.array_except("asked", "existing"))
        .select(
            "item_id",
            status.alias("status"),
            "title",
            "url",
            F.array_size("existing").cast("bigint").alias("existing_count"),
            "subjects_to_add",
            F.when(has_additions, F.concat("existing", "subjects_to_add")).alias(
                "new_subjects"
            ),
            "unresolved_names",
        )
    )


def build_tagging_log(plan: DataFrame) -> DataFrame:
    """Return the plan with each array column joined into a delimited string."""
    return plan.withColumns({name: join_or_null(name) for name in _LIST_COLUMNS})


def build_tagging_changes(plan: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one patch per item with new subjects. A patch replaces the relationship, so it includes the full list."""
    subjects = record(
        field_subjects=payloads.to_many_relationship(
            TERM_TYPE_PREFIX + SUBJECT_VOCABULARY, "new_subjects"
        )
    )
    patch = payloads.patch_request(
        site, site.item_type, F.col("item_id"), relationships=subjects
    )
    return change_set(
        of_kind(plan.filter(F.col("status") == "patched").select(*patch), "item_edit")
    )


def get_tagged_items(plan: DataFrame) -> DataFrame:
    """Return the ``id`` and updated ``field_subjects`` of each item with new subjects."""
    return plan.filter(F.col("status") == "patched").selectExpr(
        "item_id AS id", "new_subjects AS field_subjects"
    )


def apply_tagging(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned patches to the item table. Items without new subjects are unchanged."""
    return update(items, get_tagged_items(plan))
