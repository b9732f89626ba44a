"""Find the pending work for a load.

Work logged as successful is skipped and failed work is retried, so the same calls can start or resume a load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.operators.load import authorities
from songshelf.operators.load.assets import build_asset_manifest
from songshelf.operators.load.log import (
    CHILD_KINDS,
    get_first_created,
    good_entries,
    made,
    get_created_in_page_order,
    is_item_patched,
)
from songshelf.operators.load.reconciling import (
    TERM_KEY,
    attach_roles,
    select_person_ids,
)
from songshelf.operators.sheet.indexing import (
    build_person_postings,
    build_term_postings,
)
from songshelf.operators.skew import lookup_join, match_all
from songshelf.sources.scratch import materialize


def get_term_mentions(sheet: DataFrame, terms: DataFrame, log: DataFrame) -> DataFrame:
    """Return the sheet's mentions of terms that are neither on the site nor logged as created."""
    known_terms = terms.select(*TERM_KEY).unionByName(
        good_entries(log, "term").select(*TERM_KEY)
    )
    return _anti_join(build_term_postings(sheet), known_terms)


def get_name_mentions(sheet: DataFrame, people: DataFrame, log: DataFrame) -> DataFrame:
    """Return the sheet's mentions of names that are neither on the site nor logged as created."""
    known_names = (
        select_person_ids(people)
        .select("title")
        .union(good_entries(log, "person").select("name"))
    )
    return _anti_join(build_person_postings(sheet), known_names)


def get_uploads(sheet: DataFrame, log: DataFrame) -> DataFrame:
    """Return the sheet's files that have not been uploaded for their item, skipping rows with a null key."""
    uploaded = good_entries(log, "pdf", "scan").select(
        "kind", "file_identifier", F.col("filename").alias("asset_path")
    )
    return _anti_join(build_asset_manifest(_drop_null_keys(sheet)), uploaded)


def get_all_credits(
    sheet: DataFrame, people: DataFrame, terms: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one credit per item, role and person, created or not. Names without an id are dropped; homonyms yield several rows."""
    postings = build_person_postings(sheet).drop("piece").distinct()
    person_ids = materialize(authorities.get_known_person_ids(people, log))
    matched = match_all(postings, person_ids, "title", spread_by="person_id")
    return attach_roles(matched, terms).select(
        "file_identifier", "role", "title", "person_id", "role_id"
    )


def credits(
    sheet: DataFrame, people: DataFrame, terms: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the rows of ``get_all_credits`` that have no credit record yet."""
    created = good_entries(log, "credit").select(
        "file_identifier", "person_id", "role_id"
    )
    return _anti_join(get_all_credits(sheet, people, terms, log), created)


def scans(log: DataFrame) -> DataFrame:
    """Return uploaded scans that have no image record yet. Each keeps its upload ``seq``, which gives the page order."""
    uploaded = good_entries(log, "scan").select(
        "seq", "file_identifier", "filename", F.col("new_id").alias("file_id")
    )
    return _anti_join(uploaded.distinct(), good_entries(log, "image").select("file_id"))


def get_sheet_rows(sheet: DataFrame, log: DataFrame) -> DataFrame:
    """Return the sheet rows whose item has not been created, skipping rows with a null key."""
    return _anti_join(
        _drop_null_keys(sheet), good_entries(log, "item").select("file_identifier")
    )


def get_unpatched_items(log: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``item_nid`` for each created item whose children have not been attached."""
    progress = (
        _drop_null_keys(log.filter(made("item") | is_item_patched()))
        .groupBy("file_identifier")
        .agg(
            F.min(F.when(made("item"), F.struct("seq", "new_id", "nid"))).alias("item"),
            F.bool_or(is_item_patched()).alias("patched"),
        )
    )
    return progress.filter(~F.col("patched")).select(
        "file_identifier",
        F.col("item.new_id").alias("item_id"),
        F.col("item.nid").alias("item_nid"),
    )


def get_unattached_children(log: DataFrame) -> DataFrame:
    """Return the entries that created the credits and images of unpatched items, with ``item_id`` and ``item_nid``."""
    return get_item_children(get_unpatched_items(log), log)


def get_item_children(items: DataFrame, log: DataFrame) -> DataFrame:
    """Return the entries that created the given items' credits and images, with ``place`` and the item's columns."""
    return lookup_join(
        get_created_in_page_order(log, *CHILD_KINDS).dropna(subset="seq"),
        items,
        "file_identifier",
        "inner",
    )


def get_unpatched_children(children: DataFrame, log: DataFrame) -> DataFrame:
    """Return the children that have no successful ``child_patch`` entry in the log."""
    return _anti_join(children, good_entries(log, "child_patch").select("new_id"))


def get_children_with_failed_patches(log: DataFrame) -> DataFrame:
    """Return children whose patch was sent but never succeeded, even if their item's patch did, with ``item_nid``.

    Failures can only be detected if the log records the ``target_id`` of each patch.
    """
    target_id = (
        F.col("target_id") if "target_id" in log.columns else F.lit(None).cast("string")
    )
    attempted = (
        log.filter(F.col("kind") == "child_patch")
        .select(target_id.alias("new_id"))
        .dropna()
        .distinct()
    )
    children = good_entries(log, *CHILD_KINDS).select(
        "seq", "file_identifier", "kind", "new_id"
    )
    items = get_first_created(log, "item", ["file_identifier"], "nid").selectExpr(
        "file_identifier", "nid AS item_nid"
    )
    failed = lookup_join(
        children, get_unpatched_children(attempted, log), "new_id", "left_semi"
    )
    return lookup_join(failed, items, "file_identifier", "inner")


def _drop_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(F.col("file_identifier").isNotNull())


def _anti_join(required: DataFrame, completed: DataFrame) -> DataFrame:
    return lookup_join(
        required, completed.distinct(), completed.columns, "left_anti"
    ).select(*map(quoted, required.columns))
