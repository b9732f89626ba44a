"""Query the load log, which has one entry per request sent, numbered by ``seq``. Entries may be duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.functions.json_values import array_length, parse_object, value_at
from songshelf.functions.lists import join_cell
from songshelf.operators.skew import first_per_key, flag_matches, lookup_join
from songshelf.sources.scratch import materialize

# Sentinel that senders write in place of an id when an upload gets no usable response.
FAILED_UPLOAD = "UPLOAD FAILED"
CHILD_KINDS = ("credit", "image")
# Suffix on the kind of a delete that rolls back a create, as in ``item_undo``.
UNDO_SUFFIX = "_undo"
# Suffix for a delete that removes a duplicate record. The item keeps the patches applied to another copy.
UNDO_DUPLICATE_SUFFIX = "_spare" + UNDO_SUFFIX
# HTTP status codes the site returns for a delete. Both mean the record no longer exists.
DELETED, NOT_FOUND = 204, 404


def is_record_created() -> Column:
    """True for an entry whose response included the id of a new record. Never null."""
    return F.col("new_id").isNotNull() & (F.col("new_id") != FAILED_UPLOAD)


def made(kind: str) -> Column:
    """True for an entry that created a record of the given kind."""
    return (F.col("kind") == kind) & is_record_created()


def is_item_patched() -> Column:
    """True for an entry that attached an item's children."""
    return (F.col("kind") == "item_patch") & F.col("http_status").eqNullSafe(200)


def is_successful() -> Column:
    """True for an entry whose request succeeded. Item patches create no record, so they are checked by HTTP status."""
    return F.when(F.col("kind") == "item_patch", is_item_patched()).otherwise(
        is_record_created()
    )


def good_entries(log: DataFrame, *kinds: str) -> DataFrame:
    """Return the entries of the given kinds that created a record."""
    return log.filter(F.col("kind").isin(*kinds) & is_record_created())


def get_active_entries(log: DataFrame) -> DataFrame:
    """Filter out rolled-back entries, so that a row added back to the sheet is reloaded.

    Excludes all entries for a deleted record, along with patches applied to an item before it was deleted. Failed
    deletes have no effect. If the log has the relevant columns, also excludes entries with ``undone_at`` set and item
    patches whose ``ok`` is false despite a successful HTTP status.
    """
    if "undone_at" in log.columns:
        log = exclude_rolled_back(log, F.col("undone_at").isNotNull())
    if "ok" in log.columns:
        log = log.filter(
            ~(is_item_patched() & ~F.col("ok").try_cast("boolean")).eqNullSafe(True)
        )
    deletes = log.filter(F.col("kind").endswith(UNDO_SUFFIX) & is_record_created())
    rollbacks = materialize(deletes.select("seq", "kind", "file_identifier", "new_id"))
    if rollbacks.isEmpty():
        return log
    deleted_items = (
        rollbacks.filter(F.col("kind") == f"item{UNDO_SUFFIX}")
        .groupBy("file_identifier")
        .agg(F.max("seq").alias("_undone"))
    )
    flagged = lookup_join(
        flag_matches(log, rollbacks.select("new_id").distinct(), "_gone"),
        deleted_items,
        "file_identifier",
    )
    is_stale_patch = (F.col("kind") == "item_patch") & (F.col("seq") < F.col("_undone"))
    return exclude_rolled_back(
        flagged, F.col("_gone") | is_stale_patch.eqNullSafe(True)
    ).select(*map(quoted, log.columns))


def exclude_rolled_back(log: DataFrame, is_rolled_back: Column) -> DataFrame:
    """Drop rolled-back entries. Scans are kept with a null ``new_id``, since first upload attempts determine page order."""
    return log.filter(~is_rolled_back | (F.col("kind") == "scan")).withColumn(
        "new_id", F.when(~is_rolled_back, F.col("new_id"))
    )


def get_created_in_page_order(log: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct entries of the given kinds that created a record for an item, with ``place`` as the sort key.

    Scan uploads are first attempted in page order, so a scan's first image record uses the ``seq`` of that attempt,
    even if a later retry created it. Other records use their own ``seq``. A file with upload attempts but no created
    record yields a row with null entry columns.
    """
    item_entries = log.filter(
        F.col("file_identifier").isNotNull() & F.col("kind").isin("scan", *kinds)
    )
    created_entry = F.when(
        F.col("kind").isin(*kinds) & is_record_created(),
        F.struct("seq", "kind", "new_id", "revision_id"),
    )
    entries_by_file = item_entries.groupBy("file_identifier", "filename").agg(
        F.min(
            F.when(
                (F.col("kind") == "scan") & F.col("filename").isNotNull(), F.col("seq")
            )
        ).alias("first_try"),
        F.min(F.when(made("image"), F.col("seq"))).alias("first_image"),
        F.collect_set(created_entry).alias("entries"),
    )
    sort_key = F.coalesce(
        F.when(F.col("seq") == F.col("first_image"), F.col("first_try")), "seq"
    ).alias("place")
    entries = entries_by_file.select("*", F.inline_outer("entries"))
    return entries.select(
        "seq", "file_identifier", "kind", "new_id", "revision_id", sort_key
    )


def get_first_created(
    log: DataFrame, kind: str, key_columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return ``new_id`` and ``extra_columns`` from the earliest entry per key that created a record of the given kind."""
    entries = good_entries(log, kind).select(
        *key_columns, "seq", "new_id", *extra_columns
    )
    return first_per_key(entries, key_columns, "seq").drop("seq")


def outcomes(log: DataFrame) -> DataFrame:
    """Return each request's ``outcome`` (ok, no_reply, rejected or unreadable), with the site's error messages."""
    errors = value_at(
        parse_object("reply"), "$.errors", "array<struct<detail: string>>"
    )
    parsed = log.withColumn("errors", F.when(~is_successful(), errors))
    is_rejected = F.array_size("errors") > 0
    outcome = (
        F.when(is_successful(), "ok")
        .when(F.col("reply").isNull(), "no_reply")
        .when(is_rejected, "rejected")
        .otherwise("unreadable")
    )
    return parsed.select(
        "seq",
        "kind",
        "file_identifier",
        F.when(is_record_created(), F.col("new_id")).alias("result_id"),
        outcome.alias("outcome"),
        F.coalesce(F.array_size("errors"), F.lit(0))
        .cast("bigint")
        .alias("error_count"),
        F.when(is_rejected, join_cell(F.col("errors.detail"))).alias("error_details"),
    ).distinct()


def build_item_report(log: DataFrame) -> DataFrame:
    """Report each attempted item's id and status, comparing the children created with those the site attached."""

    def count_attached(field: str) -> Column:
        return array_length("patch", f"$.data.relationships.{field}.data")

    is_item = F.col("kind") == "item"
    is_child_created = F.col("kind").isin(*CHILD_KINDS) & is_record_created()
    entries = (
        log.filter(
            F.col("file_identifier").isNotNull()
            & (is_item | is_child_created | is_item_patched())
        )
        .withColumn("patch", F.when(is_item_patched(), parse_object("reply")))
        .select(
            "file_identifier",
            "seq",
            "kind",
            F.when(made("item"), F.struct("seq", "new_id", "nid")).alias("item"),
            F.when(
                is_item_patched(),
                F.struct(
                    "seq",
                    count_attached("field_people").alias("credits"),
                    count_attached("field_images").alias("images"),
                ),
            ).alias("patch"),
        )
        .distinct()
    )
    items = entries.groupBy("file_identifier").agg(
        F.bool_or(is_item).alias("attempted"),
        F.min("item").alias("item"),
        F.max("patch").alias("patch"),
        F.count_if(F.col("kind") == "credit").alias("total_credits"),
        F.count_if(F.col("kind") == "image").alias("total_images"),
    )
    is_complete = (F.col("patch.credits") == F.col("total_credits")) & (
        F.col("patch.images") == F.col("total_images")
    )
    status = (
        F.when(F.col("item").isNull(), "not_created")
        .when(F.col("patch").isNull(), "not_patched")
        .when(is_complete, "complete")
        .otherwise("mismatch")
    )
    return items.filter("attempted").select(
        "file_identifier",
        F.col("item.new_id").alias("item_id"),
        F.col("item.nid").alias("item_nid"),
        "total_credits",
        "total_images",
        F.col("patch.credits").alias("patched_credits"),
        F.col("patch.images").alias("patched_images"),
        status.alias("status"),
    )
