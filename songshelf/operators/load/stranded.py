"""Clean up orphaned credits and images whose person or file was deleted by a partial rollback.

A reload recreates these records, so the originals would stay on the site indefinitely with dangling references. Each
orphan is unlinked before it is deleted: if its item's last patch listed it, the item is first patched to list only its
other children. That patch is an ``item_edit``, so the reload still attaches the children that it recreates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import mapped
from songshelf.operators.changes import Phase, of_kind, build_change_set
from songshelf.operators.load import pending, requests
from songshelf.operators.load.history import find_dangling_records
from songshelf.operators.load.log import (
    CHILD_KINDS,
    UNDO_SUFFIX,
    made,
    is_item_patched,
    exclude_rolled_back,
)
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import lookup_join
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.scratch import materialize

_UNLINK_KIND = "item_edit"
_COLUMNS = ("kind", "file_identifier", "target_id", "method", "path", "body")


def build_cleanup_requests(history: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one delete per orphaned credit or image and one patch per referencing item, each with its ``phase``.

    ``history`` is the output of ``merge_logs``. It is read several times, so it should be materialized.
    """
    dangling = find_dangling_records(
        history.withColumn(
            "new_id", F.when(F.col("kind").isin(*CHILD_KINDS), F.col("new_id"))
        )
    )
    first_entry = F.min(F.struct("seq", "kind", "file_identifier")).alias("first")
    orphans = materialize(
        dangling.groupBy(F.col("record_id").alias("new_id"))
        .agg(first_entry)
        .select("new_id", "first.*")
    )
    orphan_ids = orphans.select("new_id")

    items = materialize(_find_referencing_items(history, orphan_ids))
    item_history = lookup_join(
        history, items.select("file_identifier"), "file_identifier", "left_semi"
    )
    valid_entries = exclude_rolled_back(
        lookup_join(item_history, orphan_ids, "new_id", "left_anti"),
        F.col("undone_at").isNotNull(),
    )
    patches = requests.build_item_patches(
        items, pending.get_item_children(items, valid_entries), site
    )
    unlink_requests = patches.withColumns(
        {"kind": F.lit(_UNLINK_KIND), "target_id": F.col("item_id")}
    )

    endpoint = mapped(
        "kind",
        {
            "credit": site.endpoint(site.credit_type),
            "image": site.endpoint(site.image_type),
        },
    )
    delete_requests = orphans.select(
        F.concat("kind", F.lit(UNDO_SUFFIX)).alias("kind"),
        "file_identifier",
        F.col("new_id").alias("target_id"),
        *payloads.request("DELETE", F.concat_ws("/", endpoint, "new_id")),
    )
    phase = F.when(F.col("kind") == _UNLINK_KIND, Phase.PATCHES.value).otherwise(
        Phase.DELETES.value
    )
    return union_by_name([unlink_requests, delete_requests]).select(
        phase.alias("phase"), *_COLUMNS
    )


def build_cleanup_changes(cleanup_requests: DataFrame) -> DataFrame:
    """Convert the output of ``build_cleanup_requests`` to a change set in which deletes run after patches."""
    return build_change_set(of_kind(cleanup_requests)).fillna(
        {"phase": Phase.DELETES.value, "step": 1}
    )


def _find_referencing_items(history: DataFrame, orphan_ids: DataFrame) -> DataFrame:
    """Find active items last patched after an orphaned child was created and before any rollback of that child."""
    is_active_item = made("item") & F.col("undone_at").isNull()
    item_entries = history.filter(
        F.col("file_identifier").isNotNull() & (is_active_item | is_item_patched())
    )
    items = item_entries.groupBy("file_identifier").agg(
        F.min(F.when(is_active_item, F.struct("seq", "new_id"))).alias("item"),
        F.max(F.when(is_item_patched(), F.col("seq"))).alias("patched_at"),
    )
    children = history.filter(F.col("kind").isin(*CHILD_KINDS)).select(
        "file_identifier", "new_id", "seq", "undone_at"
    )
    orphans = lookup_join(children, orphan_ids, "new_id", "left_semi")
    joined = lookup_join(
        orphans, items.filter("item.seq < patched_at"), "file_identifier", "inner"
    )
    referenced = joined.filter(
        "seq < patched_at AND (undone_at IS NULL OR patched_at < undone_at)"
    )
    return referenced.select(
        "file_identifier", F.col("item.new_id").alias("item_id")
    ).distinct()
