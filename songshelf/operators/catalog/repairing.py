"""Restore referential integrity between items and their credit and image records after partially failed loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import record
from songshelf.functions.lists import first_occurrences, join_cell, null_to_empty_array
from songshelf.operators.catalog.links import choose_item_key
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.load.requests import build_child_patches
from songshelf.operators.reshape import union_by_name, update
from songshelf.operators.skew import is_hot_key, lookup_join
from songshelf.site import DEFAULT_SITE, Site

_FIELD_BY_CHILD_KIND = {"credit": "field_people", "image": "field_images"}


def plan_repairs(items: DataFrame, credits: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per item that needs repair, with ``lists_changed``, ``dropped_links`` and ``children``.

    Each list keeps the first link to each existing record, in order, at the record's current revision. A child that
    another item also links to is flagged ``shared`` and left unchanged; any other child whose ``parent_id`` differs
    from the item's ``nid`` is flagged ``reparented``.
    """
    item_key = F.col(choose_item_key(items)).alias("item")
    child_lists = F.array(
        *(
            record(kind=kind, entries=F.col(field))
            for kind, field in _FIELD_BY_CHILD_KIND.items()
        )
    )
    link_count = sum(
        F.size(null_to_empty_array(field)) for field in _FIELD_BY_CHILD_KIND.values()
    ).alias("listed")
    links = (
        items.select(item_key, F.inline(child_lists))
        .select("*", F.inline(first_occurrences(F.col("entries.id"))))
        .selectExpr(
            "item",
            "kind",
            "pos",
            "value AS id",
            "entries[pos].target_revision_id AS linked",
        )
    )
    child_records = union_by_name(
        table.select(F.lit(kind).alias("kind"), "id", "revision_id", "parent_id")
        for kind, table in zip(_FIELD_BY_CHILD_KIND, (credits, images))
    )
    valid_links = _get_valid_links(links, child_records)
    child_struct = F.struct(
        "kind",
        "pos",
        "id",
        F.col("revision_id").alias("target_revision_id"),
        "parent_id",
        "shared",
    )
    children_by_item = valid_links.groupBy("item").agg(
        F.sort_array(F.collect_list(child_struct)).alias("children"),
        F.bool_or(~F.col("linked").eqNullSafe(F.col("revision_id"))).alias("stale"),
    )

    def flag_reparented(child: Column) -> Column:
        return child.withField(
            "reparented",
            ~child["shared"]
            & ~child["parent_id"].eqNullSafe(F.col("nid").cast("string")),
        )

    dropped_count = (F.col("listed") - F.size(null_to_empty_array("children"))).cast(
        "bigint"
    )
    flagged_items = (
        items.select(item_key, F.col("id").alias("item_id"), "nid", link_count)
        .join(children_by_item, "item", "left")
        .select(
            "item_id",
            "nid",
            ((dropped_count > 0) | F.col("stale").eqNullSafe(True)).alias(
                "lists_changed"
            ),
            dropped_count.alias("dropped_links"),
            F.transform(null_to_empty_array("children"), flag_reparented).alias(
                "children"
            ),
        )
    )
    return flagged_items.filter(
        F.col("lists_changed") | F.array_contains("children.reparented", True)
    )


def build_repair_log(plan: DataFrame) -> DataFrame:
    """Flatten the plan into delimited cells of repaired links (``id:revision``) and shared and reparented child ids."""

    def format_links(kind: str) -> Column:
        return join_cell(
            F.transform(
                _children_of_kind(kind),
                lambda child: F.concat_ws(
                    ":", child["id"], child["target_revision_id"]
                ),
            )
        )

    return plan.select(
        "item_id",
        "lists_changed",
        *(
            format_links(kind).alias(field)
            for kind, field in _FIELD_BY_CHILD_KIND.items()
        ),
        "dropped_links",
        *(
            join_cell(_children_with_flag(flag)["id"]).alias(flag)
            for flag in ("shared", "reparented")
        ),
    )


def build_repair_changes(plan: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build a patch for each reparented child, then a patch with both full lists for each item whose lists change.

    Each request's ``file_identifier`` is its item's id, which the response reports use as their grouping key.
    """
    reparented_children = reparented(plan).toDF(
        "kind", "new_id", "seq", "file_identifier", "item_nid"
    )
    relationships = record(
        field_people=payloads.child_relationship(
            site.credit_type, _children_of_kind("credit")
        ),
        field_images=payloads.child_relationship(
            site.image_type, _children_of_kind("image")
        ),
    )
    patch = payloads.patch_request(
        site, site.item_type, F.col("item_id"), relationships=relationships
    )
    item_edits = plan.filter("lists_changed").select(
        F.col("item_id").alias("file_identifier"), *patch
    )
    return change_set(
        of_kind(build_child_patches(reparented_children, site), "child_patch"),
        of_kind(item_edits, "item_edit"),
    )


def reparented(plan: DataFrame) -> DataFrame:
    """Return each reparented child's ``kind``, ``id`` and ``pos``, with its new parent's ``item_id`` and ``nid``."""
    return plan.select(
        "item_id", "nid", F.inline(_children_with_flag("reparented"))
    ).select("kind", "id", "pos", "item_id", "nid")


def get_relinked_items(plan: DataFrame) -> DataFrame:
    """Return the ``id`` and both repaired lists of each item whose lists change."""

    def build_links(kind: str) -> Column:
        return F.transform(
            _children_of_kind(kind),
            lambda child: record(
                id=child["id"], target_revision_id=child["target_revision_id"]
            ),
        )

    child_lists = (
        build_links(kind).alias(field) for kind, field in _FIELD_BY_CHILD_KIND.items()
    )
    return plan.filter("lists_changed").select(
        F.col("item_id").alias("id"), *child_lists
    )


def mend_lists(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the item table with the repair patches applied."""
    return update(items, get_relinked_items(plan))


def mend_parents(children: DataFrame, moved: DataFrame) -> DataFrame:
    """Return the credit or image table with ``parent_id`` updated for its ``reparented`` records."""
    return update(
        children, moved.select("id", F.col("nid").cast("string").alias("parent_id"))
    )


def _get_valid_links(links: DataFrame, child_records: DataFrame) -> DataFrame:
    """Inner-join links to their child records, flagging children with more than one link as ``shared``.

    The join already partitions links by child, so the window count reuses that shuffle. Hot keys have too many links
    for one task, so they are aggregated separately and joined back with a lookup join.
    """
    join_keys = ["id", "kind"]
    is_hot = is_hot_key(links, "id")
    non_hot_links = links.filter(~is_hot).withColumn(
        "shared", F.count("*").over(Window.partitionBy(*join_keys)) > 1
    )
    hot_key_flags = (
        links.filter(is_hot).groupBy(*join_keys).agg((F.count("*") > 1).alias("shared"))
    )
    return union_by_name(
        [
            non_hot_links.join(child_records.filter(~is_hot), join_keys),
            lookup_join(
                links.filter(is_hot),
                child_records.filter(is_hot).join(hot_key_flags, join_keys),
                join_keys,
                "inner",
            ),
        ]
    )


def _children_of_kind(kind: str) -> Column:
    return F.filter("children", lambda child: child["kind"] == kind)


def _children_with_flag(flag: str) -> Column:
    return F.filter("children", lambda child: child[flag])
