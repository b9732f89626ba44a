"""Bulk deletion of files and image records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import record
from songshelf.functions.lists import split_non_empty, join_cell, null_to_empty_array
from songshelf.functions.text import trim
from songshelf.operators.catalog.links import select_image_files, listed
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.load.log import DELETED, NOT_FOUND
from songshelf.operators.reshape import union_by_name, update
from songshelf.operators.skew import lookup_join, prefilter_by_keys
from songshelf.site import DEFAULT_SITE, FILE_TYPE, MISSING, Site
from songshelf.sources.scratch import materialize


def plan_file_deletes(delete_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return each row's expected ``http_status``: 204 for the first delete of an existing file, otherwise 404."""
    requested_deletes = delete_rows.select(
        "row_id", trim("file_id").alias("file_id"), "filename"
    )
    first_row_per_file = requested_deletes.groupBy(F.col("file_id").alias("id")).agg(
        F.min("row_id").alias("row_id")
    )
    valid_deletes = first_row_per_file.join(files.select("id"), "id").select(
        "row_id", F.lit(DELETED).alias("http_status")
    )
    return requested_deletes.join(valid_deletes, "row_id", "left").fillna(
        NOT_FOUND, "http_status"
    )


def build_file_delete_changes(plan: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one DELETE request for each file that the plan deletes."""
    requests = get_deleted_files(plan).select(
        "row_id", *payloads.delete_request(site, FILE_TYPE, F.col("id"))
    )
    return change_set(of_kind(requests, "file_delete"))


def remove_files(files: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the file table without the deleted files. References to them are left unchanged."""
    return files.join(get_deleted_files(plan), "id", "left_anti")


def plan_takedown(
    takedown_rows: DataFrame, items: DataFrame, images: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each existing PDF or page file of the listed items, with its first matching takedown row and ``outcome``.

    A file is deleted unless items outside the list (``other_items``) also reference it, in which case it is kept. For a
    small list, the tables are prefiltered to the affected files and the records referencing them before any shuffle.
    """
    item_images = listed(items, "field_images", "image_id")
    pdf_refs = items.select(
        F.col("id").alias("item_id"), F.col("field_pdf").alias("file_id")
    )
    takedown_refs = materialize(
        prefilter_by_keys(
            union_by_name([item_images, pdf_refs]), takedown_rows, "item_id"
        )
    )
    candidate_file_ids = materialize(
        union_by_name(
            [
                prefilter_by_keys(
                    select_image_files(images), takedown_refs, "image_id"
                ),
                takedown_refs,
            ]
        )
        .select("file_id")
        .dropna()
    )
    image_files = materialize(
        prefilter_by_keys(select_image_files(images), candidate_file_ids, "file_id")
    )
    image_file_refs = lookup_join(
        prefilter_by_keys(item_images, image_files, "image_id"),
        image_files,
        "image_id",
        "inner",
    ).select(pdf_refs.columns)
    file_refs = (
        image_file_refs.unionByName(
            prefilter_by_keys(pdf_refs, candidate_file_ids, "file_id")
        )
        .dropna()
        .distinct()
    )
    first_row_per_item = takedown_rows.groupBy("item_id").agg(
        F.min(F.struct("row_id", "item_id", "file_identifier")).alias("line")
    )
    refs_by_file = lookup_join(file_refs, first_row_per_item, "item_id").groupBy(
        "file_id"
    )
    ref_counts = refs_by_file.agg(
        F.min("line").alias("line"),
        F.count("line").alias("listed_items"),
        F.count_if(F.isnull("line")).alias("other_items"),
    )
    stored_files = prefilter_by_keys(
        files.select(F.col("id").alias("file_id"), "filename", "filesize"),
        candidate_file_ids,
        "file_id",
    )
    outcome = (
        F.when(F.col("other_items") > 0, "kept").otherwise("deleted").alias("outcome")
    )
    affected_files = stored_files.join(
        ref_counts.filter(F.col("listed_items") > 0), "file_id"
    )
    return affected_files.select(
        *stored_files.columns, "line.*", "listed_items", "other_items", outcome
    )


def get_takedown_deletes(takedown_plan: DataFrame) -> DataFrame:
    """Return the files that a takedown deletes, as a plan for ``build_file_delete_changes`` and ``remove_files``."""
    return takedown_plan.filter(F.col("outcome") == "deleted").withColumn(
        "http_status", F.lit(DELETED)
    )


def plan_image_deletes(delete_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Split each listed item's ``paragraph_id`` values into removed and skipped ids, and list its remaining images.

    An id is only removed if the item references it, so a mistake in the input cannot delete another item's page.
    """
    requested_deletes = (
        delete_rows.filter(F.col("item_id").isNotNull())
        .select(
            "item_id",
            F.explode_outer(split_non_empty("paragraph_id")).alias("image_id"),
        )
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_set("image_id")).alias("asked"))
    )
    pages_by_item = items.select(
        F.col("id").alias("item_id"), null_to_empty_array("field_images").alias("pages")
    )
    page_ids = null_to_empty_array(F.col("pages.id"))

    def is_retained(page):
        return ~F.array_contains("removed_ids", page["id"]).eqNullSafe(True)

    return (
        requested_deletes.join(pages_by_item, "item_id", "left")
        .withColumn("removed_ids", F.array_intersect("asked", page_ids))
        .select(
            "item_id",
            F.col("pages").isNotNull().alias("item_found"),
            "removed_ids",
            F.array_except("asked", "removed_ids").alias("skipped_ids"),
            F.filter("pages", is_retained).alias("remaining_images"),
        )
    )


def build_image_delete_log(plan: DataFrame) -> DataFrame:
    """Return the plan with each id array formatted as a delimited string."""
    id_array_cols = {
        "removed_ids": "removed_ids",
        "skipped_ids": "skipped_ids",
        "remaining_images": "remaining_images.id",
    }
    return plan.withColumns(
        {name: join_cell(ids) for name, ids in id_array_cols.items()}
    )


def build_image_delete_changes(plan: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build a PATCH request with each changed item's remaining pages, followed by a DELETE per removed image."""
    remaining_pages = payloads.child_relationship(
        site.image_type,
        F.filter("remaining_images", lambda page: page["id"].isNotNull()),
    )
    patch_cols = payloads.patch_request(
        site,
        site.item_type,
        F.col("item_id"),
        relationships=record(field_images=remaining_pages),
    )
    delete_cols = payloads.delete_request(site, site.image_type, F.col("id"))
    return change_set(
        of_kind(_filter_changed_items(plan).select(*patch_cols), "item_edit"),
        of_kind(get_deleted_images(plan).select(*delete_cols), "image_delete"),
    )


def shorten_page_lists(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the item table with the deleted images removed from ``field_images``."""
    return update(items, get_updated_image_lists(plan))


def remove_images(images: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the image table without the deleted records."""
    return images.join(get_deleted_images(plan), "id", "left_anti")


def get_deleted_files(plan: DataFrame) -> DataFrame:
    """Return the ``id`` of each file that the plan deletes and the ``row_id`` of the input row that requested it."""
    return plan.filter(F.col("http_status") == DELETED).select(
        "row_id", F.col("file_id").alias("id")
    )


def get_updated_image_lists(plan: DataFrame) -> DataFrame:
    """Return the ``id`` and remaining ``field_images`` of each item with at least one page removed."""
    return _filter_changed_items(plan).selectExpr(
        "item_id AS id", "remaining_images AS field_images"
    )


def get_deleted_images(plan: DataFrame) -> DataFrame:
    """Return the ``id`` of each image record that the plan deletes."""
    return plan.select(
        F.explode(F.array_remove("removed_ids", MISSING)).alias("id")
    ).distinct()


def _filter_changed_items(plan: DataFrame) -> DataFrame:
    return plan.filter(F.size("removed_ids") > 0)
