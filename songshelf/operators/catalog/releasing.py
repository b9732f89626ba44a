"""Lift access restrictions on items whose copyright has expired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions import payloads
from songshelf.functions.columns import record
from songshelf.functions.lists import (
    collect_in_order,
    split_non_empty,
    join_cell,
    null_to_empty_array,
)
from songshelf.functions.text import contains_any
from songshelf.operators.catalog.links import explode_item_list
from songshelf.operators.catalog.searching import YEARS_LEAVING_COPYRIGHT
from songshelf.operators.changes import change_set, of_kind
from songshelf.operators.reshape import update
from songshelf.operators.skew import flag_matches, lookup_join
from songshelf.site import DEFAULT_SITE, Site


def find_items_to_release(
    items: DataFrame,
    images: DataFrame,
    files: DataFrame,
    years: Sequence[str] = YEARS_LEAVING_COPYRIGHT,
) -> DataFrame:
    """Find items whose date text contains one of ``years`` and that still have restricted images or no PDF."""
    eligible_items = items.filter(contains_any(F.col("field_publish_date_text"), years))
    restricted_images = images.filter("field_restricted").select(
        F.col("id").alias("image_id")
    )
    restricted_by_item = (
        lookup_join(
            explode_item_list(eligible_items, "field_images", "image_id"),
            restricted_images,
            "image_id",
            "left_semi",
        )
        .groupBy("item_id")
        .agg(
            F.array_distinct(collect_in_order(F.col("image_id"), "pos")).alias("closed")
        )
    )
    item_details = eligible_items.select(
        F.col("id").alias("item_id"), "title", "field_publish_date_text", "field_pdf"
    )
    return (
        flag_matches(
            item_details, files.select(F.col("id").alias("field_pdf")), "has_pdf"
        )
        .join(restricted_by_item, "item_id", "left")
        .filter(F.col("closed").isNotNull() | ~F.col("has_pdf"))
        .select(
            "item_id",
            "title",
            "field_publish_date_text",
            join_cell(null_to_empty_array("closed")).alias("restricted_images"),
            F.size(null_to_empty_array("closed"))
            .cast("bigint")
            .alias("restricted_count"),
            "has_pdf",
        )
    )


def build_release_changes(due: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build one patch per restricted image from ``find_items_to_release``, clearing its ``field_restricted`` flag."""
    patch = payloads.patch_request(
        site, site.image_type, F.col("id"), attributes=record(field_restricted=False)
    )
    return change_set(of_kind(get_restricted_images(due).select(*patch), "image_edit"))


def lift_restrictions(images: DataFrame, due: DataFrame) -> DataFrame:
    """Return the image table with the release patches applied."""
    return update(
        images, get_restricted_images(due).withColumn("field_restricted", F.lit(False))
    )


def get_restricted_images(due: DataFrame) -> DataFrame:
    """Return the ``id`` of each distinct restricted image in the output of ``find_items_to_release``."""
    return due.select(
        F.explode(split_non_empty("restricted_images")).alias("id")
    ).distinct()
