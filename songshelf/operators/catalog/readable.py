"""Denormalize the catalog into a sheet with names in place of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.lists import first_occurrences, join_or_null
from songshelf.operators.catalog.links import (
    expand_credits,
    select_image_files,
    choose_item_key,
    explode_item_list,
)
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import lookup_join
from songshelf.site import ROLE_FIELDS

_COPIED_COLUMNS = ("title", "field_box", "field_item_id")
_NAME_COLUMNS = ("publisher", "subjects", *ROLE_FIELDS, "image", "pdf")


def build_readable_sheet(
    items: DataFrame,
    terms: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    images: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Build one row per item, with the names of its publisher, subjects, people, scans and PDF in link order.

    All links are resolved to names in one long-format table, which is then aggregated by item once. Until then,
    ``item_id`` holds the item's shortest key, since it goes through every shuffle.
    """
    item_key = F.col(choose_item_key(items))
    keyed_items = items.withColumn("id", item_key)

    def select_single_link(field: str, output_column: str) -> DataFrame:
        links = keyed_items.select(
            F.col("id").alias("item_id"),
            F.lit(0).alias("pos"),
            F.col(field).alias("id"),
        )
        return links.withColumn("column", F.lit(output_column))

    subjects = explode_item_list(keyed_items, "field_subjects", "id").withColumn(
        "column", F.lit("subjects")
    )
    item_images = lookup_join(
        explode_item_list(keyed_items, "field_images", "image_id"),
        select_image_files(images),
        "image_id",
        "inner",
    )
    scans = item_images.select(
        "item_id", "pos", F.col("file_id").alias("id"), F.lit("image").alias("column")
    )
    term_names = terms.select("id", "name")
    filenames = files.select("id", F.col("filename").alias("name"))
    item_credits = expand_credits(keyed_items, credits, people, terms).filter(
        F.col("role_name").isin(*ROLE_FIELDS)
    )
    resolved_links = union_by_name(
        [
            lookup_join(
                union_by_name(
                    [select_single_link("field_publisher", "publisher"), subjects]
                ),
                term_names,
                "id",
                "inner",
            ),
            lookup_join(
                union_by_name([select_single_link("field_pdf", "pdf"), scans]),
                filenames,
                "id",
                "inner",
            ),
            item_credits.select(
                "item_id",
                F.col("credit_pos").alias("pos"),
                F.col("person_id").alias("id"),
                F.col("role_name").alias("column"),
                F.col("person_title").alias("name"),
            ),
        ]
    )
    link_names = F.transform(
        first_occurrences(F.col("links.id")),
        lambda entry: F.col("links")[entry["pos"]]["name"],
    )
    cells = (
        resolved_links.repartition("item_id")
        .groupBy("item_id", "column")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "id", "name"))).alias("links"))
        .select("item_id", F.struct("column", join_or_null(link_names)).alias("cell"))
        .groupBy("item_id")
        .agg(F.map_from_entries(F.collect_list("cell")).alias("cells"))
    )
    item_details = items.select(item_key.alias("item_id"), "id", *_COPIED_COLUMNS)
    name_columns = (
        F.try_element_at("cells", F.lit(name)).alias(name) for name in _NAME_COLUMNS
    )
    return item_details.join(cells, "item_id", "left").select(
        F.col("id").alias("item_id"), *_COPIED_COLUMNS, *name_columns
    )
