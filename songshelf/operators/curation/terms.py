"""Merge duplicate terms that differ only by case or surrounding whitespace, caused by loading untrimmed cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind
from songshelf.functions.links import distinct_ids, item_term_ids
from songshelf.functions.lists import null_to_empty_array
from songshelf.functions.text import trim
from songshelf.operators.skew import first_per_key, lookup_join
from songshelf.site import TERM_LISTS, VIRTUAL

_ITEM_FIELDS = ("field_publisher", *TERM_LISTS)


def plan_merges(terms: DataFrame, items: DataFrame) -> DataFrame:
    """Map each duplicate term to its group's survivor: the term used by the most items, or the oldest on a tie."""
    usage_counts = (
        items.select(F.explode(item_term_ids()).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("item_count"))
    )
    candidates = (
        terms.select(
            "id", "tid", "taxonomy", "name", F.lower(trim("name")).alias("folded")
        )
        .join(usage_counts, "id", "left")
        .fillna(0, "item_count")
    )
    group_keys = ["taxonomy", "folded"]
    survivors = first_per_key(
        candidates, group_keys, -F.col("item_count"), "tid", "id"
    ).select(
        *group_keys,
        F.col("id").alias("survivor_id"),
        F.col("name").alias("survivor_name")
    )
    duplicates = lookup_join(candidates, survivors, group_keys).filter(
        F.col("id") != F.col("survivor_id")
    )
    return duplicates.select(
        F.col("id").alias("term_id"),
        "taxonomy",
        "name",
        "item_count",
        "survivor_id",
        "survivor_name",
    )


def get_changed_item_ids(items: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the ``id`` of each item that ``repoint_items`` changes, once per merged term it references."""
    return _find_links_to_remap(items, merges, _ITEM_FIELDS).select("id")


def get_changed_term_ids(terms: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the ``id`` of each term that ``remove_merged_terms`` removes or reparents. May contain duplicates."""
    return (
        _find_links_to_remap(terms, merges, ["parent"])
        .select("id")
        .union(merges.select("term_id"))
    )


def repoint_items(items: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the item table with every link to a merged term remapped to its survivor."""
    return remap_term_links(items, merges, *_ITEM_FIELDS)


def remove_merged_terms(terms: DataFrame, merges: DataFrame) -> DataFrame:
    """Remove merged terms from the term table and reparent their children to the survivors.

    A survivor that was a child of its own duplicate does not become its own parent. If it has no other parent, it
    becomes a top-level term.
    """
    remaining_terms = terms.join(
        merges.select(F.col("term_id").alias("id")), "id", "left_anti"
    )
    remapped = remap_term_links(
        remaining_terms.withColumn("_parent_before", F.col("parent")), merges, "parent"
    )
    became_own_parent = F.array_contains("parent", F.col("id")) & ~F.array_contains(
        F.array_compact("_parent_before"), F.col("id")
    )
    other_parents = F.array_remove("parent", F.col("id"))
    parents = F.when(F.size(other_parents) > 0, other_parents).otherwise(
        F.array(F.lit(VIRTUAL))
    )
    reparented = remapped.withColumn(
        "parent", F.when(became_own_parent, parents).otherwise(F.col("parent"))
    )
    return reparented.select(terms.columns)


def remap_term_links(df: DataFrame, merges: DataFrame, *fields: str) -> DataFrame:
    """Replace merged term ids with their survivor ids in ``fields``, each holding an id or an array of ids.

    Arrays keep their order. No new duplicates are introduced when a record references both a term and its duplicate.
    """
    array_columns = _get_array_columns(df)
    id_mappings = (
        _find_links_to_remap(df, merges, fields)
        .groupBy("id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("term_id", "survivor_id"))
            ).alias("_moves")
        )
    )

    def remap_column(name: str) -> Column:
        remapped = (
            _remap_term_ids(F.col(name))
            if name in array_columns
            else _remap_term_id(F.col(name))
        )
        return F.when(F.col("_moves").isNull(), F.col(name)).otherwise(remapped)

    return (
        df.join(id_mappings, "id", "left")
        .withColumns({name: remap_column(name) for name in fields})
        .select(df.columns)
    )


def _find_links_to_remap(
    df: DataFrame, merges: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per record ``id`` and merged ``term_id`` referenced in ``fields``, with its ``survivor_id``."""
    array_columns = _get_array_columns(df)
    ids = distinct_ids(
        F.concat(
            *(
                null_to_empty_array(name) if name in array_columns else F.array(name)
                for name in fields
            )
        )
    )
    links = df.select("id", F.explode(ids).alias("term_id"))
    return lookup_join(
        links, merges.select("term_id", "survivor_id"), "term_id", "inner"
    )


def _get_array_columns(df: DataFrame) -> set[str]:
    return {name for name, data_type in df.dtypes if data_type.startswith("array")}


def _remap_term_id(term_id: Column) -> Column:
    return F.coalesce(F.try_element_at("_moves", term_id), term_id)


def _remap_term_ids(original_ids: Column) -> Column:
    def drop_new_duplicates(remapped_ids: Column) -> Column:
        def should_keep(term_id: Column, index: Column) -> Column:
            first_index = (F.array_position(remapped_ids, term_id) - 1).cast("int")
            was_duplicate = (F.get(original_ids, index) == term_id) & (
                F.get(original_ids, first_index) == term_id
            )
            return term_id.isNull() | (index == first_index) | was_duplicate

        return F.filter(remapped_ids, should_keep)

    return bind(F.transform(original_ids, _remap_term_id), drop_new_duplicates)
