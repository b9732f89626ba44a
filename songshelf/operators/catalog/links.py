"""Resolve and clean up item links. Any link may be null, duplicated, or point to a deleted or unknown record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.links import distinct_ids, link_ids, non_deleted_ids
from songshelf.functions.lists import first_occurrences, null_to_empty_array
from songshelf.operators.skew import lookup_join
from songshelf.site import CHILD_LISTS, MISSING, SUBJECT_VOCABULARY, TERM_LISTS


def select_subject_terms(terms: DataFrame) -> DataFrame:
    """Select the ``subject_id`` and ``name`` of every subject."""
    return terms.filter(F.col("taxonomy") == SUBJECT_VOCABULARY).select(
        F.col("id").alias("subject_id"), "name"
    )


def select_file_details(files: DataFrame, prefix: str) -> DataFrame:
    """Select each file's ``id``, ``filename``, ``uri`` and ``filesize``, adding ``prefix`` to the column names."""
    details = files.select("id", "filename", F.col("uri.url").alias("uri"), "filesize")
    return details.toDF(*(prefix + name for name in details.columns))


def select_image_files(images: DataFrame) -> DataFrame:
    """Select the ``image_id`` and ``file_id`` of every image record."""
    return images.select(
        F.col("id").alias("image_id"), F.col("field_item_image.id").alias("file_id")
    )


def choose_item_key(items: DataFrame) -> str:
    """Choose the item join key for shuffles: the shorter ``nid`` if it can replace ``id``, otherwise ``id``.

    Using ``nid`` requires both columns to be non-null and unique, which takes a scan of both to check. Distinct values
    are counted by hash; a collision only causes a fallback to ``id``.
    """
    key_hashes = F.array(F.xxhash64("id"), F.xxhash64("nid"))
    hashes = items.dropna(subset=["id", "nid"]).select(
        F.explode(key_hashes).alias("hash")
    )
    # Without an explicit partition count, Spark would coalesce these narrow rows into few tasks with large hash tables.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "nid"
        if hashes.repartition(num_partitions, "hash").distinct().count()
        == 2 * items.count()
        else "id"
    )


def listed(
    items: DataFrame, field: str, name: str, *extra_columns: str | Column
) -> DataFrame:
    """Explode ``field`` to one row per item and distinct id: ``item_id``, ``extra_columns`` and the id as ``name``."""
    return items.select(
        F.col("id").alias("item_id"),
        *extra_columns,
        F.explode(distinct_ids(link_ids(field))).alias(name)
    )


def explode_item_list(items: DataFrame, field: str, name: str) -> DataFrame:
    """Explode ``field`` to one row per list entry: ``item_id``, its position ``pos`` and its id as ``name``."""
    return items.select(
        F.col("id").alias("item_id"), F.posexplode(link_ids(field)).alias("pos", name)
    )


def get_item_subjects(
    items: DataFrame, terms: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Return one row per item and distinct existing subject: ``item_id``, ``subject_id`` and ``extra_columns``."""
    subject_links = listed(items, "field_subjects", "subject_id", *extra_columns)
    return lookup_join(
        subject_links,
        select_subject_terms(terms).select("subject_id"),
        "subject_id",
        "left_semi",
    )


def get_item_credits(
    items: DataFrame, credits: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Return one row per item and distinct existing credit, with its ``person_id`` and ``field_roles``."""
    credit_details = credits.select(
        F.col("id").alias("credit_id"),
        F.col("field_name").alias("person_id"),
        "field_roles",
    )
    return lookup_join(
        listed(items, "field_people", "credit_id", *extra_columns),
        credit_details,
        "credit_id",
        "inner",
    )


def drop_dangling_links(items: DataFrame) -> DataFrame:
    """Drop duplicate links and links to deleted targets, and return the rest with their old and new positions."""
    link_lists = [
        record(field=field, ids=link_ids(field))
        for field in (*TERM_LISTS, *CHILD_LISTS)
    ]
    retained_links = F.filter(
        first_occurrences(F.col("ids")), lambda link: link["value"] != MISSING
    )
    return (
        items.select(F.col("id").alias("item_id"), F.inline(F.array(*link_lists)))
        .select("item_id", "field", F.posexplode(retained_links).alias("pos", "link"))
        .select(
            "item_id",
            "field",
            F.col("link.value").alias("target_id"),
            F.col("link.pos").alias("old_pos"),
            "pos",
        )
    )


def count_links(
    items: DataFrame, fields: tuple[str, ...] = ("field_subjects", *CHILD_LISTS)
) -> DataFrame:
    """Count the total, dead (null or deleted), distinct and duplicate links per item and list field."""
    link_lists = [
        record(field=field, ids=null_to_empty_array(link_ids(field)))
        for field in fields
    ]
    total_count = F.size("ids").cast("bigint")
    live_count = F.size(F.array_remove(F.array_compact("ids"), MISSING))
    distinct_count = F.size(non_deleted_ids(F.col("ids"))).cast("bigint")
    return items.select(
        F.col("id").alias("item_id"), F.inline(F.array(*link_lists))
    ).select(
        "item_id",
        "field",
        total_count.alias("link_count"),
        (total_count - live_count).alias("dead_count"),
        distinct_count.alias("distinct_count"),
        (live_count - distinct_count).alias("repeat_count"),
    )


def expand_credits(
    items: DataFrame, credits: DataFrame, people: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return one row per item, credit and role, with the person and role names. Broken links produce nulls.

    Role names are joined first, so that a caller's filter on them drops credits before the join to items.
    """
    credit_details = credits.select(
        F.col("id").alias("credit_id"),
        F.col("field_name").alias("person_id"),
        "field_roles",
    )
    person_titles = people.select(
        F.col("id").alias("person_id"), F.col("title").alias("person_title")
    )
    role_names = terms.select(
        F.col("id").alias("role_id"), F.col("name").alias("role_name")
    )
    credit_links = explode_item_list(
        items, "field_people", "credit_id"
    ).withColumnRenamed("pos", "credit_pos")
    credit_roles = credit_details.select(
        "credit_id",
        "person_id",
        F.posexplode_outer("field_roles").alias("role_pos", "role_id"),
    )
    item_credits = lookup_join(
        credit_links, lookup_join(credit_roles, role_names, "role_id"), "credit_id"
    )
    return lookup_join(item_credits, person_titles, "person_id").select(
        "item_id",
        "credit_pos",
        "role_pos",
        "credit_id",
        "person_id",
        "person_title",
        "role_id",
        "role_name",
    )
