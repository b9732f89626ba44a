"""Queries that write a bucketed copy of a catalog table to the scratch folder, then search or edit it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from songshelf.functions.lists import join_or_null
from songshelf.functions.text import trim
from songshelf.operators.catalog import deleting, searching, tagging
from songshelf.plans.edits import ADD_SUBJECTS_SQL, DELETE_FILES_SQL
from songshelf.plans.searches import FIND_FILES_BY_NAME_SQL, FIND_ITEMS_BY_URL_SQL
from songshelf.plans.sql_parts import join_non_null
from songshelf.sources import files
from songshelf.sources.buckets import BucketedTable, Edit, write_bucketed
from songshelf.sources.schemas import INDEXED_COLUMNS
from songshelf.sources.scratch import materialize, create_scratch_folder
from songshelf.sources.tables import read_table, read_work_list


def _build_bucketed_table(
    spark: SparkSession, data_dir: str, name: str
) -> BucketedTable:
    path = files.child(create_scratch_folder(spark), name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(
        read_table(spark, data_dir, name), path, buckets, INDEXED_COLUMNS[name]
    )
    return BucketedTable(spark, path)


def _apply_edit(table: BucketedTable, changed: DataFrame, edit: Edit) -> BucketedTable:
    path = create_scratch_folder(changed.sparkSession)
    table.write_edited(path, changed, edit)
    return BucketedTable(changed.sparkSession, path)


def find_links_in_stored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the items for each public URL in the search list, using the stored shelf mark index."""
    urls = read_work_list(spark, data_dir, "url_search")
    items = _build_bucketed_table(spark, data_dir, "site_items").having(
        searching.parse_shelf_marks(urls).drop("row_id")
    )
    return searching.items_by_url(urls, items).select(
        "row_id", "item_id", "nid", "title"
    )


FIND_LINKS_IN_STORED_ITEMS_SQL = (
    f"SELECT row_id, item_id, nid, title FROM ({FIND_ITEMS_BY_URL_SQL})"
)


def tag_stored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tagging list to the affected buckets of the stored table and return every item's subjects."""
    items = _build_bucketed_table(spark, data_dir, "site_items")
    requests = read_work_list(spark, data_dir, "add_subjects")
    terms = read_table(spark, data_dir, "site_terms")
    plan = materialize(
        tagging.plan_tagging(requests, items.named_in(requests, "item_id"), terms)
    )
    tagged = _apply_edit(
        items, tagging.get_tagged_items(plan), partial(tagging.apply_tagging, plan=plan)
    )
    return tagged.rows.select(
        "id", "nid", "title", join_or_null("field_subjects").alias("field_subjects")
    )


TAG_STORED_ITEMS_SQL = f"""
    SELECT id, nid, i.title, coalesce(new_subjects, {join_non_null("field_subjects")}) AS field_subjects
    FROM site_items i LEFT JOIN ({ADD_SUBJECTS_SQL}) ON item_id = id"""


def find_files_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete list, then look up each filename in the search list using the updated index."""
    table = _build_bucketed_table(spark, data_dir, "site_files")
    deletes = read_work_list(spark, data_dir, "delete_file")
    plan = materialize(
        deleting.plan_file_deletes(deletes, table.named_in(deletes, trim("file_id")))
    )
    remaining = _apply_edit(
        table,
        deleting.get_deleted_files(plan),
        partial(deleting.remove_files, plan=plan),
    )
    searches = read_work_list(spark, data_dir, "file_search")
    return searching.files_by_name(
        searches, remaining.having(searches.select(trim("filename").alias("filename")))
    )


FIND_FILES_AFTER_DELETES_SQL = f"""
    WITH deleted AS MATERIALIZED (FROM ({DELETE_FILES_SQL}) WHERE http_status = 204)
    FROM (WITH site_files AS (FROM main.site_files ANTI JOIN deleted ON file_id = id) {FIND_FILES_BY_NAME_SQL})"""
