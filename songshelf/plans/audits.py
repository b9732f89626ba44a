"""Queries that check the catalog's integrity."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.catalog import audits, links
from songshelf.plans.sql_parts import ITEM_LINK_CTES, child_ids, trim
from songshelf.sources.tables import read_table, read_tables


def item_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's subject, credit and image links for comparison before and after a change."""
    return links.count_links(read_table(spark, data_dir, "site_items"))


ITEM_LINK_COUNTS_SQL = f"""
    WITH lists AS (
        SELECT id AS item_id, unnest(['field_subjects', 'field_people', 'field_images']) AS field,
            coalesce(unnest([field_subjects, {child_ids("field_people")}, {child_ids("field_images")}]), []) AS ids
        FROM site_items)
    SELECT item_id, field, len(ids) AS link_count,
        len(list_filter(ids, lambda target: target IS NULL OR target = 'missing')) AS dead_count,
        list_unique(list_filter(ids, lambda target: target <> 'missing'))::BIGINT AS distinct_count,
        link_count - dead_count - distinct_count AS repeat_count
    FROM lists"""


def audit_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog links whose target is deleted or unknown."""
    table_names = (
        "site_items",
        "site_credits",
        "site_images",
        "site_files",
        "site_people",
        "site_terms",
    )
    return audits.find_broken_links(*read_tables(spark, data_dir, *table_names))


AUDIT_BROKEN_LINKS_SQL = f"""
    WITH links (source, source_id, field, target, target_id) AS (
        SELECT 'item', id, 'field_pdf', 'file', field_pdf FROM site_items
        UNION ALL SELECT 'item', id, 'field_people', 'credit', unnest({child_ids("field_people")}) FROM site_items
        UNION ALL SELECT 'item', id, 'field_images', 'image', unnest({child_ids("field_images")}) FROM site_items
        UNION ALL SELECT 'item', id, 'field_publisher', 'term', field_publisher FROM site_items
        UNION ALL SELECT 'item', id, field, 'term', unnest(ids) FROM site_items UNPIVOT (ids FOR field IN (
            field_subjects, field_instrumentation_metadata, field_composition_metadata, field_duplicates))
        UNION ALL SELECT 'credit', id, 'field_name', 'person', field_name FROM site_credits
        UNION ALL SELECT 'credit', id, 'field_roles', 'term', unnest(field_roles) FROM site_credits
        UNION ALL SELECT 'image', id, 'field_item_image', 'file', field_item_image.id FROM site_images
        UNION ALL SELECT 'image', id, 'field_content_type', 'term', field_content_type FROM site_images
        UNION ALL SELECT 'term', id, 'parent', 'term', nullif(unnest(parent), 'virtual') FROM site_terms),
    records (target, target_id) AS (
        SELECT 'file', id FROM site_files UNION ALL SELECT 'credit', id FROM site_credits
        UNION ALL SELECT 'image', id FROM site_images UNION ALL SELECT 'person', id FROM site_people
        UNION ALL SELECT 'term', id FROM site_terms)
    SELECT source, source_id, field, target_id,
        CASE WHEN target_id = 'missing' THEN 'deleted' ELSE 'unknown' END AS problem, count(*) AS link_count
    FROM links ANTI JOIN records USING (target, target_id) WHERE target_id IS NOT NULL GROUP BY ALL"""


def audit_child_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit and image records that are inconsistent with their items, such as orphans from failed loads."""
    return audits.audit_parent_child_links(
        *read_tables(spark, data_dir, "site_items", "site_credits", "site_images")
    )


AUDIT_CHILD_PARENTS_SQL = """
    WITH children AS (
        SELECT 'credit' AS kind, id AS child_id, parent_id, revision_id FROM site_credits
        UNION ALL SELECT 'image', id, parent_id, revision_id FROM site_images),
    links AS (
        SELECT 'credit' AS kind, id, nid, unnest(field_people) AS link FROM site_items
        UNION ALL SELECT 'image', id, nid, unnest(field_images) FROM site_items),
    owned AS (
        SELECT c.kind, child_id, parent_id, count(DISTINCT id) AS owner_count, min(id) AS id, min(nid) AS nid,
            count(*) FILTER (link.target_revision_id = revision_id) AS current_links
        FROM children c LEFT JOIN links l ON l.kind = c.kind AND link.id = child_id GROUP BY ALL)
    SELECT kind, child_id,
        CASE WHEN owner_count = 0 THEN 'unlisted' WHEN owner_count > 1 THEN 'shared'
             WHEN parent_id IS NULL THEN 'no_parent' WHEN parent_id <> nid::VARCHAR THEN 'wrong_parent'
             WHEN current_links = 0 THEN 'stale_revision' END AS problem,
        parent_id, owner_count, CASE WHEN owner_count = 1 THEN id END AS owner_id,
        CASE WHEN owner_count = 1 THEN nid END AS owner_nid
    FROM owned WHERE problem IS NOT NULL"""


def find_orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that no item references, either directly or through an image record."""
    return audits.orphan_files(
        *read_tables(spark, data_dir, "site_files", "site_images", "site_items")
    )


FIND_ORPHAN_FILES_SQL = f"""
    WITH {ITEM_LINK_CTES},
    used AS (
        SELECT field_pdf AS id FROM site_items
        UNION SELECT field_item_image.id FROM image_links JOIN site_images ON id = image_id)
    SELECT id AS file_id, filename, filesize,
        CASE WHEN id IN (SELECT field_item_image.id FROM site_images) THEN 'unlisted_image'
             ELSE 'unlinked' END AS reason
    FROM site_files ANTI JOIN used USING (id)"""


def audit_page_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with out-of-order, skipped, duplicate or unnumbered pages."""
    return audits.page_order_problems(
        *read_tables(spark, data_dir, "site_items", "site_images")
    )


AUDIT_PAGE_ORDER_SQL = f"""
    WITH {ITEM_LINK_CTES},
    numbered AS (
        SELECT item_id, pos, CASE WHEN field_page SIMILAR TO '[0-9]{{1,9}}' THEN field_page END::BIGINT AS page
        FROM image_links LEFT JOIN site_images ON id = image_id)
    SELECT item_id, count(*) AS image_count, count(*) - count(page) AS unnumbered,
        count(page) - count(DISTINCT page) AS repeated_pages,
        coalesce(max(page) + 1 - count(DISTINCT page), 0) AS skipped_pages,
        count(*) FILTER (page < page_before) AS backward_steps
    FROM (SELECT *, lag(page) OVER (PARTITION BY item_id, page IS NULL ORDER BY pos) AS page_before FROM numbered)
    GROUP BY item_id HAVING unnumbered + repeated_pages + skipped_pages + backward_steps > 0"""


def validate_edit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edit list rows that reference unknown targets or conflict with other edits."""
    table_names = ("work_lists", "site_items", "site_images", "site_files")
    return audits.audit_edit_lists(*read_tables(spark, data_dir, *table_names))


VALIDATE_EDIT_LISTS_SQL = f"""
    WITH replaces AS (FROM work_lists WHERE kind = 'replace_image'),
    deletes AS (SELECT * REPLACE ({trim("file_id")} AS file_id) FROM work_lists WHERE kind = 'delete_file')
    SELECT row_id, 'unknown_item' AS problem, kind
    FROM work_lists ANTI JOIN site_items ON id = item_id WHERE kind IN ('add_subjects', 'delete_images')
    UNION ALL SELECT row_id, 'unknown_file', kind
    FROM (FROM replaces UNION ALL FROM deletes) ANTI JOIN site_files ON id = file_id
    UNION ALL SELECT row_id, 'unknown_image', kind FROM replaces ANTI JOIN site_images ON id = paragraph_id
    UNION ALL SELECT row_id, 'wrong_file', kind
    FROM replaces JOIN site_images ON id = paragraph_id WHERE (field_item_image.id = file_id) IS NOT TRUE
    UNION ALL SELECT row_id, 'also_deleted', kind FROM replaces SEMI JOIN deletes USING (file_id)
    UNION ALL SELECT row_id, 'file_in_use', kind FROM deletes SEMI JOIN site_files ON id = file_id
    WHERE file_id IN (SELECT field_pdf FROM site_items UNION SELECT field_item_image.id FROM site_images)"""
