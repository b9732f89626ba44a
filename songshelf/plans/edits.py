"""Queries that preview bulk edits. The corresponding jobs also write the requests and tables."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.catalog import (
    correcting,
    deleting,
    links,
    releasing,
    repairing,
    replacing,
    tagging,
)
from songshelf.plans.sql_parts import (
    ITEM_LINK_CTES,
    LOG_ENTRY_CTES,
    child_ids,
    join_non_null,
    trim,
    zero_pad,
)
from songshelf.sources.tables import read_table, read_tables, read_work_list


def resolve_subject_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name on the tagging list to its subject id, or null if the name is unknown."""
    additions = read_work_list(spark, data_dir, "add_subjects")
    resolved = tagging.resolve_subjects(
        additions, read_table(spark, data_dir, "site_terms")
    )
    return resolved.filter("name IS NOT NULL").select(
        "row_id", "pos", "item_id", "name", "subject_id"
    )


RESOLVE_SUBJECT_NAMES_SQL = """
    SELECT row_id, pos, item_id, name, subject_id
    FROM (SELECT row_id, item_id, unnest(names) AS name, (generate_subscripts(names, 1) - 1)::INT AS pos
          FROM (SELECT *, list_filter(string_split(subjects, '|'), lambda piece: piece <> '') AS names
                FROM work_lists WHERE kind = 'add_subjects'))
        LEFT JOIN (SELECT name, max(id) AS subject_id FROM site_terms WHERE taxonomy = 'subjects' GROUP BY name)
        USING (name)"""


def add_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects to add and the resulting subject list for each item on the tagging list."""
    additions = read_work_list(spark, data_dir, "add_subjects")
    plan = tagging.plan_tagging(
        additions, *read_tables(spark, data_dir, "site_items", "site_terms")
    )
    return tagging.build_tagging_log(plan)


ADD_SUBJECTS_SQL = f"""
    WITH asked AS ({RESOLVE_SUBJECT_NAMES_SQL}), {ITEM_LINK_CTES},
    existing AS (
        SELECT item_id, subject_id, min(pos) AS pos FROM subject_links WHERE subject_id <> 'missing' GROUP BY ALL),
    old AS (
        SELECT item_id, count(*) AS old_count, string_agg(subject_id, '|' ORDER BY pos) AS old_ids
        FROM existing GROUP BY ALL),
    added AS (
        SELECT item_id, string_agg(DISTINCT subject_id, '|' ORDER BY subject_id) AS added_ids
        FROM asked ANTI JOIN existing USING (item_id, subject_id) SEMI JOIN site_items ON id = item_id GROUP BY ALL),
    unresolved AS (
        SELECT item_id, string_agg(DISTINCT name, '|' ORDER BY name) AS unresolved_names
        FROM asked WHERE subject_id IS NULL GROUP BY ALL)
    SELECT item_id,
        CASE WHEN id IS NULL THEN 'item_not_found' WHEN added_ids IS NULL THEN 'already_existed'
             ELSE 'patched' END AS status,
        title, path.alias AS url, CASE WHEN id IS NOT NULL THEN coalesce(old_count, 0) END AS existing_count,
        added_ids AS subjects_to_add, coalesce(old_ids || '|', '') || added_ids AS new_subjects, unresolved_names
    FROM (SELECT DISTINCT item_id FROM work_lists WHERE kind = 'add_subjects' AND item_id IS NOT NULL)
        LEFT JOIN site_items ON id = item_id LEFT JOIN old USING (item_id) LEFT JOIN added USING (item_id)
        LEFT JOIN unresolved USING (item_id)"""


def replace_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rescan on the replacement list can be applied, with the old and new file metadata."""
    work_list = read_work_list(spark, data_dir, "replace_image")
    return replacing.plan_replacements(
        work_list,
        *read_tables(spark, data_dir, "site_files", "site_images", "load_log"),
    )


REPLACE_IMAGES_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    uploads AS (
        SELECT filename, new_id, json_extract(CASE WHEN json_valid(reply) THEN reply END, '$.data.attributes') AS file
        FROM good WHERE kind = 'replacement' QUALIFY row_number() OVER (PARTITION BY filename ORDER BY seq) = 1),
    checked AS (
        SELECT row_id, paragraph_id, file_id AS old_id, w.filename, f.filename AS old_filename, uri.url AS old_uri,
            CASE WHEN f.id IS NULL THEN w.filesize ELSE f.filesize END AS old_filesize,
            CASE WHEN f.id IS NULL THEN 'old_file_not_found' WHEN m.id IS NULL THEN 'image_not_found'
                 WHEN new_id IS NULL THEN 'not_uploaded' END AS obstacle
        FROM work_lists w LEFT JOIN site_files f ON f.id = file_id LEFT JOIN site_images m ON m.id = paragraph_id
            LEFT JOIN uploads u ON u.filename = w.filename
        WHERE kind = 'replace_image'),
    assessed AS (
        SELECT *, coalesce(obstacle, CASE WHEN EXISTS (
            FROM checked e WHERE e.obstacle IS NULL AND e.row_id < c.row_id
                AND (e.old_id = c.old_id OR e.paragraph_id = c.paragraph_id)
        ) THEN 'repeated' ELSE 'replaced' END) AS status
        FROM checked c)
    SELECT row_id, paragraph_id, old_id, status, old_filename, old_uri, old_filesize, new_id,
        file->>'$.filename' AS new_filename, file->>'$.uri.url' AS new_uri,
        (file->>'$.filesize')::BIGINT AS new_filesize
    FROM assessed j LEFT JOIN uploads u ON u.filename = j.filename AND status = 'replaced'"""


def audit_image_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each previous replacement deleted the old file and linked the image record to a new one."""
    work_list = read_work_list(spark, data_dir, "audit_replacement")
    return replacing.audit_replacements(
        work_list, *read_tables(spark, data_dir, "site_images", "site_files")
    )


AUDIT_IMAGE_REPLACEMENTS_SQL = """
    SELECT a.*, filename AS new_filename, uri.url AS new_uri, filesize AS new_filesize
    FROM (SELECT row_id, paragraph_id, file_id AS old_id,
              CASE WHEN file_id IS NOT NULL THEN file_id NOT IN (SELECT id FROM site_files) END AS deleted,
              CASE WHEN id IS NOT NULL THEN field_item_image.id IS DISTINCT FROM file_id END AS patch_posted,
              field_item_image.id AS new_id
          FROM work_lists LEFT JOIN site_images ON id = paragraph_id WHERE kind = 'audit_replacement') a
        LEFT JOIN site_files ON id = new_id AND patch_posted"""


def delete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected outcome for each row of the file deletion list."""
    work_list = read_work_list(spark, data_dir, "delete_file")
    return deleting.plan_file_deletes(
        work_list, read_table(spark, data_dir, "site_files")
    )


DELETE_FILES_SQL = f"""
    SELECT *, CASE WHEN file_id IN (SELECT id FROM site_files)
        AND row_number() OVER (PARTITION BY file_id ORDER BY row_id) = 1 THEN 204 ELSE 404 END AS http_status
    FROM (SELECT row_id, {trim("file_id")} AS file_id, filename FROM work_lists WHERE kind = 'delete_file')"""


def take_down_item_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scan and PDF of the listed items will be deleted, or kept because other items use it."""
    work_list = read_work_list(spark, data_dir, "asset_search")
    return deleting.plan_takedown(
        work_list,
        *read_tables(spark, data_dir, "site_items", "site_images", "site_files"),
    )


TAKE_DOWN_ITEM_ASSETS_SQL = f"""
    WITH {ITEM_LINK_CTES},
    reached AS (
        SELECT id AS item_id, field_pdf AS file_id FROM site_items
        UNION SELECT item_id, field_item_image.id FROM image_links JOIN site_images ON id = image_id),
    lines AS (SELECT row_id, item_id, file_identifier FROM work_lists WHERE kind = 'asset_search'),
    counted AS (
        SELECT file_id, min(row_id) AS row_id, count(DISTINCT item_id) FILTER (row_id IS NOT NULL) AS listed_items,
            count(*) FILTER (row_id IS NULL) AS other_items
        FROM reached LEFT JOIN lines USING (item_id) GROUP BY file_id)
    SELECT file_id, filename, filesize, row_id, item_id, file_identifier, listed_items, other_items,
        CASE other_items WHEN 0 THEN 'deleted' ELSE 'kept' END AS outcome
    FROM counted JOIN lines USING (row_id) JOIN site_files ON id = file_id"""


def update_items_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match catalog items to the sheet by shelf mark and return each item's changed attributes and patch."""
    plan = correcting.plan_corrections(
        *read_tables(spark, data_dir, "load_sheet", "site_items")
    )
    return plan.select(
        "item_id",
        "row_id",
        "status",
        "changed_fields",
        "new.title",
        f"new.{correcting.YEAR_FIELD}",
        "body",
    )


_DIFFERING_TEXTS = ", ".join(
    f"'{name}', CASE WHEN {trim(f's.{name}')} <> '' THEN nullif(s.{name}, i.{name}) END"
    for name in correcting.CORRECTABLE_FIELDS[:-1]
)

UPDATE_ITEMS_FROM_SHEET_SQL = rf"""
    WITH marked AS (
        SELECT *, {zero_pad(trim("field_box"))} AS box, {zero_pad(trim("field_item_id"))} AS number,
            try_cast(regexp_extract(field_publish_date_year, '^([0-9]{{1,4}})(\.0)?$', 1) AS INT) AS year
        FROM load_sheet WHERE {trim("field_box")} <> '' AND {trim("field_item_id")} <> ''
        QUALIFY row_number() OVER (PARTITION BY box, number ORDER BY row_id DESC) = 1),
    compared AS (
        SELECT i.*, row_id, count(*) OVER (PARTITION BY row_id) AS holders,
            json_merge_patch('{{}}', json_object({_DIFFERING_TEXTS},
                'field_publish_date_year', nullif(year, i.field_publish_date_year))) AS differing,
            CASE WHEN holders = 1 AND differing <> '{{}}' THEN differing END AS patch
        FROM site_items i JOIN marked s ON i.field_box = box AND i.field_item_id = number)
    SELECT id AS item_id, row_id,
        CASE WHEN holders > 1 THEN 'ambiguous' WHEN patch IS NULL THEN 'unchanged' ELSE 'patched' END AS status,
        coalesce(array_to_string(json_keys(differing), '|'), '') AS changed_fields,
        coalesce(patch->>'$.title', title) AS title,
        coalesce((patch->>'$.field_publish_date_year')::INT, field_publish_date_year) AS field_publish_date_year,
        CASE WHEN patch IS NOT NULL THEN json_object('data', json_object(
            'type', 'node--collection_item', 'id', id, 'attributes', patch))::VARCHAR END AS body
    FROM compared"""


def delete_item_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the removed, skipped and remaining images for each item on the image deletion list."""
    work_list = read_work_list(spark, data_dir, "delete_images")
    return deleting.build_image_delete_log(
        deleting.plan_image_deletes(
            work_list, read_table(spark, data_dir, "site_items")
        )
    )


DELETE_ITEM_IMAGES_SQL = f"""
    WITH {ITEM_LINK_CTES},
    lines AS (FROM work_lists WHERE kind = 'delete_images' AND item_id IS NOT NULL),
    asked AS (
        SELECT DISTINCT *, EXISTS (FROM image_links l WHERE l.item_id = a.item_id AND l.image_id = a.image_id) AS listed
        FROM (SELECT item_id, unnest(string_split(paragraph_id, '|')) AS image_id FROM lines) a WHERE image_id <> ''),
    assessed AS (
        SELECT item_id, string_agg(image_id, '|' ORDER BY image_id) FILTER (listed) AS removed,
            string_agg(image_id, '|' ORDER BY image_id) FILTER (NOT listed) AS skipped
        FROM asked GROUP BY ALL),
    rest AS (
        SELECT item_id, string_agg(image_id, '|' ORDER BY pos) AS remaining
        FROM image_links ANTI JOIN asked USING (item_id, image_id) GROUP BY ALL)
    SELECT item_id, id IS NOT NULL AS item_found, coalesce(removed, '') AS removed_ids,
        coalesce(skipped, '') AS skipped_ids, CASE WHEN item_found THEN coalesce(remaining, '') END AS remaining_images
    FROM (SELECT DISTINCT item_id FROM lines) LEFT JOIN site_items ON id = item_id
        LEFT JOIN assessed USING (item_id) LEFT JOIN rest USING (item_id)"""


def release_public_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items entering the public domain that still have restricted pages or no PDF."""
    return releasing.find_items_to_release(
        *read_tables(spark, data_dir, "site_items", "site_images", "site_files")
    )


RELEASE_PUBLIC_DOMAIN_SQL = f"""
    WITH {ITEM_LINK_CTES},
    closed AS (
        SELECT item_id, image_id, min(pos) AS pos
        FROM image_links JOIN site_images ON id = image_id WHERE field_restricted GROUP BY ALL)
    SELECT i.id AS item_id, title, field_publish_date_text,
        coalesce(string_agg(image_id, '|' ORDER BY pos), '') AS restricted_images, count(image_id) AS restricted_count,
        f.id IS NOT NULL AS has_pdf
    FROM site_items i LEFT JOIN closed ON closed.item_id = i.id LEFT JOIN site_files f ON f.id = field_pdf
    WHERE regexp_matches(field_publish_date_text, '192[4-8]')
    GROUP BY ALL HAVING restricted_count > 0 OR NOT has_pdf"""


def drop_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop item links to deleted targets and deduplicate the rest, preserving first-seen order."""
    return links.drop_dangling_links(read_table(spark, data_dir, "site_items"))


DROP_DANGLING_LINKS_SQL = f"""
    WITH lists AS (
        SELECT id AS item_id,
            unnest(['field_subjects', 'field_instrumentation_metadata', 'field_composition_metadata',
                    'field_duplicates', 'field_people', 'field_images']) AS field,
            unnest([field_subjects, field_instrumentation_metadata, field_composition_metadata, field_duplicates,
                    {child_ids("field_people")}, {child_ids("field_images")}]) AS ids
        FROM site_items)
    SELECT item_id, field, target_id, min(place)::INT AS old_pos,
        (row_number() OVER (PARTITION BY item_id, field ORDER BY min(place)) - 1)::INT AS pos
    FROM (SELECT item_id, field, unnest(ids) AS target_id, generate_subscripts(ids, 1) - 1 AS place FROM lists)
    WHERE target_id <> 'missing' GROUP BY item_id, field, target_id"""


def tag_subject_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subject names in each item's titles or first lines, and flag whether the item already has that subject."""
    return tagging.find_subject_mentions(
        *read_tables(spark, data_dir, "site_items", "site_terms")
    )


_HOLDERS = ", ".join(
    f"if(contains(lower({name}), phrase), '{name}', NULL)"
    for name in tagging.SEARCH_COLUMNS
)

TAG_SUBJECT_MENTIONS_SQL = f"""
    WITH phrases AS (
        SELECT lower({trim("name")}) AS phrase, max(id) AS term_id, arg_max(name, id) AS subject, list(id) AS ids
        FROM site_terms WHERE taxonomy = 'subjects' AND phrase <> '' GROUP BY 1)
    SELECT id AS item_id, phrase, {join_non_null(f"[{_HOLDERS}]")} AS found_in, term_id, subject,
        coalesce(list_has_any(field_subjects, ids), false) AS tagged
    FROM site_items, phrases WHERE found_in IS NOT NULL"""


def repair_item_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan repairs for items with dangling or stale credit and image links, or children with the wrong parent."""
    tables = read_tables(spark, data_dir, "site_items", "site_credits", "site_images")
    return repairing.build_repair_log(repairing.plan_repairs(*tables))


REPAIR_ITEM_CHILDREN_SQL = """
    WITH entries AS (
        SELECT id AS item_id, nid, field, unnest(links) AS link, generate_subscripts(links, 1) AS pos
        FROM (SELECT *, unnest([1, 2]) AS field, unnest([field_people, field_images]) AS links FROM site_items)),
    records AS (
        SELECT 1 AS field, id, revision_id, parent_id FROM site_credits
        UNION ALL SELECT 2, id, revision_id, parent_id FROM site_images),
    checked AS (
        SELECT e.*, id, revision_id, id || ':' || revision_id AS label,
            id IS NOT NULL AND pos = min(pos) OVER (PARTITION BY item_id, e.field, id) AS stays,
            count(DISTINCT item_id) OVER (PARTITION BY e.field, id) > 1 AS in_several,
            parent_id IS DISTINCT FROM nid::VARCHAR AS astray
        FROM entries e LEFT JOIN records r ON r.field = e.field AND r.id = link.id)
    SELECT item_id, bool_or(NOT stays OR link.target_revision_id IS DISTINCT FROM revision_id) AS lists_changed,
        coalesce(string_agg(label, '|' ORDER BY pos) FILTER (stays AND field = 1), '') AS field_people,
        coalesce(string_agg(label, '|' ORDER BY pos) FILTER (stays AND field = 2), '') AS field_images,
        count(*) FILTER (NOT stays) AS dropped_links,
        coalesce(string_agg(id, '|' ORDER BY field, pos) FILTER (stays AND in_several), '') AS shared,
        coalesce(string_agg(id, '|' ORDER BY field, pos) FILTER (stays AND NOT in_several AND astray), '') AS reparented
    FROM checked GROUP BY item_id HAVING lists_changed OR bool_or(stays AND NOT in_several AND astray)"""
