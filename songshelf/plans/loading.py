"""Batch load queries: ID lookups for the sheet, pending requests and load log reports."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.load import (
    assets,
    pending,
    planning,
    requests,
    resuming,
    sheet_ids,
    undoing,
)
from songshelf.operators.load.log import build_item_report, outcomes
from songshelf.operators.sheet.cleaning import clean_sheet
from songshelf.plans.sheets import CLEAN_CATALOG_SHEET_SQL
from songshelf.plans.sql_parts import LOG_ENTRY_CTES, SHEET_PIECE_CTES, trim, zero_pad
from songshelf.site import TERM_FIELDS
from songshelf.sources.assets import metadata_from_table
from songshelf.sources.schemas import ITEM_ATTRIBUTES
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import read_table, read_tables

_LINE = ("row_id", "file_identifier")

_MANIFEST = """
    scans AS (SELECT *, list_filter(string_split(image, '|'), lambda piece: piece <> '') AS names FROM load_sheet),
    named AS (
        SELECT row_id, 0 AS pos, file_identifier, 'pdf' AS kind, pdf_directory AS directory, pdf AS name
        FROM load_sheet WHERE copyright = 'noCopyright' AND pdf <> ''
        UNION ALL
        SELECT row_id, generate_subscripts(names, 1)::INT, file_identifier, 'scan', image_directory, unnest(names)
        FROM scans),
    manifest AS (
        SELECT row_id, pos, file_identifier, kind,
            CASE WHEN name LIKE '/%' OR coalesce(directory, '') = '' THEN name
                 WHEN directory LIKE '%/' THEN directory || name ELSE directory || '/' || name END AS asset_path
        FROM named)"""

_UNPATCHED_ITEMS = """
    unpatched AS (
        SELECT file_identifier, new_id AS item_id, nid AS item_nid
        FROM good ANTI JOIN (FROM entries WHERE kind = 'item_patch' AND http_status = 200) USING (file_identifier)
        WHERE kind = 'item' AND file_identifier IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_identifier ORDER BY seq) = 1),
    children AS (
        SELECT *, CASE kind WHEN 'credit' THEN 'collection_name' ELSE 'collection_item_image' END AS bundle
        FROM good WHERE kind IN ('credit', 'image'))"""


def _link_sql(resource_type: str, target_id: str) -> str:
    return f"json_object('data', json_object('type', '{resource_type}', 'id', {target_id}))"


def _links_sql(resource_type: str, cell: str) -> str:
    links = f"list_transform(string_split({cell}, '|'), lambda id: json_object('id', id, 'type', '{resource_type}'))"
    return f"""CASE WHEN contains({cell}, '|') THEN json_object('data', {links})
                    WHEN {cell} <> '' THEN json_object('data', {links}[1]) END"""


def add_sheet_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the term IDs for each sheet row in the site's terms, falling back to the load log."""
    sheet, terms, log = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "load_log"
    )
    return sheet_ids.add_ids(
        sheet.select(*_LINE), sheet_ids.get_term_ids_by_item(sheet, terms, log)
    )


SHEET_ADD_TERM_IDS_SQL = f"""
    WITH {SHEET_PIECE_CTES}, {LOG_ENTRY_CTES},
    created AS (SELECT taxonomy, name, arg_min(new_id, seq) AS new_id FROM good WHERE kind = 'term' GROUP BY ALL),
    lists AS (
        SELECT file_identifier, field, coalesce(string_agg(coalesce(id, new_id), '|' ORDER BY name, id), '') AS ids
        FROM term_uses LEFT JOIN site_terms USING (taxonomy, name) LEFT JOIN created USING (taxonomy, name)
        GROUP BY ALL)
    SELECT row_id, file_identifier, max(ids) FILTER (field = 'field_publisher') AS field_publisher_id,
        max(ids) FILTER (field = 'field_subjects') AS field_subjects_id,
        max(ids) FILTER (field = 'field_instrumentation_metadata') AS field_instrumentation_metadata_id
    FROM load_sheet LEFT JOIN lists USING (file_identifier) GROUP BY ALL"""


def sheet_add_credit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the IDs of the credit records created for each sheet row's item."""
    sheet, log = read_tables(spark, data_dir, "load_sheet", "load_log")
    return sheet_ids.add_ids(
        sheet.select(*_LINE), sheet_ids.get_credit_ids_by_item(log)
    )


SHEET_ADD_CREDIT_IDS_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    lists AS (
        SELECT file_identifier,
            coalesce(string_agg(nullif(new_id, 'UPLOAD FAILED'), '|' ORDER BY seq), '') AS paragraph_id
        FROM entries WHERE kind = 'credit' GROUP BY ALL)
    SELECT row_id, file_identifier, paragraph_id FROM load_sheet LEFT JOIN lists USING (file_identifier)"""


def sheet_add_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the PDF and image record IDs for each sheet row, with images in page order."""
    sheet, log = read_tables(spark, data_dir, "load_sheet", "load_log")
    return sheet_ids.add_ids(sheet.select(*_LINE), sheet_ids.get_asset_ids_by_item(log))


SHEET_ADD_ASSET_IDS_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    lists AS (
        SELECT file_identifier, coalesce(string_agg(id, '|' ORDER BY seq) FILTER (kind = 'pdf'), '') AS pdf_id,
            coalesce(string_agg(id, '|' ORDER BY coalesce(page, seq)) FILTER (kind = 'image'), '') AS image_id
        FROM (SELECT *, CASE WHEN seq = min(seq) FILTER (kind = 'image' AND id IS NOT NULL) OVER f
                             THEN min(seq) FILTER (kind = 'scan' AND filename IS NOT NULL) OVER f END AS page
              FROM (SELECT *, nullif(new_id, 'UPLOAD FAILED') AS id FROM entries WHERE kind IN ('pdf', 'scan', 'image'))
              WINDOW f AS (PARTITION BY file_identifier, filename))
        GROUP BY ALL)
    SELECT row_id, file_identifier, pdf_id, image_id FROM load_sheet LEFT JOIN lists USING (file_identifier)"""


def load_ready_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sheet with term, credit, PDF and image IDs, for cataloger review before items are created."""
    sheet, terms, log = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "load_log"
    )
    return sheet_ids.build_load_ready_sheet(sheet, terms, log).drop("received_at")


LOAD_READY_SHEET_SQL = f"""
    SELECT s.* EXCLUDE (received_at), field_publisher_id, field_subjects_id, field_instrumentation_metadata_id,
        paragraph_id, pdf_id, image_id
    FROM load_sheet s JOIN ({SHEET_ADD_TERM_IDS_SQL}) USING (row_id)
        JOIN ({SHEET_ADD_CREDIT_IDS_SQL}) USING (row_id) JOIN ({SHEET_ADD_ASSET_IDS_SQL}) USING (row_id)"""


def create_term_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a create request for each sheet term missing from both the site and the load log."""
    sheet, terms, log = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "load_log"
    )
    return requests.build_term_requests(pending.get_term_mentions(sheet, terms, log))


CREATE_TERM_REQUESTS_SQL = f"""
    WITH {SHEET_PIECE_CTES}, {LOG_ENTRY_CTES}
    SELECT taxonomy, name, 'POST' AS method, 'jsonapi/taxonomy_term/' || taxonomy AS path,
        json_object('data', json_object('type', 'taxonomy_term--' || taxonomy,
            'attributes', json_object('name', name, 'status', true)))::VARCHAR AS body
    FROM (SELECT taxonomy, name FROM term_uses
          EXCEPT SELECT taxonomy, name FROM site_terms
          EXCEPT SELECT taxonomy, name FROM good WHERE kind = 'term')"""


def create_person_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a create request for each credited name missing from both the site and the load log."""
    sheet, people, log = read_tables(
        spark, data_dir, "load_sheet", "site_people", "load_log"
    )
    return requests.build_person_requests(pending.get_name_mentions(sheet, people, log))


CREATE_PERSON_REQUESTS_SQL = f"""
    WITH {SHEET_PIECE_CTES}, {LOG_ENTRY_CTES}
    SELECT title, 'POST' AS method, 'jsonapi/node/collection_names/' AS path,
        json_object('data', json_object('type', 'node--collection_names',
            'attributes', json_object('title', title, 'status', true)))::VARCHAR AS body
    FROM (SELECT title FROM name_uses
          EXCEPT SELECT {trim("title")} FROM site_people
          EXCEPT SELECT name FROM good WHERE kind = 'person')"""


def build_credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item-role-person credits in the sheet that have a person ID, including those already created."""
    return pending.get_all_credits(
        *read_tables(
            spark, data_dir, "load_sheet", "site_people", "site_terms", "load_log"
        )
    )


CREDIT_ROWS_SQL = f"""
    WITH {SHEET_PIECE_CTES}, {LOG_ENTRY_CTES},
    created AS (SELECT name, arg_min(new_id, seq) AS new_id FROM good WHERE kind = 'person' GROUP BY ALL)
    SELECT file_identifier, role, u.title, coalesce(p.id, c.new_id) AS person_id, t.id AS role_id
    FROM name_uses u LEFT JOIN site_people p ON {trim("p.title")} = u.title LEFT JOIN created c ON c.name = u.title
        LEFT JOIN site_terms t ON t.taxonomy = 'creator_r' AND t.name = role
    WHERE person_id IS NOT NULL"""


def create_credit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a create request for each item-role-person credit not yet logged as created."""
    tables = read_tables(
        spark, data_dir, "load_sheet", "site_people", "site_terms", "load_log"
    )
    return requests.build_credit_requests(pending.credits(*tables))


CREATE_CREDIT_REQUESTS_SQL = f"""
    WITH {LOG_ENTRY_CTES}
    SELECT *, 'POST' AS method, 'jsonapi/paragraph/collection_name/' AS path,
        json_object('data', json_object('type', 'paragraph--collection_name',
            'attributes', json_object(
                'langcode', 'en', 'status', true, 'parent_type', 'node', 'parent_field_name', 'field_people'),
            'relationships', json_object(
                'paragraph_type', {_link_sql("paragraphs_type--paragraphs_type", "'credit-type'")},
                'field_name', {_link_sql("node--collection_names", "person_id")},
                'field_roles', {_link_sql("taxonomy_term--creator_r", "role_id")})))::VARCHAR AS body
    FROM ({CREDIT_ROWS_SQL}) ANTI JOIN (FROM good WHERE kind = 'credit') USING (file_identifier, person_id, role_id)"""


def upload_asset_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pending upload requests for each sheet row: its PDF if copyright-free, then its scans in page order."""
    sheet, log, staged = read_tables(
        spark, data_dir, "load_sheet", "load_log", "staged_assets"
    )
    return assets.with_staged_sizes(
        requests.build_upload_requests(pending.get_uploads(sheet, log)),
        metadata_from_table(staged),
    )


UPLOAD_ASSET_REQUESTS_SQL = f"""
    WITH {LOG_ENTRY_CTES}, {_MANIFEST}
    SELECT m.*, 'POST' AS method,
        CASE m.kind WHEN 'pdf' THEN 'jsonapi/node/collection_item/field_pdf'
                    ELSE 'jsonapi/paragraph/collection_item_image/field_item_image' END AS path,
        'file; filename="' || asset_path || '"' AS content_disposition, octet_length(content) AS byte_count
    FROM manifest m LEFT JOIN staged_assets USING (asset_path)
        ANTI JOIN good g ON g.kind = m.kind AND g.file_identifier = m.file_identifier AND g.filename = m.asset_path
    WHERE m.file_identifier IS NOT NULL"""


def read_staged_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, checksum and validation status of each scan and PDF referenced by the sheet."""
    sheet, staged = read_tables(spark, data_dir, "load_sheet", "staged_assets")
    return assets.check_assets(
        assets.build_asset_manifest(sheet), metadata_from_table(staged)
    )


READ_STAGED_ASSETS_SQL = f"""
    WITH {_MANIFEST}
    SELECT DISTINCT kind, asset_path, octet_length(content) AS byte_count, sha256(content) AS sha256,
        CASE WHEN content IS NULL THEN 'absent' WHEN byte_count = 0 THEN 'empty'
             WHEN starts_with(hex(content), CASE kind WHEN 'scan' THEN 'FFD8FF' ELSE hex('%PDF-') END) THEN 'ok'
             ELSE 'wrong_format' END AS status
    FROM manifest LEFT JOIN staged_assets USING (asset_path)"""


def create_image_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request to create an image record for each uploaded scan that lacks one."""
    return requests.build_image_requests(
        pending.scans(read_table(spark, data_dir, "load_log"))
    )


CREATE_IMAGE_REQUESTS_SQL = f"""
    WITH {LOG_ENTRY_CTES}
    SELECT seq, file_identifier, filename, new_id AS file_id, 'POST' AS method,
        'jsonapi/paragraph/collection_item_image' AS path,
        json_object('data', json_object('type', 'paragraph--collection_item_image',
            'attributes', json_object(
                'parent_type', 'node', 'parent_field_name', 'field_images', 'field_restricted', false),
            'relationships', json_object(
                'field_item_image', json_object('data', json_object(
                    'type', 'file--file', 'id', new_id, 'meta', json_object('alt', NULL, 'title', NULL))),
                'field_content_type', {_link_sql("taxonomy_term--c", "'default-content'")},
                'paragraph_type', {_link_sql("paragraphs_type--paragraphs_type", "'image-type'")})))::VARCHAR AS body
    FROM good s ANTI JOIN (SELECT file_id AS shown FROM good WHERE kind = 'image') ON shown = s.new_id
    WHERE kind = 'scan'"""


def create_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a create request, with all attributes and relationships, for each sheet row that has no item yet."""
    sheet, terms, log = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "load_log"
    )
    return requests.build_item_requests(
        sheet_ids.with_linked_ids(sheet, terms, log).filter("NOT created")
    )


CREATE_ITEM_REQUESTS_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    open_rows AS (
        SELECT * REPLACE ({zero_pad(trim("nullif(field_box, '')"))} AS field_box,
                          {zero_pad(trim("nullif(field_item_id, '')"))} AS field_item_id),
            try_cast({trim("field_publish_date_year")} AS DOUBLE) AS year
        FROM ({LOAD_READY_SHEET_SQL}) ANTI JOIN (FROM good WHERE kind = 'item') USING (file_identifier)
        WHERE file_identifier IS NOT NULL)
    SELECT row_id, file_identifier, field_box, field_item_id, field_publisher_id, field_subjects_id,
        field_instrumentation_metadata_id, pdf_id, 'POST' AS method, 'jsonapi/node/collection_item/' AS path,
        json_merge_patch('{{}}', json_object('data', json_object('type', 'node--collection_item',
            'attributes', json_object('langcode', 'en', 'status', true,
                {", ".join(f"'{name}', nullif({name}, '')" for name in ITEM_ATTRIBUTES[:-1])},
                'field_publish_date_year', CASE WHEN year = try_cast(year AS BIGINT) THEN to_json(year::BIGINT)
                                                WHEN isfinite(year) THEN to_json(year) END),
            'relationships', json_object(
                'node_type', {_link_sql("node_type--node_type", "'item-type'")},
                'field_pdf', {_links_sql("file--file", "pdf_id")},
                'field_publisher', {_links_sql("taxonomy_term--publishers", "field_publisher_id")},
                'field_subjects', {_links_sql("taxonomy_term--subjects", "field_subjects_id")},
                'field_instrumentation_metadata',
                {_links_sql("taxonomy_term--instrumentation_metadata", "field_instrumentation_metadata_id")}
        ))))::VARCHAR AS body
    FROM open_rows"""


def plan_raw_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each raw row, map it to item attributes, and add its term IDs, status and (if ready) request body."""
    raw, terms, log = read_tables(
        spark, data_dir, "raw_sheet", "site_terms", "load_log"
    )
    sheet = planning.map_attributes(clean_sheet(raw)).select(
        *_LINE, *ITEM_ATTRIBUTES, *TERM_FIELDS
    )
    return planning.plan_items(materialize(sheet), terms, log).drop("method", "path")


PLAN_RAW_SHEET_LOAD_SQL = f"""
    WITH load_sheet AS MATERIALIZED (
        SELECT c.* REPLACE (field_publish_date_year::VARCHAR AS field_publish_date_year), dc_title AS title,
            received_at, field_item_author, field_publish_date_text, field_publisher, field_subjects,
            NULL::VARCHAR AS field_artist, NULL::VARCHAR AS field_form_of_composition
        FROM ({CLEAN_CATALOG_SHEET_SQL}) c JOIN raw_sheet USING (row_id)),
    {SHEET_PIECE_CTES},
    waiting AS (
        SELECT file_identifier, count(*) AS unknown_terms
        FROM term_uses JOIN ({CREATE_TERM_REQUESTS_SQL}) USING (taxonomy, name) GROUP BY ALL),
    open_items AS (SELECT row_id, body AS request FROM ({CREATE_ITEM_REQUESTS_SQL}))
    SELECT row_id, file_identifier,
        CASE WHEN request IS NULL THEN 'created' WHEN coalesce({trim("title")}, '') = '' THEN 'no_title'
             WHEN unknown_terms > 0 THEN 'waiting' ELSE 'ready' END AS status,
        title, field_full_title, field_publisher_id, field_subjects_id, field_instrumentation_metadata_id,
        coalesce(unknown_terms, 0) AS open_terms,
        CASE status WHEN 'ready' THEN array_to_string(list_sort(json_keys(request, '$.data.attributes')), '|')
        END AS attribute_names,
        CASE status WHEN 'ready' THEN request END AS body
    FROM load_sheet JOIN ({SHEET_ADD_TERM_IDS_SQL}) USING (row_id, file_identifier)
        LEFT JOIN waiting USING (file_identifier) LEFT JOIN open_items USING (row_id)"""


def roll_back_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a delete request for each record created by the load that the sheet no longer references."""
    return undoing.plan_rollback(
        *read_tables(spark, data_dir, "load_sheet", "load_log")
    )


ROLL_BACK_DROPPED_ROWS_SQL = f"""
    WITH {SHEET_PIECE_CTES}, {LOG_ENTRY_CTES},
    keyed AS (
        SELECT *, file_identifier IS NOT NULL
            AND NOT EXISTS (FROM load_sheet s WHERE s.file_identifier = g.file_identifier) AS dropped
        FROM good g),
    assessed AS (
        SELECT *, CASE WHEN kind IN ('item', 'credit', 'image', 'pdf', 'scan') THEN dropped
            WHEN kind = 'term' THEN taxonomy || name IS NOT NULL
                AND NOT EXISTS (FROM term_uses u WHERE u.taxonomy = e.taxonomy AND u.name = e.name)
            WHEN kind = 'person' THEN name IS NOT NULL AND NOT EXISTS (FROM name_uses WHERE title = e.name)
                AND NOT EXISTS (FROM keyed c WHERE c.kind = 'credit' AND NOT c.dropped AND c.person_id = e.new_id)
            ELSE false END AS left_over
        FROM keyed e)
    SELECT new_id AS record_id, seq, kind, file_identifier, name,
        CASE WHEN kind = 'item' THEN 1 WHEN kind IN ('credit', 'image') THEN 2 ELSE 3 END AS phase, 'DELETE' AS method,
        'jsonapi/' || CASE kind WHEN 'item' THEN 'node/collection_item' WHEN 'credit' THEN 'paragraph/collection_name'
            WHEN 'image' THEN 'paragraph/collection_item_image' WHEN 'term' THEN 'taxonomy_term/' || taxonomy
            WHEN 'person' THEN 'node/collection_names' ELSE 'file/file' END || '/' || new_id AS path
    FROM assessed WINDOW record AS (PARTITION BY new_id)
    QUALIFY bool_and(left_over) OVER record AND seq = min(seq) OVER record"""


def patch_child_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build PATCH requests that set the parent node ID on each unpatched item's credit and image records."""
    return requests.build_child_patches(
        pending.get_unattached_children(read_table(spark, data_dir, "load_log"))
    )


PATCH_CHILD_PARENTS_SQL = f"""
    WITH {LOG_ENTRY_CTES}, {_UNPATCHED_ITEMS}
    SELECT seq, file_identifier, kind, new_id AS child_id, item_nid AS parent_id, 'PATCH' AS method,
        'jsonapi/paragraph/' || bundle || '/' || new_id AS path,
        json_object('data', json_object('type', 'paragraph--' || bundle, 'id', new_id,
            'attributes', json_object('parent_id', item_nid)))::VARCHAR AS body
    FROM children JOIN unpatched USING (file_identifier)"""


def patch_item_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a PATCH request that sets the ordered credit and image links on each unpatched item."""
    log = read_table(spark, data_dir, "load_log")
    return requests.build_item_patches(
        pending.get_unpatched_items(log), pending.get_unattached_children(log)
    )


PATCH_ITEM_CHILDREN_SQL = f"""
    WITH {LOG_ENTRY_CTES}, {_UNPATCHED_ITEMS},
    first_tries AS (SELECT file_identifier, filename, min(seq) AS page FROM entries WHERE kind = 'scan' GROUP BY ALL),
    links AS (
        SELECT *, concat(new_id, ':', revision_id) AS label, json_object('type', 'paragraph--' || bundle, 'id', new_id,
            'meta', json_object('target_revision_id', revision_id)) AS link,
            CASE WHEN seq = min(seq) OVER (PARTITION BY file_identifier, kind, filename)
                 THEN coalesce(page, seq) ELSE seq END AS place
        FROM children LEFT JOIN first_tries USING (file_identifier, filename))
    SELECT file_identifier, item_id,
        coalesce(string_agg(label, '|' ORDER BY seq) FILTER (kind = 'credit'), '') AS field_people,
        coalesce(string_agg(label, '|' ORDER BY place) FILTER (kind = 'image'), '') AS field_images,
        'PATCH' AS method, 'jsonapi/node/collection_item/' || item_id AS path,
        json_object('data', json_object('type', 'node--collection_item', 'id', item_id,
            'attributes', json_object('revision_translation_affected', true),
            'relationships', json_object(
                'field_people', json_object('data', coalesce(list(link ORDER BY seq) FILTER (kind = 'credit'), [])),
                'field_images', json_object('data', coalesce(list(link ORDER BY place) FILTER (kind = 'image'), []))
        )))::VARCHAR AS body
    FROM unpatched LEFT JOIN links USING (file_identifier) GROUP BY file_identifier, item_id"""


def resume_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pending work and the phase to resume from for each item in an interrupted load."""
    sheet, terms, people, log = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "site_people", "load_log"
    )
    return resuming.summarize_load_progress(
        sheet,
        resuming.get_pending_work(
            sheet, terms, people, resuming.get_completed_work(log)
        ),
    )


RESUME_BATCH_LOAD_SQL = f"""
    WITH {SHEET_PIECE_CTES},
    waiting AS (
        SELECT file_identifier, 'term' AS what FROM term_uses JOIN ({CREATE_TERM_REQUESTS_SQL}) USING (taxonomy, name)
        UNION ALL SELECT file_identifier, 'person'
            FROM (SELECT DISTINCT file_identifier, title FROM name_uses)
            JOIN ({CREATE_PERSON_REQUESTS_SQL}) USING (title)
        UNION ALL SELECT file_identifier, 'upload' FROM ({UPLOAD_ASSET_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'credit' FROM ({CREATE_CREDIT_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'image' FROM ({CREATE_IMAGE_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'item' FROM ({CREATE_ITEM_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'patch' FROM ({PATCH_ITEM_CHILDREN_SQL}))
    SELECT file_identifier, count(*) FILTER (what = 'term') AS open_terms,
        count(*) FILTER (what = 'person') AS open_people, count(*) FILTER (what = 'upload') AS open_uploads,
        count(*) FILTER (what = 'credit') AS open_credits, count(*) FILTER (what = 'image') AS open_images,
        count(*) FILTER (what = 'item') AS open_items, count(*) FILTER (what = 'patch') AS open_patches,
        CASE WHEN open_terms + open_people + open_uploads > 0 THEN 1 WHEN open_credits + open_images > 0 THEN 2
             WHEN open_items > 0 THEN 3 WHEN open_patches > 0 THEN 4 END AS next_phase
    FROM (SELECT DISTINCT file_identifier FROM load_sheet WHERE file_identifier IS NOT NULL)
        LEFT JOIN waiting USING (file_identifier)
    GROUP BY file_identifier"""


def next_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct requests that are ready to send for an interrupted load, with their phase and step."""
    sheet, terms, people, log = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "site_people", "load_log"
    )
    completed = resuming.get_completed_work(log)
    changes = resuming.build_next_changes(
        sheet,
        terms,
        completed,
        materialize(resuming.get_pending_work(sheet, terms, people, completed)),
    )
    return changes.select(
        "phase", "step", "kind", "file_identifier", "filename", "method", "path", "body"
    )


NEXT_LOAD_REQUESTS_SQL = f"""
    WITH later AS (
        SELECT 2 AS phase, 1 AS step, 'credit' AS kind, * EXCLUDE (role) FROM ({CREATE_CREDIT_REQUESTS_SQL})
        UNION BY NAME SELECT 2 AS phase, 1 AS step, 'image' AS kind, * EXCLUDE (seq) FROM ({CREATE_IMAGE_REQUESTS_SQL})
        UNION BY NAME SELECT 3 AS phase, 1 AS step, 'item' AS kind, * EXCLUDE (row_id) FROM ({CREATE_ITEM_REQUESTS_SQL})
        UNION BY NAME SELECT 4 AS phase, 1 AS step, 'child_patch' AS kind, * EXCLUDE (seq, kind)
            FROM ({PATCH_CHILD_PARENTS_SQL})
        UNION BY NAME SELECT 4 AS phase, 2 AS step, 'item_patch' AS kind, * FROM ({PATCH_ITEM_CHILDREN_SQL}))
    SELECT phase, step, kind, file_identifier, filename, method, path, body
    FROM (SELECT 1 AS phase, 1 AS step, 'term' AS kind, * FROM ({CREATE_TERM_REQUESTS_SQL})
          UNION BY NAME SELECT 1 AS phase, 1 AS step, 'person' AS kind, * FROM ({CREATE_PERSON_REQUESTS_SQL})
          UNION BY NAME SELECT 1 AS phase, 1 AS step, asset_path AS filename, * EXCLUDE (row_id, pos)
              FROM ({UPLOAD_ASSET_REQUESTS_SQL})
          UNION BY NAME SELECT * FROM later
              SEMI JOIN (SELECT *, next_phase AS phase FROM ({RESUME_BATCH_LOAD_SQL}))
              USING (file_identifier, phase))"""


def build_item_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item was created and whether its attached and created child record counts match."""
    return build_item_report(read_table(spark, data_dir, "load_log"))


ITEM_LOAD_REPORT_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    items AS (
        FROM good WHERE kind = 'item' QUALIFY row_number() OVER (PARTITION BY file_identifier ORDER BY seq) = 1),
    patches AS (
        SELECT file_identifier, seq AS patch_seq, CASE WHEN json_valid(reply) THEN reply END::JSON AS doc,
            json_extract(doc, '$.data.relationships.field_people.data') AS credits,
            json_extract(doc, '$.data.relationships.field_images.data') AS images
        FROM entries WHERE kind = 'item_patch' AND http_status = 200
        QUALIFY row_number() OVER (PARTITION BY file_identifier ORDER BY seq DESC) = 1),
    made AS (
        SELECT file_identifier, count(*) FILTER (kind = 'credit') AS credit_count,
            count(*) FILTER (kind = 'image') AS image_count
        FROM good GROUP BY ALL)
    SELECT file_identifier, new_id AS item_id, nid AS item_nid, coalesce(credit_count, 0) AS total_credits,
        coalesce(image_count, 0) AS total_images,
        CASE WHEN json_type(credits) = 'ARRAY' THEN json_array_length(credits)::BIGINT END AS patched_credits,
        CASE WHEN json_type(images) = 'ARRAY' THEN json_array_length(images)::BIGINT END AS patched_images,
        CASE WHEN item_id IS NULL THEN 'not_created' WHEN patch_seq IS NULL THEN 'not_patched'
             WHEN patched_credits = total_credits AND patched_images = total_images THEN 'complete'
             ELSE 'mismatch' END AS status
    FROM (SELECT DISTINCT file_identifier FROM entries WHERE kind = 'item' AND file_identifier IS NOT NULL)
        LEFT JOIN items USING (file_identifier) LEFT JOIN patches USING (file_identifier)
        LEFT JOIN made USING (file_identifier)"""


def load_outcome_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each load request, with error messages parsed from the API response."""
    return outcomes(read_table(spark, data_dir, "load_log"))


LOAD_OUTCOME_LOG_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    decoded AS (
        SELECT *, json_extract(CASE WHEN json_valid(reply) THEN reply END, '$.errors[*]') AS errors FROM entries)
    SELECT seq, kind, file_identifier, nullif(new_id, 'UPLOAD FAILED') AS result_id,
        CASE WHEN kind = 'item_patch' AND http_status = 200 OR kind <> 'item_patch' AND result_id IS NOT NULL THEN 'ok'
             WHEN reply IS NULL THEN 'no_reply' WHEN len(errors) > 0 THEN 'rejected' ELSE 'unreadable' END AS outcome,
        CASE WHEN outcome = 'rejected' THEN len(errors) ELSE 0 END AS error_count,
        CASE WHEN outcome = 'rejected' THEN coalesce(list_aggregate(
            list_transform(errors, lambda e: json_extract_string(e, '$.detail')), 'string_agg', '|'), '')
        END AS error_details
    FROM decoded"""
