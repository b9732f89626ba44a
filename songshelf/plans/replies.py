"""Queries over a change set and the API responses that a sender recorded for it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.functions.lists import join_cell
from songshelf.operators.catalog import confirming
from songshelf.operators.export.snapshot import SUMMARY_COLUMNS_BY_TABLE
from songshelf.operators.load import replies, resending
from songshelf.plans.sql_parts import (
    SITE_TABLE_CTES,
    child_ids,
    join_non_null,
    link_ids,
)
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import read_table, read_tables

_ANSWERS = """
    requests AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS sent FROM change_set),
    answers AS (
        SELECT *, CASE WHEN json_valid(reply) THEN CASE json_type(reply) WHEN 'OBJECT' THEN reply END END::JSON AS doc,
            CASE WHEN http_status BETWEEN 200 AND 299 AND (doc->>'$.data.id') IS NOT NULL
                 THEN json_extract(doc, '$.data') END AS record,
            CASE method WHEN 'DELETE' THEN coalesce(http_status = 204, false) ELSE record IS NOT NULL END AS ok
        FROM (SELECT DISTINCT * FROM replies) JOIN requests USING (request_id))"""

_CHILDREN = """
    children AS (
        SELECT r.file_identifier, r.target_id, min(request_id) AS place,
            arg_min(r.resource_type, request_id) = 'paragraph--collection_name' AS is_credit,
            CASE WHEN count(seq) = 0 THEN 'unanswered' WHEN NOT bool_or(ok) THEN 'failed'
                 WHEN arg_max(coalesce((record->>'$.attributes.parent_id') = (r.sent->>'$.data.attributes.parent_id'),
                                       false), seq) FILTER (ok) THEN 'patched'
                 ELSE 'wrong_parent' END AS result
        FROM requests r LEFT JOIN answers USING (request_id)
        WHERE r.kind = 'child_patch' AND r.file_identifier IS NOT NULL AND r.target_id IS NOT NULL GROUP BY ALL)"""

_STEPS = """
    steps AS (
        SELECT *, max(seq) FILTER (method = 'DELETE') OVER (PARTITION BY table_name, id) AS deleted_at
        FROM (SELECT *, CASE method WHEN 'DELETE' THEN target_id ELSE record->>'$.id' END AS id
              FROM answers JOIN site_tables ON starts_with(resource_type || ' ', type_prefix) WHERE ok)
        WHERE id IS NOT NULL)"""


def _read_requests_and_replies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "change_set", "replies")


def _read_request_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    change_set, responses = _read_requests_and_replies(spark, data_dir)
    return change_set, replies.get_request_states(change_set, responses)


def log_sender_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build load log entries from the responses, including the IDs generated by the site."""
    return replies.build_log_entries(*_read_requests_and_replies(spark, data_dir))


LOG_SENDER_REPLIES_SQL = f"""
    WITH {_ANSWERS}
    SELECT seq, logged_at, kind, file_identifier, taxonomy, name, person_id, role_id, filename, file_id,
        CASE WHEN kind IN ('pdf', 'scan', 'image', 'replacement') AND doc IS NULL THEN 'UPLOAD FAILED'
             WHEN method = 'POST' THEN record->>'$.id' END AS new_id,
        CASE WHEN kind = 'item' THEN try_cast(record->>'$.attributes.nid' AS BIGINT) END AS nid,
        CASE WHEN kind IN ('credit', 'image', 'child_patch')
             THEN try_cast(record->>'$.attributes.revision_id' AS BIGINT) END AS revision_id,
        http_status, reply, request_id, target_id, ok, record->>'$.links.self.href' AS link
    FROM answers"""


def child_patch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per item, whether each credit and image patch set the item as the parent."""
    return replies.build_child_patch_report(
        replies.get_child_patch_results(*_read_request_states(spark, data_dir))
    )


CHILD_PATCH_REPORT_SQL = f"""
    WITH {_ANSWERS}, {_CHILDREN}
    SELECT file_identifier, count(*) FILTER (is_credit) AS total_credits,
        count(*) FILTER (NOT is_credit) AS total_images,
        coalesce(string_agg(label, '|' ORDER BY place) FILTER (is_credit), '') AS credit_patches,
        coalesce(string_agg(label, '|' ORDER BY place) FILTER (NOT is_credit), '') AS image_patches,
        count(*) FILTER (result <> 'patched') AS open_children
    FROM (SELECT *, target_id || ':' || result AS label FROM children) GROUP BY ALL"""


def verify_subject_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject patch with its response and report missing, duplicate or extra subjects."""
    return replies.verify_subject_patches(*_read_request_states(spark, data_dir))


def _subject_ids_sql(json_column: str) -> str:
    path = "$.data.relationships.field_subjects.data"
    return f"""CASE WHEN json_type({json_column}, '{path}') = 'ARRAY'
        THEN list_filter(json_extract_string({json_column}, '{path}[*].id'), lambda id: id IS NOT NULL) END"""


VERIFY_SUBJECT_PATCHES_SQL = f"""
    WITH {_ANSWERS},
    decisive AS (
        SELECT request_id, seq, doc, CASE WHEN ok THEN {_subject_ids_sql("doc")} END AS got FROM answers
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ok DESC, seq DESC) = 1),
    compared AS (
        SELECT *, list_sort(list_distinct({_subject_ids_sql("sent")})) AS asked,
            list_filter(asked, lambda id: NOT list_contains(got, id)) AS lost,
            list_sort(list_distinct(list_filter(got, lambda id: NOT list_contains(asked, id)))) AS extra
        FROM requests LEFT JOIN decisive USING (request_id) WHERE kind = 'item_edit')
    SELECT request_id, target_id AS item_id,
        CASE WHEN seq IS NULL THEN 'unanswered' WHEN got IS NULL THEN 'failed'
             WHEN list_sort(got) = asked THEN 'confirmed' ELSE 'mismatch' END AS status,
        len(asked) AS sent_count, len(got) AS new_subjects_count, len(list_distinct(got)) AS distinct_subjects_count,
        CASE WHEN got IS NOT NULL THEN coalesce({join_non_null("lost")}, '') END AS lost_ids,
        CASE WHEN got IS NOT NULL THEN coalesce({join_non_null("extra")}, '') END AS extra_ids,
        CASE WHEN status = 'failed' THEN doc->>'$.errors[#-1].detail' END AS error
    FROM compared WHERE asked IS NOT NULL"""


def resume_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending requests with the reason each is pending and its next action: resend, wait, drop or repair."""
    return resending.report_pending_requests(
        *_read_requests_and_replies(spark, data_dir)
    )


RESUME_CHANGE_SET_SQL = f"""
    WITH {_ANSWERS}, {_CHILDREN},
    tried AS (
        SELECT request_id, count(*) AS n, arg_max([http_status], seq)[1] AS last_status, bool_or(ok) AS any_ok,
            bool_or(method = 'DELETE' AND http_status = 404) AS absent
        FROM answers GROUP BY ALL),
    assessed AS (
        SELECT r.*, n, last_status, any_ok,
            coalesce(result = 'patched', status = 'confirmed', any_ok OR absent, false) AS done,
            list_transform(['attributes', 'relationships'],
                lambda part: list_sort(coalesce(json_keys(sent, '$.data.' || part), []))) AS names
        FROM requests r LEFT JOIN tried USING (request_id) LEFT JOIN ({VERIFY_SUBJECT_PATCHES_SQL}) USING (request_id)
            LEFT JOIN (SELECT *, 'child_patch' AS kind FROM children) USING (kind, file_identifier, target_id)),
    unfinished AS (
        SELECT *, CASE WHEN body IS NOT NULL AND json_type(sent) IS DISTINCT FROM 'OBJECT' THEN 'repair'
            WHEN method = 'PATCH' AND EXISTS (
                FROM assessed d WHERE d.done AND d.request_id > a.request_id AND d.target_id = a.target_id
                    AND (d.method = 'DELETE' OR d.method = 'PATCH' AND d.names = a.names)) THEN 'outdated' END AS fate
        FROM assessed a WHERE NOT done)
    SELECT request_id, kind, phase, file_identifier, coalesce(n, 0) AS tries, last_status,
        CASE WHEN n IS NULL THEN 'unanswered' WHEN any_ok THEN 'not_applied' ELSE 'failed' END AS reason,
        CASE WHEN fate IS NOT NULL THEN fate
             WHEN EXISTS (FROM unfinished e WHERE e.file_identifier = u.file_identifier AND e.phase < u.phase
                          AND e.fate IS DISTINCT FROM 'outdated') THEN 'wait' ELSE 'send' END AS action
    FROM unfinished u"""


def delete_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build DELETE requests for duplicates created by retried POSTs, skipping records that any request references."""
    return resending.plan_duplicate_deletes(
        *_read_requests_and_replies(spark, data_dir)
    )


DELETE_TWICE_MADE_RECORDS_SQL = f"""
    WITH {_ANSWERS},
    in_use AS (
        SELECT target_id AS id FROM requests WHERE method = 'PATCH'
        UNION SELECT unnest({link_ids("data")})
        FROM (SELECT unnest(json_extract(sent, '$.data.relationships.*.data')) AS data FROM requests)),
    made AS (
        SELECT *, record->>'$.id' AS record_id FROM answers WHERE ok AND method = 'POST'
        QUALIFY seq = min(seq) OVER (PARTITION BY record->>'$.id')),
    copies AS (
        SELECT *, EXISTS (FROM in_use WHERE id = record_id) AS used
        FROM made ANTI JOIN (SELECT target_id AS gone FROM answers WHERE ok AND method = 'DELETE') ON gone = record_id)
    SELECT record_id, seq, first(record_id) OVER (PARTITION BY request_id ORDER BY used DESC, seq) AS kept_id,
        request_id, kind, file_identifier,
        CASE WHEN kind = 'item' THEN 1 WHEN kind IN ('credit', 'image') THEN 2 ELSE 3 END AS phase, 'DELETE' AS method,
        'jsonapi/' || replace(resource_type, '--', '/') || '/' || record_id AS path
    FROM copies QUALIFY NOT used AND record_id <> kept_id"""


def list_reply_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed record's watermarks: the ``seq`` of its latest response, delete and update to each field."""
    changes = confirming.get_confirmed_changes(
        confirming.aggregate_responses(*_read_requests_and_replies(spark, data_dir))
    )
    field_seqs = F.transform(
        F.sort_array(F.map_entries("set_at")),
        lambda kv: F.concat_ws(":", kv.key, kv.value),
    )
    return changes.select(
        "table_name", "id", "seq", "deleted_at", join_cell(field_seqs).alias("set_at")
    )


LIST_REPLY_MARKS_SQL = f"""
    WITH {_ANSWERS}, {SITE_TABLE_CTES}, {_STEPS},
    origins AS (
        SELECT table_name, id, member, max(seq) AS set_by
        FROM (SELECT *, part || '.' || unnest(json_keys(record, '$.' || part)) AS member
              FROM (SELECT *, unnest(['attributes', 'relationships']) AS part FROM steps)
              WHERE deleted_at IS NULL OR seq > deleted_at)
        GROUP BY ALL),
    cells AS (
        SELECT table_name, id, string_agg(member || ':' || set_by, '|' ORDER BY member) AS cell
        FROM origins GROUP BY ALL)
    SELECT table_name, id, max(seq) AS seq, deleted_at, coalesce(cell, '') AS set_at
    FROM steps LEFT JOIN cells USING (table_name, id) GROUP BY ALL"""


def apply_replies_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge action and the old and new links for each record with a change confirmed by the site."""
    tables = {
        name: read_table(spark, data_dir, name) for name in SUMMARY_COLUMNS_BY_TABLE
    }
    aggregated_responses = materialize(
        confirming.aggregate_responses(*_read_requests_and_replies(spark, data_dir))
    )
    return confirming.describe_changes(
        tables, confirming.get_confirmed_changes(aggregated_responses)
    )


APPLY_REPLIES_TO_CATALOG_SQL = f"""
    WITH {_ANSWERS}, {SITE_TABLE_CTES}, {_STEPS},
    concerned AS (
        SELECT table_name, id, max(seq) AS last_seq, max(deleted_at) AS reset_at FROM steps GROUP BY ALL),
    stored(table_name, id, old_number, old_label, fields) AS (
        SELECT 'site_items', id, nid, title, MAP {{
            'field_pdf': [field_pdf], 'field_publisher': [field_publisher], 'field_subjects': field_subjects,
            'field_instrumentation_metadata': field_instrumentation_metadata, 'field_duplicates': field_duplicates,
            'field_composition_metadata': field_composition_metadata,
            'field_people': {child_ids("field_people")}, 'field_images': {child_ids("field_images")}}} FROM site_items
        UNION ALL SELECT 'site_credits', id, revision_id, parent_id,
            MAP {{'field_name': [field_name], 'field_roles': field_roles}} FROM site_credits
        UNION ALL SELECT 'site_images', id, revision_id, parent_id,
            MAP {{'field_item_image': [field_item_image.id], 'field_content_type': [field_content_type]}}
            FROM site_images
        UNION ALL SELECT 'site_files', id, fid, filename, NULL FROM site_files
        UNION ALL SELECT 'site_people', id, nid, title, NULL FROM site_people
        UNION ALL SELECT 'site_terms', id, tid, name, MAP {{'parent': parent}} FROM site_terms),
    live AS (FROM steps WHERE deleted_at IS NULL OR seq > deleted_at),
    old_lists AS (
        SELECT table_name, id, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS ids FROM stored),
    new_lists AS (
        SELECT table_name, id, field, {link_ids("data")} AS ids
        FROM (SELECT *, json_extract(record, '$.relationships.' || field || '.data') AS data
              FROM (SELECT *, unnest(link_names) AS field FROM live)
              WHERE json_exists(record, '$.relationships.' || field))
        QUALIFY row_number() OVER (PARTITION BY table_name, id, field ORDER BY seq DESC) = 1),
    lists AS (
        SELECT *, true AS is_old FROM old_lists UNION ALL SELECT *, false FROM new_lists
        UNION ALL SELECT *, false FROM old_lists ANTI JOIN new_lists USING (table_name, id, field)
            SEMI JOIN (FROM concerned WHERE reset_at IS NULL) USING (table_name, id)),
    cells AS (
        SELECT table_name, id, string_agg(link, '|' ORDER BY field, place) FILTER (is_old) AS old_cell,
            string_agg(link, '|' ORDER BY field, place) FILTER (NOT is_old) AS new_cell
        FROM (SELECT *, field || '=' || unnest(ids) AS link, generate_subscripts(ids, 1) AS place FROM lists)
        GROUP BY ALL),
    told AS (
        SELECT table_name, id,
            arg_max([json_extract_string(record, '$.attributes.' || number_name)], seq)
                FILTER (json_exists(record, '$.attributes.' || number_name)) AS numbers,
            arg_max([json_extract_string(record, '$.attributes.' || label_name)], seq)
                FILTER (json_exists(record, '$.attributes.' || label_name)) AS labels
        FROM live GROUP BY ALL),
    merged AS (
        SELECT *, last_seq IS NOT DISTINCT FROM reset_at AS gone
        FROM concerned LEFT JOIN (SELECT *, true AS held FROM stored) USING (table_name, id)
            LEFT JOIN cells USING (table_name, id) LEFT JOIN told USING (table_name, id))
    SELECT table_name, id, last_seq AS seq,
        CASE WHEN gone AND held THEN 'deleted' WHEN gone THEN 'absent' WHEN held THEN 'updated'
             ELSE 'inserted' END AS action,
        CASE WHEN numbers IS NOT NULL THEN try_cast(numbers[1] AS BIGINT) WHEN reset_at IS NULL THEN old_number
        END AS number,
        CASE WHEN labels IS NOT NULL THEN labels[1] WHEN reset_at IS NULL THEN old_label END AS label,
        CASE WHEN NOT gone THEN coalesce(new_cell, '') END AS links,
        CASE WHEN held THEN coalesce(old_cell, '') END AS old_links
    FROM merged"""
