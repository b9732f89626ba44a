"""Queries over a load that spans multiple runs, including rollbacks and reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.operators.load import history, resuming, stranded
from songshelf.operators.load.log import exclude_rolled_back
from songshelf.plans import loading
from songshelf.plans.sql_parts import SHEET_PIECE_CTES
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import read_tables

_HISTORY = """
    merged AS (
        SELECT row_number() OVER (ORDER BY run_id NULLS FIRST, line, entry_id) AS place, *
        FROM (SELECT * RENAME (seq AS line) FROM main.load_log UNION BY NAME FROM run_logs)),
    removals AS (
        SELECT target_id AS removed_id, min(place) AS removed_at
        FROM merged WHERE kind = 'delete' AND http_status IN (204, 404) GROUP BY ALL),
    hit AS (
        SELECT place, kind, file_identifier, min(removed_at) AS hit_at
        FROM (SELECT *, unnest([new_id, file_id, person_id]) AS named_id FROM merged)
            JOIN removals ON removed_id = named_id AND removed_at > place
        GROUP BY ALL),
    undone AS (
        SELECT place, hit_at FROM hit
        UNION ALL SELECT m.place, hit_at FROM merged m JOIN hit h USING (file_identifier)
        WHERE m.kind = 'item_patch' AND h.kind IN ('item', 'credit', 'image') AND hit_at > m.place),
    history AS (
        FROM merged LEFT JOIN (SELECT place, min(hit_at) AS undone_at FROM undone GROUP BY ALL) USING (place))"""


def _read_merged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_tables(spark, data_dir, "load_log", "run_logs")
    return history.merge_logs(*(log.drop("reply", "logged_at") for log in logs))


def merge_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all run logs, giving each entry its global ``position`` and that of any delete that rolled it back."""
    entries = _read_merged_logs(spark, data_dir).withColumnRenamed("seq", "position")
    return entries.select(
        "position", "run_id", "line", "kind", "file_identifier", "new_id", "undone_at"
    )


MERGE_RUN_LOGS_SQL = f"""
    WITH {_HISTORY} SELECT place AS position, run_id, line, kind, file_identifier, new_id, undone_at FROM history"""


def find_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits and images that remain on the site after a rollback deleted the person or file they reference."""
    return history.find_dangling_records(_read_merged_logs(spark, data_dir))


FIND_STRANDED_RECORDS_SQL = f"""
    WITH {_HISTORY}
    SELECT new_id AS record_id, place AS seq, kind, file_identifier, lost, lost_id, removed_at
    FROM (SELECT *, unnest(['file', 'person']) AS lost, unnest([file_id, person_id]) AS lost_id
          FROM merged ANTI JOIN removals ON removed_id = new_id WHERE new_id <> 'UPLOAD FAILED')
        JOIN removals ON removed_id = lost_id
    QUALIFY place = min(place) OVER (PARTITION BY new_id, lost, lost_id)"""


def delete_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build requests that unlink orphaned credits and images from their items and then delete them."""
    return stranded.build_cleanup_requests(
        materialize(_read_merged_logs(spark, data_dir))
    )


DELETE_STRANDED_RECORDS_SQL = f"""
    WITH {_HISTORY},
    stranded AS (
        SELECT new_id, kind, file_identifier FROM merged ANTI JOIN removals ON removed_id = new_id
        WHERE kind IN ('credit', 'image') AND new_id <> 'UPLOAD FAILED'
            AND (file_id IN (SELECT removed_id FROM removals) OR person_id IN (SELECT removed_id FROM removals))
        QUALIFY place = min(place) OVER (PARTITION BY new_id)),
    listing AS (
        SELECT file_identifier
        FROM (SELECT *, max(place) FILTER (kind = 'item_patch' AND http_status = 200) OVER own AS patched_at,
                  min(place) FILTER (kind = 'item' AND new_id <> 'UPLOAD FAILED' AND undone_at IS NULL)
                      OVER own AS made_at
              FROM history WINDOW own AS (PARTITION BY file_identifier))
            SEMI JOIN stranded USING (new_id)
        WHERE kind IN ('credit', 'image') AND made_at < patched_at AND place < patched_at
            AND coalesce(patched_at < undone_at, true)),
    load_log AS MATERIALIZED (
        SELECT place AS seq, * EXCLUDE (place) REPLACE (CASE WHEN undone_at IS NULL THEN new_id END AS new_id)
        FROM history ANTI JOIN stranded USING (new_id)
        WHERE kind <> 'item_patch' AND (undone_at IS NULL OR kind = 'scan'))
    SELECT 4 AS phase, 'item_edit' AS kind, file_identifier, item_id AS target_id, method, path, body
    FROM ({loading.PATCH_ITEM_CHILDREN_SQL}) SEMI JOIN listing USING (file_identifier)
    UNION ALL SELECT 5, kind || '_undo', file_identifier, new_id, 'DELETE',
        'jsonapi/paragraph/collection_' || if(kind = 'credit', 'name/', 'item_image/') || new_id, NULL
    FROM stranded"""


def reload_rolled_back_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests still pending for each sheet item after all runs, so that deleted records are recreated."""
    sheet, terms, people = read_tables(
        spark, data_dir, "load_sheet", "site_terms", "site_people"
    )
    entries = _read_merged_logs(spark, data_dir)
    completed = resuming.get_completed_work(
        exclude_rolled_back(entries, F.col("undone_at").isNotNull()).drop("target_id")
    )
    pending = materialize(
        resuming.get_pending_work(sheet, terms, people, completed),
        partition_by=["kind"],
    )
    requests = history.flag_reloaded(
        resuming.build_pending_requests(sheet, terms, completed, pending), entries
    )
    return requests.select(
        "file_identifier",
        "kind",
        "subject",
        "path",
        "phase",
        "ready",
        "returned",
        "body",
    )


RELOAD_ROLLED_BACK_ROWS_SQL = f"""
    WITH {_HISTORY}, {SHEET_PIECE_CTES},
    load_log AS MATERIALIZED (
        SELECT place AS seq, * EXCLUDE (place) REPLACE (CASE WHEN undone_at IS NULL THEN new_id END AS new_id)
        FROM history WHERE undone_at IS NULL OR kind = 'scan'),
    needed(file_identifier, kind, subject, path, phase, body) AS (
        SELECT file_identifier, 'term', name, path, 1, body
            FROM term_uses JOIN ({loading.CREATE_TERM_REQUESTS_SQL}) USING (taxonomy, name)
        UNION ALL SELECT file_identifier, 'person', title, path, 1, body
            FROM name_uses JOIN ({loading.CREATE_PERSON_REQUESTS_SQL}) USING (title)
        UNION ALL SELECT file_identifier, kind, asset_path, path, 1, NULL FROM ({loading.UPLOAD_ASSET_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'credit', concat(person_id, ':', role_id), path, 2, body
            FROM ({loading.CREATE_CREDIT_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'image', file_id, path, 2, body FROM ({loading.CREATE_IMAGE_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'item', row_id::VARCHAR, path, 3, body
            FROM ({loading.CREATE_ITEM_REQUESTS_SQL})
        UNION ALL SELECT file_identifier, 'child_patch', child_id, path, 4, body
            FROM ({loading.PATCH_CHILD_PARENTS_SQL})
        UNION ALL SELECT file_identifier, 'item_patch', field_images, path, 4, body
            FROM ({loading.PATCH_ITEM_CHILDREN_SQL}))
    SELECT file_identifier, kind, subject, path, phase, phase = min(phase) OVER (PARTITION BY file_identifier) AS ready,
        EXISTS (FROM history h WHERE h.file_identifier = n.file_identifier AND undone_at IS NOT NULL) AS returned, body
    FROM (SELECT * EXCLUDE (body), min(body) AS body FROM needed GROUP BY ALL) n
    WHERE file_identifier IN (SELECT file_identifier FROM load_sheet)"""
