"""Queries that stream all available rows of a table into a scratch store and return the result."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.plans.edits import RESOLVE_SUBJECT_NAMES_SQL
from songshelf.plans.sql_parts import (
    ITEM_LINK_CTES,
    LOG_ENTRY_CTES,
    RESOURCE_CTES,
    SHEET_PIECE_CTES,
)
from songshelf.sources.scratch import create_scratch_folder
from songshelf.sources.tables import read_table, read_tables, table_path
from songshelf.streaming import failure_rates, new_terms, resources, tagging, unattached
from songshelf.streaming.running import read_file_stream, run


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, name), name)


def stream_new_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire load sheet and return the accumulated terms to create."""
    store_dir = create_scratch_folder(spark)
    terms = read_table(spark, data_dir, "site_terms")
    run(
        spark,
        new_terms.writers(
            _read_table_stream(spark, data_dir, "load_sheet"), terms, store_dir
        ),
    )
    return new_terms.terms_to_create(spark, store_dir)


STREAM_NEW_TERMS_SQL = f"""
    WITH {SHEET_PIECE_CTES}
    SELECT p.taxonomy, piece AS name, count(DISTINCT file_identifier) AS item_count,
        make_timestamp(epoch_us(min(received_at))) AS first_seen,
        make_timestamp(epoch_us(max(received_at))) AS last_seen
    FROM pieces p ANTI JOIN site_terms t ON t.taxonomy = p.taxonomy AND t.name = piece
    WHERE p.taxonomy IS NOT NULL AND piece <> '' GROUP BY ALL"""


def stream_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exported documents and return the latest version of each resource."""
    store_dir = create_scratch_folder(spark)
    run(
        spark,
        resources.writers(
            _read_table_stream(spark, data_dir, "api_documents"), store_dir
        ),
    )
    return resources.latest_resources(spark, store_dir).drop(
        "attributes", "relationships"
    )


STREAM_EXPORT_UPSERT_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT resource_type, id, doc_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        coalesce(entry->>'$.attributes.title', entry->>'$.attributes.name', entry->>'$.attributes.filename') AS label,
        (entry->>'$.attributes.changed')::BIGINT AS changed
    FROM latest"""


def stream_subject_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all tagging lists and return the item-subject links that were added."""
    store_dir = create_scratch_folder(spark)
    items, terms = read_tables(spark, data_dir, "site_items", "site_terms")
    run(
        spark,
        tagging.writers(
            _read_table_stream(spark, data_dir, "work_lists"), items, terms, store_dir
        ),
    )
    return tagging.added_links(spark, store_dir)


STREAM_SUBJECT_TAGGING_SQL = f"""
    WITH asked AS ({RESOLVE_SUBJECT_NAMES_SQL}), {ITEM_LINK_CTES}
    SELECT item_id, subject_id, make_timestamp(epoch_us(w.requested_at)) AS requested_at, row_id
    FROM asked JOIN work_lists w USING (row_id, item_id) ANTI JOIN subject_links USING (item_id, subject_id)
    WHERE subject_id IS NOT NULL AND item_id IN (SELECT id FROM site_items)
    QUALIFY row_number() OVER (PARTITION BY item_id, subject_id ORDER BY w.requested_at, row_id) = 1"""


def stream_load_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire load log and return request counts and failure rates per hour and kind."""
    store_dir = create_scratch_folder(spark)
    run(
        spark,
        failure_rates.build_writers(
            _read_table_stream(spark, data_dir, "load_log"), store_dir
        ),
    )
    return failure_rates.hourly_rates(spark, store_dir)


STREAM_LOAD_FAILURE_RATES_SQL = f"""
    WITH {LOG_ENTRY_CTES}
    SELECT date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start, kind, count(*) AS request_count,
        count(*) FILTER (
            (CASE WHEN kind = 'item_patch' THEN http_status = 200 ELSE new_id <> 'UPLOAD FAILED' END) IS NOT TRUE
        ) AS failed_count, failed_count / request_count AS failure_rate
    FROM entries GROUP BY hour_start, kind"""


def stream_unattached_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire load log and return the scans with no image record within ten minutes of upload."""
    store_dir = create_scratch_folder(spark)
    run(
        spark,
        unattached.writers(_read_table_stream(spark, data_dir, "load_log"), store_dir),
    )
    return unattached.alerts(spark, store_dir)


STREAM_UNATTACHED_UPLOADS_SQL = f"""
    WITH {LOG_ENTRY_CTES}
    SELECT seq, make_timestamp(epoch_us(logged_at)) AS logged_at, file_identifier, filename, new_id AS file_id
    FROM good s WHERE kind = 'scan' AND NOT EXISTS (
        FROM good m WHERE m.kind = 'image' AND m.file_id = s.new_id
            AND epoch_us(m.logged_at) - epoch_us(s.logged_at) BETWEEN 0 AND 600000000)"""
