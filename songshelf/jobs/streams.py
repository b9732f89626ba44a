"""Streaming jobs that read ``arrivals``, a directory or glob pattern, and persist results and checkpoints in ``store``.

By default, a job processes the files added since its last run and stops. With a trigger ``interval``, such as
``1 minute``, it keeps running.
"""

from pyspark.sql import SparkSession

from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources import files
from songshelf.sources.outputs import publishing
from songshelf.sources.tables import read_input, read_terms
from songshelf.streaming import failure_rates, new_terms, resources, tagging, unattached
from songshelf.streaming.running import read_file_stream, run

# One entry per streaming table: (table, export file name, reader for its user-facing view).
_VIEWS = (
    (new_terms.NEW_TERM_USES, "terms_to_create.csv", new_terms.terms_to_create),
    (resources.RESOURCES, "resources.csv", resources.latest_resources),
    (resources.REJECTS, "rejects.csv", resources.REJECTS.read),
    (tagging.ADDED_LINKS, "added_links.csv", tagging.added_links),
    (tagging.QUARANTINE, "quarantine.csv", tagging.QUARANTINE.read),
    (failure_rates.HOURLY_COUNTS, "hourly_rates.csv", failure_rates.hourly_rates),
    (unattached.SCAN_STATES, "alerts.csv", unattached.alerts),
)


def stream_new_terms(
    spark: SparkSession,
    arrivals: str,
    terms: str,
    store: str,
    interval: str | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Track new terms in incoming sheets and write a single create request per term."""
    sheets_df = read_file_stream(spark, arrivals, "load_sheet")
    run(
        spark,
        new_terms.writers(sheets_df, read_terms(spark, terms), store, site),
        interval,
    )


def stream_export_upsert(
    spark: SparkSession, arrivals: str, store: str, interval: str | None = None
) -> None:
    """Upsert the latest version of each resource from incoming documents, and quarantine invalid documents."""
    run(
        spark,
        resources.writers(read_file_stream(spark, arrivals, "api_documents"), store),
        interval,
    )


def stream_subject_tagging(
    spark: SparkSession,
    arrivals: str,
    items: str,
    terms: str,
    store: str,
    interval: str | None = None,
) -> None:
    """Record the links added by incoming tagging lists, and quarantine unknown items and unresolved names."""
    lists_df = read_file_stream(spark, arrivals, "work_lists")
    items_df = read_input(spark, items, "site_items", ["id", "field_subjects"])
    run(
        spark,
        tagging.writers(lists_df, items_df, read_terms(spark, terms), store),
        interval,
    )


def stream_load_failure_rates(
    spark: SparkSession, arrivals: str, store: str, interval: str | None = None
) -> None:
    """Count requests and failures in a load log stream by hour and kind."""
    run(
        spark,
        failure_rates.build_writers(
            read_file_stream(spark, arrivals, "load_log"), store
        ),
        interval,
    )


def stream_unattached_uploads(
    spark: SparkSession, arrivals: str, store: str, interval: str | None = None
) -> None:
    """Record alerts for scans in a load log stream that get no image record within ten minutes."""
    run(
        spark,
        unattached.writers(read_file_stream(spark, arrivals, "load_log"), store),
        interval,
    )


def export_stream_results(spark: SparkSession, store: str, output: str) -> None:
    """Export the current streaming results in ``store`` as CSV."""
    existing_names = files.list_names(spark, store)
    with publishing(spark, output) as out:
        for table, filename, read_view in _VIEWS:
            if table.name in existing_names:
                out.sheet(filename, read_view(spark, store))


def compact_stream_tables(spark: SparkSession, store: str) -> None:
    """Compact each table's micro-batches into a single version. Run only while the store's streams are stopped."""
    existing_names = files.list_names(spark, store)
    for table, _, _ in _VIEWS:
        if table.name in existing_names:
            table.compact(spark, store)
