"""Jobs that process the ``sent`` requests and the ``replies`` recorded by the sender.

``sent`` is a job's ``requests`` folder or a change set table. Each reply has a ``request_id``, ``http_status``, raw
``reply``, ``logged_at``, and a ``seq`` that numbers all requests of a load in send order. If the sender restarts at 1
on every run, give each run a distinct, increasing ``seq_offset``, which is added to ``seq``.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.operators.catalog import confirming
from songshelf.operators.export.snapshot import SUMMARY_COLUMNS_BY_TABLE
from songshelf.operators.load import replies as reading
from songshelf.operators.load import resending, undoing
from songshelf.operators.load.log import UNDO_DUPLICATE_SUFFIX
from songshelf.operators.reshape import union_by_name
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources import files
from songshelf.sources.buckets import BucketedTable, StoredTable, write_bucketed
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.stored import resolve_path
from songshelf.sources.tables import (
    open_input,
    open_parquet,
    read_change_set,
    read_full_log,
    read_input,
    table_path,
)

LOG = "load_log.parquet"
MARKS = "reply_marks.parquet"
NUMBERS = "reply_numbers.parquet"


class DuplicateSequenceNumberError(ValueError):
    """Raised when different replies share the same ``seq``."""


def log_sender_replies(
    spark: SparkSession,
    sent: str,
    replies: str,
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
    seq_offset: int = 0,
) -> None:
    """Add the replies to the stored ``load_log.parquet``, which starts as ``log``. Those it has add nothing.

    Replies to no known request go to ``quarantine.csv``, and requests without a reply to ``unanswered.csv``. Another
    reply under a ``seq`` that the log has is an error, and then nothing is added.
    """
    changes_df, replies_df = _read_requests_and_replies(
        spark, sent, replies, seq_offset
    )
    entries_df = reading.build_stored_entries(changes_df, replies_df, site)
    with publishing(spark, output) as out:
        log_df = out.earlier(LOG, read_full_log(spark, log))
        _validate_sequence_numbers(replies_df, reading.reply_numbers(log_df))
        out.table(
            LOG,
            union_by_name(
                [
                    log_df,
                    entries_df.join(
                        log_df.select("seq").distinct(), "seq", "left_anti"
                    ),
                ]
            ),
        )
        out.sheet(
            "quarantine.csv", reading.find_unmatched_responses(changes_df, replies_df)
        )
        out.sheet("unanswered.csv", reading.unanswered(changes_df, replies_df))


def write_child_patch_report(
    spark: SparkSession,
    sent: str,
    replies: str,
    output: str,
    run_date: date,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write each item's child patch results to ``child_report_<run_date>.csv`` and pending patches to ``requests``."""
    changes_df, replies_df = _read_requests_and_replies(spark, sent, replies)
    results_df = materialize(
        reading.get_child_patch_results(
            changes_df, reading.get_request_states(changes_df, replies_df), site
        )
    )
    with publishing(spark, output) as out:
        out.sheet(
            f"child_report_{run_date}.csv", reading.build_child_patch_report(results_df)
        )
        out.requests(reading.get_pending_child_patches(changes_df, results_df))


def verify_subject_patches(
    spark: SparkSession, sent: str, replies: str, output: str
) -> None:
    """Write how each tagging patch came back as ``log.csv``, and those to look into as ``unconfirmed.csv``."""
    changes_df, replies_df = _read_requests_and_replies(spark, sent, replies)
    results_df = materialize(
        reading.verify_subject_patches(
            changes_df, reading.get_request_states(changes_df, replies_df)
        )
    )
    with publishing(spark, output) as out:
        out.sheet("log.csv", results_df)
        out.sheet(
            "unconfirmed.csv", results_df.filter(F.col("status") != reading.CONFIRMED)
        )


def resume_change_set(
    spark: SparkSession, sent: str, replies: str, output: str
) -> None:
    """Write the ``requests`` to retry, unchanged, and list all pending requests in ``report.csv``.

    Requests with a malformed body go to ``quarantine.csv``. Each run needs the full change set and all replies so far.
    """
    changes_df, replies_df = _read_requests_and_replies(spark, sent, replies)
    report_df = materialize(resending.report_pending_requests(changes_df, replies_df))
    with publishing(spark, output) as out:
        out.requests(
            resending.filter_requests_by_action(resending.SEND, changes_df, report_df)
        )
        out.sheet_file(
            "quarantine.csv",
            resending.filter_requests_by_action(
                resending.REPAIR, changes_df, report_df
            ),
        )
        out.sheet_file("report.csv", report_df.orderBy("phase", "request_id"))


def delete_duplicate_records(
    spark: SparkSession, sent: str, replies: str, output: str, site: Site = DEFAULT_SITE
) -> None:
    """Write delete ``requests`` for the unused duplicates left by retried creates, and list them in ``log.csv``."""
    duplicates_df = materialize(
        resending.plan_duplicate_deletes(
            *_read_requests_and_replies(spark, sent, replies), site
        )
    )
    with publishing(spark, output) as out:
        out.requests(
            undoing.build_rollback_changes(duplicates_df, UNDO_DUPLICATE_SUFFIX)
        )
        out.sheet_file("log.csv", duplicates_df.orderBy("phase", "seq"))


def apply_replies_to_catalog(
    spark: SparkSession,
    sent: str,
    replies: str,
    tables: str,
    output: str,
    site: Site = DEFAULT_SITE,
    seq_offset: int = 0,
) -> None:
    """Apply confirmed changes to the six stored ``site_*.parquet`` tables, initialized from the ``tables`` folder.

    Watermarks are stored alongside them in ``reply_marks.parquet``, so reply batches may be replayed, late or out of
    order. Applied sequence numbers are tracked in ``reply_numbers.parquet``: if a different reply reuses an applied
    ``seq``, the job fails and nothing changes.
    """
    changes_df, replies_df = _read_requests_and_replies(
        spark, sent, replies, seq_offset
    )
    aggregated_df = materialize(
        confirming.aggregate_responses(changes_df, replies_df, site)
    )
    with publishing(spark, output) as out:
        watermark_table, seq_table = (
            _find_stored_table(spark, name, output, tables) for name in (MARKS, NUMBERS)
        )
        out.table(
            NUMBERS,
            _validate_sequence_numbers(
                replies_df, seq_table and seq_table.rows
            ).distinct(),
        )
        confirmed_df = confirming.get_confirmed_changes(
            aggregated_df,
            watermark_table and watermark_table.having(aggregated_df.select("id")),
        )
        confirmed_df = materialize(confirmed_df, partition_by=["table_name"])
        for name in SUMMARY_COLUMNS_BY_TABLE:
            stored_table = open_input(
                spark,
                out.earlier_path(spark, f"{name}.parquet") or table_path(tables, name),
                name,
            )
            apply_changes = partial(
                confirming.apply_changes, name=name, confirmed=confirmed_df, site=site
            )
            out.edited(
                f"{name}.parquet",
                stored_table,
                confirmed_df.filter(F.col("table_name") == name).select("id"),
                apply_changes,
            )
        if watermark_table:
            out.edited(
                MARKS,
                watermark_table,
                confirmed_df.select("id"),
                partial(confirming.advance_marks, confirmed=confirmed_df),
            )
        elif isinstance(stored_table, BucketedTable):
            write_bucketed(
                confirmed_df.select(*confirming.WATERMARK_COLUMNS),
                out.path(MARKS),
                stored_table.buckets,
            )
        else:
            out.table(MARKS, confirmed_df.select(*confirming.WATERMARK_COLUMNS))


def _read_requests_and_replies(
    spark: SparkSession, sent: str, replies: str, seq_offset: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Read the change set and its replies. Request IDs may be hashes or numbers."""
    changes_df = read_change_set(spark, sent)
    replies_df = read_input(spark, replies, "sender_replies")
    request_id = F.col("request_id").try_cast(dict(changes_df.dtypes)["request_id"])
    return changes_df, replies_df.withColumns(
        {"request_id": request_id, "seq": F.col("seq") + seq_offset}
    )


def _find_stored_table(
    spark: SparkSession, name: str, *folders: str
) -> StoredTable | None:
    """Open the named table from the first folder that contains it, or return None."""
    paths = (resolve_path(spark, files.child(folder, name)) for folder in folders)
    return next(
        (open_parquet(spark, path) for path in paths if files.exists(spark, path)), None
    )


def _validate_sequence_numbers(
    replies_df: DataFrame, earlier: DataFrame | None
) -> DataFrame:
    """Return the union of the earlier and new ``reply_numbers``, raising if different replies share a ``seq``."""
    seq_dfs = [
        df for df in (earlier, reading.reply_numbers(replies_df)) if df is not None
    ]
    if conflict := reading.find_seq_conflicts(union_by_name(seq_dfs)).first():
        max_seq = seq_dfs[0].agg(F.max("seq")).first()[0]
        hint = f"Record each run that starts at 1 by itself, the next with a seq_offset of {max_seq} or more."
        raise DuplicateSequenceNumberError(
            f"The seq {conflict['seq']} stands for more than one reply. {hint}"
        )
    return union_by_name(seq_dfs)
