"""Jobs for loads that span multiple runs, each with its own log numbered from 1.

``runs`` lists the log paths in any order. Each entry has a ``run_id``, ``line`` and ``entry_id``. If a log has only
``seq``, prefix its path with the run number, e.g. ``3=rollback.csv``. ``log`` is the first run's log. Delete entries
have the record's ``target_id`` and either the kind ``delete`` or a kind produced by ``roll_back_dropped_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from songshelf.jobs import loading
from songshelf.operators.load import history, stranded
from songshelf.operators.reshape import union_by_name
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources import files
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize, create_scratch_folder
from songshelf.sources.tables import read_full_log, read_run_logs

HISTORY = "history.parquet"


def merge_run_logs(
    spark: SparkSession, runs: Sequence[str], output: str, log: str | None = None
) -> None:
    """Merge run logs into the stored ``history.parquet``, which the other load jobs accept as their ``log``.

    Existing entries are skipped. Orphaned records, whose file or person was deleted, are listed in ``stranded.csv``.
    """
    initial_log_df = read_full_log(spark, log)
    run_logs_df = read_run_logs(spark, runs)
    with publishing(spark, output) as out:
        out.table(
            HISTORY,
            history.merge_logs(
                initial_log_df,
                union_by_name(
                    [run_logs_df, out.earlier(HISTORY, run_logs_df.limit(0))]
                ),
            ),
        )
        out.sheet_file(
            "stranded.csv",
            history.find_dangling_records(
                spark.read.parquet(out.path(HISTORY))
            ).orderBy("seq"),
        )


def delete_orphaned_records(
    spark: SparkSession,
    runs: Sequence[str],
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Write ``requests`` to unlink and delete credits and images whose person or file was deleted by a rollback.

    They are listed in ``log.csv``. Once ``runs`` includes their replies, only failed requests are retried.
    """
    cleanup_df = materialize(
        stranded.build_cleanup_requests(
            materialize(_read_merged_logs(spark, log, runs)), site
        )
    )
    with publishing(spark, output) as out:
        out.requests(stranded.build_cleanup_changes(cleanup_df))
        out.sheet_file(
            "log.csv",
            cleanup_df.drop("body").orderBy("file_identifier", "phase", "target_id"),
        )


def reload_rolled_back_rows(
    spark: SparkSession,
    sheet: str,
    terms: str,
    people: str,
    runs: Sequence[str],
    output: str,
    log: str | None = None,
    site: Site = DEFAULT_SITE,
    columns: Sequence[str] = (),
) -> None:
    """Run ``resume_batch_load`` on the merged logs, reloading deleted records that have not been recreated yet."""
    history_path = files.child(create_scratch_folder(spark), HISTORY)
    _read_merged_logs(spark, log, runs).write.parquet(history_path)
    loading.resume_batch_load(
        spark, sheet, terms, people, output, history_path, site, columns
    )


def _read_merged_logs(
    spark: SparkSession, log: str | None, runs: Sequence[str]
) -> DataFrame:
    return history.merge_logs(
        read_full_log(spark, log).drop("reply"),
        read_run_logs(spark, runs).drop("reply"),
    )
