"""Alerts for uploaded scans that have no image record within the grace period.

Alerts depend only on event time, and entries may arrive out of order. An alert is therefore provisional: it is
retracted if a matching image entry arrives late.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songshelf.operators.load.log import good_entries
from songshelf.sources.stored import KeyedTable
from songshelf.streaming.running import upsert_into_table

GRACE_PERIOD = timedelta(minutes=10)
SCAN_STATES = KeyedTable(
    name="scan_states",
    columns="seq bigint, logged_at timestamp, file_identifier string, filename string, file_id string,"
    " due_at timestamp, attached boolean, batch_id bigint",
    key=["seq"],
    order=["batch_id"],
)


def writers(
    log: DataFrame, store: str, grace_period: timedelta = GRACE_PERIOD
) -> list[DataStreamWriter]:
    """Build a query that groups each file's entries into tumbling windows of length ``grace_period``.

    A scan is attached if the last image in its window is at or after the scan, or if the first image in the next
    window is at or before its due time. Each window thus stores two timestamps instead of all its images, avoiding a
    pairwise comparison of scans and images. Window state never expires, so late entries are always included.
    """
    is_scan = F.col("kind") == "scan"
    event_time = F.col("logged_at")
    prev_window_time = F.col("logged_at") - F.lit(grace_period)
    entries = good_entries(log, "scan", "image").select(
        F.when(is_scan, F.col("new_id")).otherwise(F.col("file_id")).alias("file_id"),
        F.when(
            is_scan, F.struct("seq", "logged_at", "file_identifier", "filename")
        ).alias("scan"),
        F.when(~is_scan, event_time).alias("image_at"),
        F.explode(
            F.when(is_scan, F.array(event_time)).otherwise(
                F.array(event_time, prev_window_time)
            )
        ).alias("counts_at"),
    )
    windows = entries.groupBy(
        "file_id",
        F.window(
            "counts_at", f"{grace_period // timedelta(microseconds=1)} microseconds"
        ),
    ).agg(
        F.collect_set("scan").alias("scans"),
        F.max(F.when(F.col("image_at") == F.col("counts_at"), F.col("image_at"))).alias(
            "last_image"
        ),
        F.min(F.when(F.col("image_at") > F.col("counts_at"), F.col("image_at"))).alias(
            "next_image"
        ),
    )
    due_at = F.col("logged_at") + F.lit(grace_period)
    is_attached = (
        (F.col("last_image") >= F.col("logged_at")) | (F.col("next_image") <= due_at)
    ).eqNullSafe(True)
    scan_states = windows.select("*", F.inline("scans")).select(
        "seq",
        "logged_at",
        "file_identifier",
        "filename",
        "file_id",
        due_at.alias("due_at"),
        is_attached.alias("attached"),
    )
    return [upsert_into_table(scan_states, SCAN_STATES, store)]


def alerts(spark: SparkSession, store: str, as_of: datetime | None = None) -> DataFrame:
    """Return unattached scans. During a load, pass ``as_of`` to exclude scans still within their grace period."""
    unattached = SCAN_STATES.read(spark, store).filter(~F.col("attached"))
    if as_of:
        unattached = unattached.filter(F.col("due_at") < F.lit(as_of))
    return unattached.drop("due_at", "attached", "batch_id")
