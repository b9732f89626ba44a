"""Merge the logs of a multi-run load into one history and track which entries were undone by later deletes.

Each run restarts ``line`` at 1 and its clock may be unreliable, so entries are ordered by ``run_id``, ``line`` and
``entry_id``. The first run's log may have only a ``seq``; it has no ``run_id`` and sorts first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.text import null_to_empty
from songshelf.operators.changes import ENTITY_COLUMNS
from songshelf.operators.load.log import (
    CHILD_KINDS,
    DELETED,
    NOT_FOUND,
    UNDO_SUFFIX,
    is_record_created,
)
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import (
    first_per_key,
    flag_matches,
    lookup_join,
    with_next_event_position,
)
from songshelf.sources.numbering import number_in_order
from songshelf.sources.scratch import materialize

ENTRY_ORDER = ("run_id", "line", "entry_id")
DELETE = "delete"

# Part of the deduplication key, so that distinct entries sharing a position in a misnumbered log are not dropped.
_CONTENT_COLUMNS = ("kind", *ENTITY_COLUMNS, "target_id", "new_id", "http_status")


def merge_logs(initial_log: DataFrame, run_logs: DataFrame) -> DataFrame:
    """Merge and deduplicate the logs, renumber ``seq`` from 1 and set ``undone_at`` to the ``seq`` that undid each entry.

    All other columns are preserved. A delete undoes earlier entries that created its record or referenced it as their
    file or person. The first delete to undo an item, credit or image also undoes that item's earlier patches, since
    they reference records that no longer exist.
    """
    content_hash = F.xxhash64(
        *(null_to_empty(F.col(name).cast("string")) for name in _CONTENT_COLUMNS)
    )
    combined = union_by_name(
        [run_logs, initial_log.withColumnRenamed("seq", "line")]
    ).drop("seq", "undone_at")
    sort_keys = [*ENTRY_ORDER, "_content"]
    deduplicated = combined.withColumn("_content", content_hash).dropDuplicates(
        sort_keys
    )
    entries = number_in_order(deduplicated, "seq", sort_keys).drop("_content")
    entry_columns = ["seq", "kind", "file_identifier"]
    ids = F.explode(F.array_compact(F.array("new_id", "file_id", "person_id"))).alias(
        "record_id"
    )
    matched = lookup_join(
        entries.select(*entry_columns, ids),
        _get_first_deletes(entries),
        "record_id",
        "inner",
    ).filter("removed_at > seq")
    directly_undone = materialize(
        matched.groupBy(*entry_columns).agg(F.min("removed_at").alias("undone_at"))
    )

    undo_events = directly_undone.filter(
        F.col("kind").isin("item", *CHILD_KINDS)
    ).withColumn("seq", F.col("undone_at"))
    patches = entries.filter(F.col("kind") == "item_patch").select(*entry_columns)
    undone = union_by_name(
        [
            directly_undone,
            with_next_event_position(
                patches, undo_events, "file_identifier", "seq", "undone_at"
            ),
        ]
    )
    return entries.join(
        undone.groupBy("seq").agg(F.min("undone_at").alias("undone_at")), "seq", "left"
    )


def find_dangling_records(history: DataFrame) -> DataFrame:
    """Return records that still exist but reference a deleted file or person, identified by ``lost_id``."""
    references = F.array(
        record(lost="file", lost_id=F.col("file_id")),
        record(lost="person", lost_id=F.col("person_id")),
    )
    created = history.filter(is_record_created()).withColumnRenamed(
        "new_id", "record_id"
    )
    record_refs = created.select(
        "record_id", "seq", "kind", "file_identifier", F.inline(references)
    )
    deletes = _get_first_deletes(history)
    broken_refs = lookup_join(
        record_refs,
        deletes.withColumnRenamed("record_id", "lost_id"),
        "lost_id",
        "inner",
    )
    dangling = lookup_join(broken_refs, deletes, "record_id", "left_anti")
    return first_per_key(dangling, ["record_id", "lost", "lost_id"], "seq").select(
        *record_refs.columns, "removed_at"
    )


def flag_reloaded(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``returned`` flag, true if any entry for the row's item was undone, meaning the item is being reloaded."""
    return flag_matches(
        df,
        history.dropna(subset="undone_at").select("file_identifier").distinct(),
        "returned",
    )


def _get_first_deletes(entries: DataFrame) -> DataFrame:
    """Return each deleted record's id and the ``seq`` of the first delete that confirmed its removal."""
    is_delete = (F.col("kind") == DELETE) | F.col("kind").endswith(UNDO_SUFFIX)
    deletes = entries.filter(is_delete & F.col("http_status").isin(DELETED, NOT_FOUND))
    return deletes.groupBy(F.col("target_id").alias("record_id")).agg(
        F.min("seq").alias("removed_at")
    )
