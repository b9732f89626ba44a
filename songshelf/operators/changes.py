"""Change sets: a single table for requests of all kinds, each with a deterministic id and a send order."""

from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import mapped
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import first_per_key
from songshelf.site import FILE_TYPE


class Phase(IntEnum):
    """Send phases. Each depends on ids that the site assigned in earlier ones. Records are unlinked before deletion."""

    NAMES_AND_FILES = 1
    CHILDREN = 2
    ITEMS = 3
    PATCHES = 4
    DELETES = 5


class SendSchedule(NamedTuple):
    """The phase and step of a request kind. Steps in a phase are ordered but do not need each other's responses."""

    phase: Phase
    step: int = 1


SCHEDULE_BY_KIND = {
    "term": SendSchedule(Phase.NAMES_AND_FILES),
    "person": SendSchedule(Phase.NAMES_AND_FILES),
    "pdf": SendSchedule(Phase.NAMES_AND_FILES),
    "scan": SendSchedule(Phase.NAMES_AND_FILES),
    "replacement": SendSchedule(Phase.NAMES_AND_FILES),
    "credit": SendSchedule(Phase.CHILDREN),
    "image": SendSchedule(Phase.CHILDREN),
    "item": SendSchedule(Phase.ITEMS),
    "child_patch": SendSchedule(Phase.PATCHES),
    "image_edit": SendSchedule(Phase.PATCHES),
    "item_patch": SendSchedule(Phase.PATCHES, step=2),
    "item_edit": SendSchedule(Phase.PATCHES, step=2),
    "image_delete": SendSchedule(Phase.DELETES),
    "file_delete": SendSchedule(Phase.DELETES, step=2),
}

# Columns that identify a request's entity in the load log.
ENTITY_COLUMNS = (
    "file_identifier",
    "taxonomy",
    "name",
    "person_id",
    "role_id",
    "filename",
    "file_id",
)
_LOG_COLUMN_ALIASES = {"title": "name", "asset_path": "filename", "pos": "seq"}
_CONTENT_COLUMNS = (
    "kind",
    "method",
    "path",
    "content_disposition",
    "body",
    *ENTITY_COLUMNS,
)
_REQUEST_COLUMNS = {
    "row_id": "bigint",
    "seq": "bigint",
    **dict.fromkeys(_CONTENT_COLUMNS, "string"),
}
COLUMNS = {"request_id": "string", "phase": "int", "step": "int", **_REQUEST_COLUMNS}
SENDING_ORDER = (
    "phase",
    "step",
    "file_identifier",
    "row_id",
    "seq",
    "name",
    "request_id",
)


def of_kind(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """Conform requests to the common schema. If ``kind`` is omitted, the existing ``kind`` column is used.

    ``row_id`` is a request's source row in the sheet or list, and ``seq`` is its order within its item.
    """
    source_columns = {
        _LOG_COLUMN_ALIASES.get(name, name): name for name in requests.columns
    }
    if kind:
        requests, source_columns["kind"] = (
            requests.withColumn("kind", F.lit(kind)),
            "kind",
        )
    return requests.selectExpr(
        *(
            f"CAST({source_columns.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in _REQUEST_COLUMNS.items()
        )
    )


def build_change_set(requests: DataFrame) -> DataFrame:
    """Add ``phase``, ``step`` and ``request_id``. The id is a content hash, so it is stable across runs."""
    new_columns = {
        "phase": mapped(
            "kind",
            {kind: schedule.phase for kind, schedule in SCHEDULE_BY_KIND.items()},
        ),
        "step": mapped(
            "kind", {kind: schedule.step for kind, schedule in SCHEDULE_BY_KIND.items()}
        ),
        "request_id": F.sha2(F.to_json(F.array(*_CONTENT_COLUMNS)), 256),
    }
    return requests.withColumns(new_columns).select(*COLUMNS)


def change_set(*requests: DataFrame) -> DataFrame:
    """Union the results of ``of_kind`` and deduplicate by ``request_id``, keeping the earliest occurrence."""
    return first_per_key(
        build_change_set(union_by_name(requests)), "request_id", "row_id", "seq"
    ).select(*COLUMNS)


def with_targets(changes: DataFrame) -> DataFrame:
    """Add each request's ``resource_type`` and, for patches and deletes, its ``target_id``."""
    is_create = F.col("method") == "POST"
    segments = F.split("path", "/")
    created_type = F.coalesce(
        F.get_json_object("body", "$.data.type"), F.lit(FILE_TYPE)
    )
    target_type = F.array_join(F.slice(segments, -3, 2), "--")
    return changes.withColumns(
        {
            "resource_type": F.when(is_create, created_type).otherwise(target_type),
            "target_id": F.when(~is_create, F.substring_index("path", "/", -1)),
        }
    )
