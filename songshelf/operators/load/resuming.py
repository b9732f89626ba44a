"""Derive load progress from the sheet and the log alone, and build the requests that can be sent next."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import mapped
from songshelf.functions.text import null_to_empty
from songshelf.operators.changes import SCHEDULE_BY_KIND, change_set, of_kind
from songshelf.operators.load import pending, requests, sheet_ids
from songshelf.operators.load.log import is_record_created, is_item_patched
from songshelf.operators.load.reconciling import TERM_KEY
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import lookup_join
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.scratch import materialize

_KINDS_BY_COUNT_COLUMN = {
    "open_terms": ["term"],
    "open_people": ["person"],
    "open_uploads": ["pdf", "scan"],
    "open_credits": ["credit"],
    "open_images": ["image"],
    "open_items": ["item"],
    "open_patches": ["item_patch"],
}


def get_completed_work(log: DataFrame) -> DataFrame:
    """Materialize successful entries without response bodies, partitioned by kind, so the full log is scanned once.

    Failed scans are kept to preserve page order, and failed child patches so that they are retried.
    """
    is_relevant = (
        is_record_created()
        | is_item_patched()
        | F.col("kind").isin("scan", "child_patch")
    )
    return materialize(
        log.filter(is_relevant).drop("reply", "logged_at"), partition_by=["kind"]
    )


def get_pending_work(
    sheet: DataFrame, terms: DataFrame, people: DataFrame, completed: DataFrame
) -> DataFrame:
    """Return one narrow row per item and pending request, with its ``kind``, ``phase`` and identifying columns."""
    pending_by_kind = {
        "term": pending.get_term_mentions(sheet, terms, completed)
        .select("file_identifier", *TERM_KEY)
        .distinct(),
        "person": pending.get_name_mentions(sheet, people, completed)
        .select("file_identifier", "title")
        .distinct(),
        "credit": pending.credits(sheet, people, terms, completed),
        "image": pending.scans(completed),
        "item": pending.get_sheet_rows(sheet.select("file_identifier"), completed),
        "child_patch": pending.get_children_with_failed_patches(
            completed
        ).withColumnRenamed("kind", "child_kind"),
        "item_patch": pending.get_unpatched_items(completed),
    }
    tagged = (
        df.withColumn("kind", F.lit(kind)) for kind, df in pending_by_kind.items()
    )
    return union_by_name([*tagged, pending.get_uploads(sheet, completed)]).withColumn(
        "phase", _phase()
    )


def summarize_load_progress(sheet: DataFrame, work: DataFrame) -> DataFrame:
    """Return pending request counts and the ``next_phase`` for each sheet item. The phase is null once it is loaded."""
    sheet_items = sheet.filter(F.col("file_identifier").isNotNull()).select(
        "file_identifier", F.lit(True).alias("listed")
    )
    by_item = union_by_name([work, sheet_items]).groupBy("file_identifier")
    progress = by_item.agg(
        *(
            F.count_if(F.col("kind").isin(kinds)).alias(name)
            for name, kinds in _KINDS_BY_COUNT_COLUMN.items()
        ),
        F.min("phase").alias("next_phase"),
        F.bool_or("listed").alias("listed"),
    )
    return progress.filter("listed").drop("listed")


def build_next_changes(
    sheet: DataFrame,
    terms: DataFrame,
    completed: DataFrame,
    work: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build the change set for each item's next phase. ``work`` should be materialized ``get_pending_work`` output.

    A term or person needed by several items is requested only once. Each item patch is accompanied by the pending
    patches for its children.
    """
    next_phases = summarize_load_progress(sheet, work).select(
        "file_identifier", F.col("next_phase").alias("phase")
    )
    ready_work = materialize(
        lookup_join(work, next_phases, next_phases.columns, "left_semi"),
        partition_by=["kind"],
    )
    return change_set(
        *map(of_kind, _generate_requests(sheet, terms, completed, ready_work, site))
    )


def build_pending_requests(
    sheet: DataFrame,
    terms: DataFrame,
    completed: DataFrame,
    work: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build the distinct pending requests for each sheet item, flagging those in its next phase as ``ready``.

    ``subject`` distinguishes requests of the same kind. ``work`` should be materialized.
    """
    key = ["file_identifier", "kind", "subject", "path"]
    all_requests = union_by_name(
        _generate_requests(sheet, terms, completed, work, site, "file_identifier")
    )
    deduplicated = (
        all_requests.groupBy(*key)
        .agg(F.min("body").alias("body"))
        .withColumn("phase", _phase())
    )
    next_phases = summarize_load_progress(sheet, work).select(
        "file_identifier", "next_phase"
    )
    is_ready = (F.col("phase") == F.col("next_phase")).alias("ready")
    return lookup_join(deduplicated, next_phases, "file_identifier", "inner").select(
        *key, "phase", is_ready, "body"
    )


def _phase() -> Column:
    return mapped(
        "kind", {kind: schedule.phase for kind, schedule in SCHEDULE_BY_KIND.items()}
    )


def _generate_requests(
    sheet: DataFrame,
    terms: DataFrame,
    completed: DataFrame,
    work: DataFrame,
    site: Site,
    *extra_keys: str
) -> Iterator[DataFrame]:
    """Yield one DataFrame per request type for the given work, with ``kind`` and ``subject`` columns."""

    def select_work(kinds: list[str], *columns: Column | str) -> DataFrame:
        return work.filter(F.col("kind").isin(kinds)).select(
            "file_identifier", *columns
        )

    def tag_requests(
        df: DataFrame, kind: Column | str, subject: Column | str
    ) -> DataFrame:
        return df.withColumns({"kind": F.lit(kind), "subject": F.concat(subject)})

    pending_rows = lookup_join(
        sheet, select_work(["item"]).distinct(), "file_identifier", "left_semi"
    )
    items = select_work(["item_patch"], "item_id", "item_nid")
    children = pending.get_item_children(items, completed)
    children_to_retry = select_work(
        ["child_patch"], "seq", F.col("child_kind").alias("kind"), "new_id", "item_nid"
    )
    uploads = requests.build_upload_requests(
        select_work(["pdf", "scan"], "kind", "row_id", "pos", "asset_path"), site
    )
    credits = requests.build_credit_requests(
        select_work(["credit"], "title", "person_id", "role_id"), site
    )
    child_patches = requests.build_child_patches(
        union_by_name(
            [pending.get_unpatched_children(children, completed), children_to_retry]
        ),
        site,
    )
    yield tag_requests(
        requests.build_term_requests(
            select_work(["term"], *TERM_KEY), site, extra_keys
        ),
        "term",
        "name",
    )
    yield tag_requests(
        requests.build_person_requests(
            select_work(["person"], "title"), site, extra_keys
        ),
        "person",
        "title",
    )
    yield tag_requests(uploads, F.col("kind"), "asset_path")
    yield tag_requests(
        credits, "credit", F.concat_ws(":", "person_id", null_to_empty("role_id"))
    )
    yield tag_requests(
        requests.build_image_requests(
            select_work(["image"], "seq", "filename", "file_id"), site
        ),
        "image",
        "file_id",
    )
    yield tag_requests(
        requests.build_item_requests(
            sheet_ids.with_linked_ids(pending_rows, terms, completed), site
        ),
        "item",
        "row_id",
    )
    yield tag_requests(child_patches, "child_patch", "child_id")
    yield tag_requests(
        requests.build_item_patches(items, children, site), "item_patch", "field_images"
    )
