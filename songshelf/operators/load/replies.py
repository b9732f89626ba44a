"""Derive request outcomes and load log entries from the sender's responses to a change set.

Each response has a ``request_id``, a ``seq`` in send order, the ``http_status`` and the raw body in ``reply``. A
request may have no response or very many, and a response may be stored twice. To limit shuffle size and skew, only a
few fields of each response are shuffled, after partial aggregation by request in each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, record
from songshelf.functions.json_values import parse_object, value_at
from songshelf.functions.lists import join_cell, last_element
from songshelf.functions.text import empty_to_null
from songshelf.operators.changes import ENTITY_COLUMNS
from songshelf.operators.load.log import DELETED, FAILED_UPLOAD, NOT_FOUND
from songshelf.operators.skew import lookup_join
from songshelf.site import DEFAULT_SITE, Site

PATCHED, CONFIRMED = "patched", "confirmed"

# Request kinds that are logged with ``FAILED_UPLOAD`` when the response body is not a JSON object.
_UPLOAD_KINDS = ("pdf", "scan", "image", "replacement")
_REVISED_KINDS = ("credit", "image", "child_patch")


def answers(
    changes: DataFrame, responses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join responses to their requests, returning the request columns, ``seq``, ``columns`` and an ``ok`` flag.

    ``columns`` may reference the parsed ``document`` and, if the site accepted the request, its ``record``.
    A delete succeeds with status 204, and any other request succeeds if it returns a record.
    """
    return _with_success_flag(
        lookup_join(
            _parse_responses(responses, "request_id", *columns),
            changes,
            "request_id",
            "inner",
        )
    )


def build_log_entries(
    changes: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build one load log entry per response, with the site-generated ids, an ``ok`` flag and the record's ``link``.

    A request without a response gets no entry, so it stays pending. A request that was sent twice gets two entries.
    """
    return _build_entries(changes, responses, site).drop("took")


def build_stored_entries(
    changes: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Like ``build_log_entries``, but in stored format: applied edits and deletes have their target id in ``new_id``.

    An edit is applied if its response is successful; a child patch also needs the returned parent to match the one
    sent. A delete is applied if the record no longer exists. All others stay pending, regardless of status.
    """
    applied_target_id = F.when(
        F.col("took") & (F.col("kind") != "item_patch"), F.col("target_id")
    )
    overrides = {
        "new_id": F.coalesce("new_id", applied_target_id),
        "request_id": F.col("request_id").cast("string"),
    }
    return _build_entries(changes, responses, site).withColumns(overrides).drop("took")


def reply_numbers(log: DataFrame) -> DataFrame:
    """Return the ``seq`` and a ``content`` hash for each row of a log or a batch of responses."""
    request_id = F.col("request_id") if "request_id" in log.columns else F.lit(None)
    hash_inputs = (
        column.cast("string")
        for column in (request_id, F.col("http_status"), empty_to_null("reply"))
    )
    return log.select(
        "seq",
        F.xxhash64(F.col("logged_at").cast("timestamp"), *hash_inputs).alias("content"),
    )


def find_seq_conflicts(seq_hashes: DataFrame) -> DataFrame:
    """Return each ``seq`` that has more than one distinct content hash in the output of ``reply_numbers``."""
    has_conflict = (F.min("content") != F.max("content")).alias("reused")
    return seq_hashes.groupBy("seq").agg(has_conflict).filter("reused").select("seq")


def find_unmatched_responses(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct responses whose ``request_id`` is null or not in the change set."""
    return lookup_join(
        responses, changes.select("request_id"), "request_id", "left_anti"
    ).distinct()


def unanswered(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that have no response."""
    return changes.join(
        responses.select("request_id").distinct(), "request_id", "left_anti"
    )


def get_request_states(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate responses by request into ``tries``, ``last_status``, and whether any was ``ok`` or ``not_found``.

    ``seq``, ``parent``, ``subject_ids`` and the last error's ``detail`` come from the latest successful response,
    or from the latest response if none succeeded.
    """
    detail = last_element(
        value_at("document", "$.errors", "array<struct<detail: string>>")
    )["detail"]
    fields = {
        "parent": _extract_parent("reply"),
        "subject_ids": _subject_ids(F.col("document")),
        "detail": detail,
    }
    columns = (column.alias(name) for name, column in fields.items())
    by_request = answers(
        changes.select("request_id", "method"), responses, "http_status", *columns
    ).groupBy("request_id")
    return by_request.agg(
        F.count_distinct("seq").alias("tries"),
        F.max_by("http_status", "seq").alias("last_status"),
        F.bool_or("ok").alias("ok"),
        F.bool_or(F.col("http_status").eqNullSafe(NOT_FOUND)).alias("not_found"),
        *(
            F.max_by(name, F.struct("ok", "seq")).alias(name)
            for name in ("seq", *fields)
        ),
    )


def filter_child_patches(changes: DataFrame) -> DataFrame:
    """Return the child patch requests with a non-null ``file_identifier`` and ``target_id``."""
    return changes.filter(F.col("kind") == "child_patch").dropna(
        subset=["file_identifier", "target_id"]
    )


def get_child_patch_results(
    changes: DataFrame, states: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the first ``request_id`` and the ``result`` for each item and child pair with a patch request.

    The result is unanswered, failed, patched or wrong_parent. The latest successful response decides between the
    last two. Parent ids are compared as strings.
    """
    patches = filter_child_patches(changes).select(
        "request_id", "file_identifier", "target_id", "resource_type", _sent_parent()
    )
    first = F.min(F.struct("request_id", "resource_type"))
    last = F.max(F.struct("ok", "seq", "parent", "sent_parent"))
    result = (
        F.when(last["ok"].isNull(), "unanswered")
        .when(~last["ok"], "failed")
        .when(last["parent"] == last["sent_parent"], PATCHED)
        .otherwise("wrong_parent")
    )
    by_child = patches.join(states, "request_id", "left").groupBy(
        "file_identifier", "target_id"
    )
    return by_child.agg(
        first["request_id"].alias("request_id"),
        (first["resource_type"] == site.credit_type).alias("is_credit"),
        result.alias("result"),
    )


def build_child_patch_report(results: DataFrame) -> DataFrame:
    """Summarize ``get_child_patch_results`` per item: credit and image results in request order, with counts."""

    def format_results(condition: Column) -> Column:
        entry = F.struct(
            "request_id", F.concat_ws(":", "target_id", "result").alias("label")
        )
        return join_cell(
            F.sort_array(F.collect_list(F.when(condition, entry)))["label"]
        )

    is_credit = F.col("is_credit")
    return results.groupBy("file_identifier").agg(
        F.count_if(is_credit).alias("total_credits"),
        F.count_if(~is_credit).alias("total_images"),
        format_results(is_credit).alias("credit_patches"),
        format_results(~is_credit).alias("image_patches"),
        F.count_if(F.col("result") != PATCHED).alias("open_children"),
    )


def get_pending_child_patches(changes: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first request for each child that has not been successfully patched."""
    return changes.join(
        results.filter(F.col("result") != PATCHED), "request_id", "left_semi"
    )


def verify_subject_patches(changes: DataFrame, states: DataFrame) -> DataFrame:
    """Compare the subject ids sent in each item edit with those the site returned.

    The status (unanswered, failed, confirmed or mismatch) is based on the latest successful response, or on the
    latest response if none succeeded.
    """
    edits = changes.filter(F.col("kind") == "item_edit")
    parsed_body = bind(
        parse_object("body"),
        lambda body: F.array(record(sent=F.array_distinct(_subject_ids(body)))),
    )
    patches = edits.select(
        "request_id", "target_id", F.inline_outer(parsed_body)
    ).filter(F.col("sent").isNotNull())
    returned_ids = F.when(F.col("ok"), F.col("subject_ids"))
    status = (
        F.when(F.col("ok").isNull(), "unanswered")
        .when(returned_ids.isNull(), "failed")
        .when(F.sort_array(returned_ids) == F.sort_array("sent"), CONFIRMED)
        .otherwise("mismatch")
    )
    return patches.join(states, "request_id", "left").select(
        "request_id",
        F.col("target_id").alias("item_id"),
        status.alias("status"),
        F.array_size("sent").cast("bigint").alias("sent_count"),
        F.array_size(returned_ids).cast("bigint").alias("new_subjects_count"),
        F.array_size(F.array_distinct(returned_ids))
        .cast("bigint")
        .alias("distinct_subjects_count"),
        join_cell(F.sort_array(F.array_except("sent", returned_ids))).alias("lost_ids"),
        join_cell(F.sort_array(F.array_except(returned_ids, "sent"))).alias(
            "extra_ids"
        ),
        F.when(returned_ids.isNull(), F.col("detail")).alias("error"),
    )


def _parse_responses(responses: DataFrame, *columns: Column | str) -> DataFrame:
    is_accepted = (
        F.col("http_status").between(200, 299)
        & value_at("document", "$.data.id").isNotNull()
    )
    parsed = responses.withColumn("document", parse_object("reply"))
    return parsed.withColumn(
        "record", F.when(is_accepted, value_at("document", "$.data", "variant"))
    ).select(
        "seq",
        *columns,
        F.col("record").isNotNull().alias("_has_record"),
        F.col("http_status").eqNullSafe(DELETED).alias("_deleted"),
    )


def _with_success_flag(responses: DataFrame) -> DataFrame:
    ok = F.when(F.col("method") == "DELETE", F.col("_deleted")).otherwise(
        F.col("_has_record")
    )
    return responses.withColumn("ok", ok).drop("_has_record", "_deleted")


def _build_entries(changes: DataFrame, responses: DataFrame, site: Site) -> DataFrame:
    """Build log entries with a ``took`` flag that marks applied requests.

    Response bodies are shuffled only once, to deduplicate by ``seq``. Request metadata is joined on the same key.
    """
    requests = changes.select(
        "request_id", "kind", "method", "target_id", *ENTITY_COLUMNS, _sent_parent()
    )
    requests_by_seq = lookup_join(
        responses.select("seq", "request_id"), requests, "request_id", "inner"
    ).dropDuplicates(["seq"])
    parsed = _parse_responses(
        responses.dropDuplicates(["seq"]),
        "logged_at",
        "http_status",
        "reply",
        F.col("document").isNull().alias("unreadable"),
        value_at("record", "$.id").alias("record_id"),
        value_at("record", f"$.attributes['{site.number_attribute}']", "bigint").alias(
            "nid"
        ),
        value_at(
            "record", f"$.attributes['{site.revision_attribute}']", "bigint"
        ).alias("revision_id"),
        value_at("record", "$.links.self.href").alias("link"),
    )
    kind, ok = F.col("kind"), F.col("ok")
    failed_upload = F.when(
        kind.isin(*_UPLOAD_KINDS) & F.col("unreadable"), FAILED_UPLOAD
    )
    is_applied = (
        F.when(
            F.col("method") == "DELETE", F.col("http_status").isin(DELETED, NOT_FOUND)
        )
        .when(
            kind == "child_patch",
            ok & (_extract_parent("reply") == F.col("sent_parent")),
        )
        .otherwise(ok)
    )
    return _with_success_flag(parsed.join(requests_by_seq, "seq")).select(
        "seq",
        "logged_at",
        "kind",
        *ENTITY_COLUMNS,
        failed_upload.when(F.col("method") == "POST", F.col("record_id")).alias(
            "new_id"
        ),
        F.when(kind == "item", F.col("nid")).alias("nid"),
        F.when(kind.isin(*_REVISED_KINDS), F.col("revision_id")).alias("revision_id"),
        "http_status",
        "reply",
        "request_id",
        "target_id",
        "ok",
        "link",
        is_applied.alias("took"),
    )


def _extract_parent(json_column: str) -> Column:
    """Extract ``parent_id`` from a JSON column as a string, so that 12 and 12.0 stay distinct."""
    return F.get_json_object(json_column, "$.data.attributes.parent_id")


def _sent_parent() -> Column:
    is_valid_patch = (F.col("kind") == "child_patch") & parse_object("body").isNotNull()
    return F.when(is_valid_patch, _extract_parent("body")).alias("sent_parent")


def _subject_ids(document: Column) -> Column:
    links = value_at(
        document,
        "$.data.relationships.field_subjects.data",
        "array<struct<id: string>>",
    )
    return F.array_compact(links["id"])
