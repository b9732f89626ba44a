"""Recover from sender interruptions and retries: find requests to resend and duplicate records to delete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, record
from songshelf.functions.json_values import members, parse_object, value_at
from songshelf.functions.lists import null_to_empty_array
from songshelf.operators.changes import SENDING_ORDER
from songshelf.operators.export.relationships import links_at
from songshelf.operators.load import replies as reading
from songshelf.operators.load.undoing import delete_phase
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import flag_matches, lookup_join
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.scratch import materialize

SEND = "send"
WAIT = "wait"
OUTDATED = "outdated"
REPAIR = "repair"

# Wildcard for a patch's field names: a delete supersedes earlier patches regardless of the fields they set.
_ALL_NAMES = "*"


def report_pending_requests(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Report each pending request with its ``tries``, ``last_status``, ``reason`` and the ``action`` to take.

    The reason is unanswered, failed, or not_applied if the site accepted it but returned a different parent or subjects.
    A malformed body needs repair. A patch is outdated once a later request has set the same fields on its record or
    deleted it. Other requests wait while their item has one pending in an earlier phase, and can otherwise be sent.
    """
    # Numeric ids reflect request creation order. Hash ids do not, so fall back to send order.
    has_numeric_ids = dict(changes.dtypes)["request_id"] != "string"
    requests = materialize(
        _with_request_state(
            changes,
            responses,
            F.col("request_id") if has_numeric_ids else F.struct(*SENDING_ORDER),
        )
    )
    is_patch = F.col("method") == "PATCH"
    is_delete = F.col("method") == "DELETE"
    applied = requests.filter(F.col("done") & (is_patch | is_delete))
    field_names = F.when(is_delete, _ALL_NAMES).otherwise(F.col("names")).alias("names")
    latest_applied = applied.groupBy("target_id", field_names).agg(
        F.max("place").alias("last_place")
    )

    pending = requests.filter(~F.col("done"))
    pending_patches = pending.filter(is_patch).withColumn(
        "names", F.explode(F.array("names", F.lit(_ALL_NAMES)))
    )
    superseded = lookup_join(
        pending_patches, latest_applied, ["target_id", "names"], "inner"
    ).filter("last_place > place")
    classified = flag_matches(
        pending, superseded.select("request_id").distinct(), "outdated"
    )
    classified = classified.withColumn(
        "action", F.when(F.col("broken"), REPAIR).when(F.col("outdated"), OUTDATED)
    )
    blocking = classified.filter(~F.col("action").eqNullSafe(OUTDATED)).groupBy(
        "file_identifier"
    )
    next_phases = blocking.agg(F.min("phase").alias("first_phase"))
    reason = (
        F.when(F.col("ok").isNull(), "unanswered")
        .when(F.col("ok"), "not_applied")
        .otherwise("failed")
    )
    return lookup_join(classified, next_phases, "file_identifier").select(
        "request_id",
        "kind",
        "phase",
        "file_identifier",
        F.coalesce("tries", F.lit(0)).alias("tries"),
        "last_status",
        reason.alias("reason"),
        F.coalesce(
            "action",
            F.when(F.col("phase") > F.col("first_phase"), WAIT).otherwise(SEND),
        ).alias("action"),
    )


def filter_requests_by_action(
    action: str, changes: DataFrame, report: DataFrame
) -> DataFrame:
    """Return the unmodified requests to which ``report_pending_requests`` assigned the given action."""
    return changes.join(
        report.filter(F.col("action") == action), "request_id", "left_semi"
    )


def plan_duplicate_deletes(
    changes: DataFrame, responses: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Plan a delete, with its ``phase``, for each unused duplicate record from a retried create request.

    Records that any request patches or references are kept. If there are none, the earliest record is kept.
    ``kept_id`` is the earliest record kept for the request. Records that are already deleted are ignored.
    """
    method = F.col("method")
    requests = changes.filter(method.isin("POST", "DELETE")).select(
        "request_id", "method", "target_id"
    )
    outcomes = reading.answers(
        requests, responses, value_at("record", "$.id").alias("id")
    ).select(
        F.when(
            F.col("ok"),
            F.when(method == "POST", F.col("id")).otherwise(F.col("target_id")),
        ).alias("record_id"),
        F.when(method == "POST", F.struct("seq", "request_id")).alias("made"),
        (method == "DELETE").alias("deleted"),
    )
    referenced_ids = F.array_append(
        _linked_ids(parse_object("body")), F.when(method == "PATCH", F.col("target_id"))
    )
    references = changes.select(
        F.explode_outer(referenced_ids).alias("record_id"), F.lit(True).alias("used")
    )
    aggregates = (
        F.min("made").alias("made"),
        F.bool_or("deleted").alias("deleted"),
        F.count("used").alias("uses"),
    )
    record_states = (
        union_by_name([outcomes, references]).groupBy("record_id").agg(*aggregates)
    )
    active = record_states.filter(
        F.col("record_id").isNotNull() & F.col("made").isNotNull() & ~F.col("deleted")
    )
    records = materialize(
        active.select("record_id", "made.*", (F.col("uses") == 0).alias("unused"))
    )

    kept_id = F.min_by("record_id", F.struct("unused", "seq")).alias("kept_id")
    duplicate_groups = (
        records.groupBy("request_id")
        .agg(kept_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    retried_requests = duplicate_groups.join(
        changes.select("request_id", "kind", "file_identifier", "resource_type"),
        "request_id",
    )
    duplicates = lookup_join(
        records.filter("unused"), retried_requests, "request_id", "inner"
    ).filter("record_id <> kept_id")
    resource_path = F.replace("resource_type", F.lit("--"), F.lit("/"))
    return duplicates.select(
        "record_id",
        "seq",
        "kept_id",
        "request_id",
        "kind",
        "file_identifier",
        delete_phase().alias("phase"),
        F.lit("DELETE").alias("method"),
        F.concat_ws("/", F.lit(site.api_root), resource_path, "record_id").alias(
            "path"
        ),
    )


def _with_request_state(
    changes: DataFrame, responses: DataFrame, sort_key: Column
) -> DataFrame:
    """Return each request without its body, with its response state and a ``done`` flag."""
    states = materialize(reading.get_request_states(changes, responses))
    child_key = ["file_identifier", "target_id"]
    child_results = reading.get_child_patch_results(changes, states).select(
        *child_key, (F.col("result") == reading.PATCHED).alias("took")
    )
    subject_results = reading.verify_subject_patches(changes, states).withColumn(
        "took", F.col("status") == reading.CONFIRMED
    )
    patch_results = union_by_name(
        [
            lookup_join(
                reading.filter_child_patches(changes).select("request_id", *child_key),
                child_results,
                child_key,
            ),
            subject_results,
        ]
    )

    def summarize_body(body: Column) -> Column:
        field_maps = (
            value_at(body, f"$.data.{section}", "map<string, boolean>")
            for section in ("attributes", "relationships")
        )
        field_names = F.to_json(
            F.array(
                *(
                    F.sort_array(null_to_empty_array(F.map_keys(fields)))
                    for fields in field_maps
                )
            )
        )
        return F.array(
            record(broken=F.col("body").isNotNull() & body.isNull(), names=field_names)
        )

    summaries = changes.select(
        *("request_id", "kind", "phase", "file_identifier", "method", "target_id"),
        sort_key.alias("place"),
        F.inline_outer(bind(parse_object("body"), summarize_body)),
    )
    joined = summaries.join(states, "request_id", "left").join(
        patch_results["request_id", "took"], "request_id", "left"
    )
    is_done = F.coalesce(
        "took",
        F.col("ok") | (F.col("method") == "DELETE") & F.col("not_found"),
        F.lit(False),
    )
    return joined.select(
        *summaries.columns, "tries", "last_status", "ok", is_done.alias("done")
    )


def _linked_ids(body: Column) -> Column:
    relationships = null_to_empty_array(
        F.map_values(members(value_at(body, "$.data.relationships", "variant")))
    )
    return F.flatten(
        F.transform(
            relationships,
            lambda rel: null_to_empty_array(links_at(rel, "$.data")["id"]),
        )
    )
