"""Tests for recovery from interruptions, retries, replays and rollbacks, using synthetic requests, replies and logs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from songshelf.jobs import edits, loading, runs
from songshelf.jobs import replies as jobs
from songshelf.jobs.exports import build_catalog_snapshot
from songshelf.jobs.storage import store_catalog
from songshelf.operators.catalog import confirming
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import empty_table, read_table, read_tables
from tests.helpers import (
    children,
    with_row_numbers,
    select_columns,
    published_path,
    read_csv,
    read_parquet,
    read_requests,
    rows,
    write_csv,
    write_parquet,
)
from tests.test_load_jobs import ROW
from tests.test_reply_jobs import write_requests_and_replies, text

LOGIN_PAGE = "<html>Please log in</html>"
MINIMAL_ROW = ROW | dict.fromkeys(
    ["composer", "image", "copyright", "field_subjects", "field_publisher"], ""
)


@pytest.fixture
def out(spark, tmp_path):
    return tmp_path / "out"


@pytest.fixture
def authorities(tmp_path):
    terms = write_csv(
        tmp_path / "terms.csv",
        {"id": "r1", "taxonomy": "creator_r", "name": "composer"},
    )
    return terms, write_csv(tmp_path / "people.csv", {"id": "p1", "title": "Ada"})


def entry(kind: str, new_id: str | None = None, **overrides) -> dict:
    return {
        "kind": kind,
        "fileIdentifier": "k1",
        "new_id": new_id,
        "http_status": 200,
        **overrides,
    }


def record_run_replies(
    spark, run_dir: Path, log_dir: Path, log: str, replies: list[tuple], seq_offset: int
) -> str:
    """Log one reply per request, in order and numbered from 1, and return the path of the stored log."""
    reply_rows = (
        {"request_id": request["request_id"], "http_status": status, "reply": reply}
        for request, (status, reply) in zip(
            read_requests(run_dir), replies, strict=True
        )
    )
    path = write_parquet(
        log_dir.parent / f"run{seq_offset}.parquet",
        "sender_replies",
        *with_row_numbers("seq", *reply_rows),
    )
    jobs.log_sender_replies(
        spark, f"{run_dir}/requests", path, str(log_dir), log, seq_offset=seq_offset
    )
    return f"{log_dir}/{jobs.LOG}"


def test_patch_stays_pending_after_login_page_or_wrong_parent_reply(
    spark, tmp_path, out, authorities
):
    entries = [
        entry("item", "i1", nid=20),
        *(entry("credit", child_id) for child_id in ("c1", "c2", "c3")),
    ]
    sheet = write_csv(tmp_path / "sheet.csv", MINIMAL_ROW)
    log = write_csv(tmp_path / "log.csv", *with_row_numbers("seq", *entries))

    def get_pending_ids(log_path: str) -> list[str]:
        loading.resume_batch_load(spark, sheet, *authorities, str(out), log_path)
        return [request["body"]["data"]["id"] for request in read_requests(out)]

    assert get_pending_ids(log) == ["c1", "c2", "c3", "i1"]
    first_replies = [
        (200, LOGIN_PAGE),
        (200, text("c2", parent_id="7")),
        (200, text("c3", parent_id="20")),
        (200, LOGIN_PAGE),
    ]
    assert get_pending_ids(
        record_run_replies(spark, out, tmp_path / "stored", log, first_replies, 10)
    ) == ["c1", "c2", "i1"]
    second_replies = [
        (200, text("c1", parent_id=20)),
        (200, text("c2", parent_id=None)),
        (200, text("i1")),
    ]
    updated_log = record_run_replies(
        spark, out, tmp_path / "stored", log, second_replies, 20
    )
    assert get_pending_ids(updated_log) == ["c2"]
    loading.patch_child_parents(spark, updated_log, str(tmp_path / "alone"))
    assert read_requests(tmp_path / "alone") == read_requests(out)


def test_delete_is_retried_after_login_page_reply(spark, tmp_path, out):
    entries = [entry("item", "i1"), entry("credit", "c1"), entry("pdf", "f1")]
    log = write_csv(tmp_path / "log.csv", *with_row_numbers("seq", *entries))
    sheet = write_csv(tmp_path / "sheet.csv", MINIMAL_ROW | {"fileIdentifier": "k2"})
    loading.roll_back_dropped_rows(spark, sheet, log, str(out))
    updated_log = record_run_replies(
        spark,
        out,
        tmp_path / "stored",
        log,
        [(200, LOGIN_PAGE), (204, None), (404, "{}")],
        10,
    )
    loading.roll_back_dropped_rows(spark, sheet, updated_log, str(out))
    assert select_columns(read_requests(out), "path") == [
        ("jsonapi/node/collection_item/i1",)
    ]


def test_rollback_includes_patched_records(spark, tmp_path, out):
    entries = [
        entry("item", "i1"),
        entry("credit", "c1"),
        entry("child_patch", "c1"),
        entry("item_edit", "i1"),
    ]
    log = write_csv(tmp_path / "log.csv", *with_row_numbers("seq", *entries))
    sheet = write_csv(tmp_path / "sheet.csv", MINIMAL_ROW | {"fileIdentifier": "k2"})
    loading.roll_back_dropped_rows(spark, sheet, log, str(out))
    assert [request["kind"] for request in read_requests(out)] == [
        "item_undo",
        "credit_undo",
    ]


def test_orphan_cleanup_unlinks_before_deleting_and_retries_failed_deletes(
    spark, tmp_path, out
):
    pages = [entry("image", f"m{page}", file_id=f"f{page}") for page in range(3)]
    unlinked_credit = entry("credit", "c1", person_id="p1", fileIdentifier="k2")
    load = [*pages, unlinked_credit, entry("item", "i1"), entry("item_patch")]
    rollback = [
        entry("delete", target_id=target_id, http_status=204)
        for target_id in ("f1", "p1")
    ]
    cleanup = [
        entry("item_edit", "i1"),
        entry("image_undo", "m1", target_id="m1", http_status=204),
    ]
    cleanup.append(entry("credit_undo", target_id="c1", http_status=200))
    log, rollback_log, cleanup_log = (
        write_csv(tmp_path / f"{run_id}.csv", *with_row_numbers("seq", *entries))
        for run_id, entries in enumerate([load, rollback, cleanup])
    )
    runs.delete_orphaned_records(spark, [f"1={rollback_log}"], str(out), log)
    patch, image_delete, credit_delete = read_requests(out)
    assert (patch["kind"], patch["path"]) == (
        "item_edit",
        "jsonapi/node/collection_item/i1",
    )
    assert [
        page["id"]
        for page in patch["body"]["data"]["relationships"]["field_images"]["data"]
    ] == ["m0", "m2"]
    assert (image_delete["method"], image_delete["path"]) == (
        "DELETE",
        "jsonapi/paragraph/collection_item_image/m1",
    )
    runs.delete_orphaned_records(
        spark, [f"1={rollback_log}", f"2={cleanup_log}"], str(out), log
    )
    assert (
        read_requests(out) == [credit_delete]
        and credit_delete["path"] == "jsonapi/paragraph/collection_name/c1"
    )


def test_duplicate_sequence_number_is_rejected_even_for_retried_request(
    spark, tmp_path, out
):
    requests = [{"kind": "item", "method": "POST"}]
    jobs.log_sender_replies(
        spark,
        *write_requests_and_replies(tmp_path / "1", requests, [(1, 500, None)]),
        str(out),
    )
    retry_paths = write_requests_and_replies(
        tmp_path / "2", requests, [(1, 201, text("i1"))]
    )
    with pytest.raises(
        jobs.DuplicateSequenceNumberError, match="seq_offset of 1 or more"
    ):
        jobs.log_sender_replies(spark, *retry_paths, str(out))
    for _ in range(2):
        jobs.log_sender_replies(spark, *retry_paths, str(out), seq_offset=1)
    assert select_columns(read_parquet(out, jobs.LOG), "seq", "new_id") == [
        (1, None),
        (2, "i1"),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_replayed_batch_does_not_restore_stale_or_deleted_records(
    spark, tmp_path, out, bucketed
):
    (tmp_path / "export.jsonl").write_text(
        "\n".join(text(item_id, title="Old") for item_id in ("i1", "i2"))
    )
    catalog_dir = str(tmp_path / "site")
    build_catalog_snapshot(
        spark, f"{tmp_path}/export.jsonl", catalog_dir, layout="lines"
    )
    if bucketed:
        store_catalog(spark, catalog_dir, catalog_dir, buckets=2)
    requests = [{}, {"method": "DELETE", "target_id": "i2"}]
    first_batch = write_requests_and_replies(
        tmp_path / "a",
        requests,
        [(1, 200, text(item_id, title="A")) for item_id in ("i1", "i2")],
    )
    second_batch = write_requests_and_replies(
        tmp_path / "b", requests, [(1, 200, text("i1", title="B")), (2, 204, None)]
    )
    jobs.apply_replies_to_catalog(spark, *first_batch, catalog_dir, str(out))
    with pytest.raises(
        jobs.DuplicateSequenceNumberError, match="seq_offset of 2 or more"
    ):
        jobs.apply_replies_to_catalog(spark, *second_batch, catalog_dir, str(out))
    jobs.apply_replies_to_catalog(
        spark, *second_batch, catalog_dir, str(out), seq_offset=2
    )
    input_dir, output_dir = (
        (catalog_dir, out) if bucketed else (out, tmp_path / "elsewhere")
    )
    jobs.apply_replies_to_catalog(spark, *first_batch, str(input_dir), str(output_dir))
    assert rows(read_table(spark, str(output_dir), "site_items"), "id", "title") == [
        ("i1", "B")
    ]


@pytest.mark.parametrize("name", ["site_items", "site_terms"])
def test_out_of_order_batches_match_single_batch_result(spark, odd_dir, name):
    initial_df, changes_df, replies_df = read_tables(
        spark, odd_dir, name, "change_set", "replies"
    )

    def apply_batches(*batch_filters: str) -> list[tuple]:
        table_df = initial_df.withColumn("other_attributes", F.lit('{"a":1}'))
        watermarks_df = empty_table(spark, confirming.WATERMARK_COLUMNS)
        for batch_filter in batch_filters:
            aggregated_df = confirming.aggregate_responses(
                changes_df, replies_df.filter(batch_filter)
            )
            confirmed_df = materialize(
                confirming.get_confirmed_changes(aggregated_df, watermarks_df)
            )
            table_df = materialize(
                confirming.apply_changes(table_df, name, confirmed_df)
            )
            watermarks_df = confirming.advance_marks(watermarks_df, confirmed_df)
        return rows(table_df.select(F.to_json(F.struct("*"))))

    late_delete_filters = (
        "http_status <> 204 AND seq % 3 > 0",
        "http_status = 204 AND seq % 3 > 0",
    )
    assert (
        apply_batches(*late_delete_filters, "seq % 3 = 0", "seq < 350")
        == apply_batches("true")
        != apply_batches("seq < 350")
    )


def test_change_set_resumes_until_only_malformed_and_outdated_requests_remain(
    spark, tmp_path, out
):
    def make_post(kind: str, phase: int, **overrides) -> dict:
        return {
            "kind": kind,
            "method": "POST",
            "phase": phase,
            "file_identifier": "k1",
            **overrides,
        }

    subject_patch = {"kind": "item_edit", "target_id": "i7", "body": text("i7", ["a"])}
    child_patch = {
        "kind": "child_patch",
        "file_identifier": "k2",
        "target_id": "c1",
        "body": text("c1", parent_id=5),
    }
    requests = [
        make_post("scan", 1),
        make_post("item", 3),
        subject_patch,
        subject_patch,
        child_patch,
        {"method": "DELETE", "target_id": "f1"},
    ]
    requests.append(make_post("term", 1, file_identifier=None, body='{"data": '))
    replies = [
        (1, 500, None),
        (1, 201, LOGIN_PAGE),
        (4, 200, subject_patch["body"]),
        (5, 200, text("c1")),
        (6, 404, None),
    ]
    jobs.resume_change_set(
        spark, *write_requests_and_replies(tmp_path / "1", requests, replies), str(out)
    )
    assert published_path(out, "report.csv").is_file()
    assert select_columns(
        read_csv(out, "report.csv"),
        "request_id",
        "tries",
        "last_status",
        "reason",
        "action",
    ) == [
        ("1", "2", "201", "failed", "send"),
        ("2", "0", "", "unanswered", "wait"),
        ("3", "0", "", "unanswered", "outdated"),
        ("5", "1", "200", "not_applied", "send"),
        ("7", "0", "", "unanswered", "repair"),
    ]
    assert select_columns(read_requests(out), "request_id", "phase", "body") == [
        (1, 1, None),
        (5, 4, json.loads(child_patch["body"])),
    ]
    assert select_columns(read_csv(out, "quarantine.csv"), "body") == [('{"data": ',)]
    replies += [(1, 201, text("f2")), (5, 200, child_patch["body"])]
    jobs.resume_change_set(
        spark, *write_requests_and_replies(tmp_path / "2", requests, replies), str(out)
    )
    assert select_columns(read_requests(out), "request_id") == [(2,)]


def test_deletes_only_unreferenced_duplicates_starting_with_items(spark, tmp_path, out):
    term_request = {
        "kind": "term",
        "method": "POST",
        "resource_type": "taxonomy_term--subjects",
    }
    item_request = {"kind": "item", "method": "POST", "body": text("", ["t2"])}
    requests = [term_request, item_request, {"method": "DELETE", "target_id": "i1"}]
    replies = [
        (1 + new_id.startswith("i"), 201, text(new_id))
        for new_id in ("t1", "t2", "t2", "i1", "i2", "i3")
    ]
    jobs.delete_duplicate_records(
        spark,
        *write_requests_and_replies(
            tmp_path / "1", requests, [*replies, (3, 204, None)]
        ),
        str(out),
    )
    assert published_path(out, "log.csv").is_file()
    assert select_columns(read_csv(out, "log.csv"), "record_id", "kept_id") == [
        ("i3", "i2"),
        ("t1", "t2"),
    ]
    deletes = read_requests(out)
    assert select_columns(deletes, "phase", "path") == [
        (1, "jsonapi/node/collection_item/i3"),
        (3, "jsonapi/taxonomy_term/subjects/t1"),
    ]
    jobs.delete_duplicate_records(
        spark, *write_requests_and_replies(tmp_path / "2", requests, replies), str(out)
    )
    assert [
        request for request in read_requests(out) if not request["path"].endswith("i2")
    ] == deletes


@pytest.fixture
def three_runs(tmp_path):
    """Write logs for a load, a rollback with one failed image delete, and a reload interrupted after one scan."""
    pages = {"b": "/scans/b.jpg", "a": "/scans/a.jpg"}
    load = [entry("scan", f"f{page}", filename=path) for page, path in pages.items()]
    load += [
        entry("image", f"m{page}", filename=path, file_id=f"f{page}")
        for page, path in pages.items()
    ]
    load += [entry("item", "i1", nid=20), entry("item_patch")]
    deletes = [
        entry("delete", target_id=target_id, http_status=status)
        for target_id, status in (("mb", 200), ("fb", 404))
    ]
    rollback = [
        {**row, "run_id": 1, "line": 1}
        for row in with_row_numbers("entry_id", *deletes)
    ]
    reload_log = write_csv(
        tmp_path / "reload.csv", entry("scan", "fb2", filename=pages["b"], seq=1)
    )
    later_logs = [
        f"2={reload_log}",
        write_csv(tmp_path / "rollback.csv", *rollback, *rollback),
    ]
    return write_csv(tmp_path / "load.csv", *with_row_numbers("seq", *load)), later_logs


def test_run_logs_merge_idempotently_into_history_readable_by_load_jobs(
    spark, tmp_path, out, three_runs
):
    log, later_logs = three_runs
    runs.merge_run_logs(spark, later_logs[:1], str(out), log)
    runs.merge_run_logs(spark, later_logs, str(out))
    history = select_columns(
        read_parquet(out, runs.HISTORY), "seq", "run_id", "line", "undone_at"
    )
    assert history[:6] == [
        (seq, None, seq, 8 if seq in (1, 3, 6) else None) for seq in range(1, 7)
    ]
    assert history[6:] == [(7, 1, 1, None), (8, 1, 1, None), (9, 2, 1, None)]
    assert select_columns(
        read_csv(out, "stranded.csv"), "record_id", "lost", "lost_id"
    ) == [("mb", "file", "fb")]
    loading.create_image_requests(
        spark, f"{out}/{runs.HISTORY}", str(tmp_path / "images")
    )
    assert select_columns(read_requests(tmp_path / "images"), "file_id") == [("fb2",)]


def test_merging_logs_with_same_run_id_preserves_distinct_entries(spark, tmp_path, out):
    logs = [
        write_csv(tmp_path / f"{new_id}.csv", entry("item", new_id, seq=1))
        for new_id in ("i1", "i2")
    ]
    runs.merge_run_logs(spark, [f"1={log}" for log in logs * 2], str(out))
    assert select_columns(read_parquet(out, runs.HISTORY), "new_id") == [
        ("i1",),
        ("i2",),
    ]


def test_reload_preserves_page_order(spark, tmp_path, out, authorities, three_runs):
    log, later_logs = three_runs
    image_log = write_csv(
        tmp_path / "more.csv",
        entry("image", "mb2", filename="/scans/b.jpg", file_id="fb2", seq=1),
    )
    sheet = write_csv(tmp_path / "sheet.csv", MINIMAL_ROW | {"image": ROW["image"]})
    runs.reload_rolled_back_rows(
        spark, sheet, *authorities, [*later_logs, f"3={image_log}"], str(out), log
    )
    *child_patches, item_patch = read_requests(out)
    assert select_columns(child_patches, "kind") == [("child_patch",)] * 2
    assert [
        page["id"]
        for page in item_patch["body"]["data"]["relationships"]["field_images"]["data"]
    ] == ["mb2", "ma"]


def test_parent_child_references_are_repaired_in_single_run(spark, tmp_path, out):
    broken_item = {
        "id": "i1",
        "nid": 1,
        "field_people": children("c1", "gone", "c1"),
        "field_images": children("m1", "m2"),
    }
    tables = {
        "site_items": [
            broken_item,
            {"id": "i2", "nid": 2, "field_images": children("m2"), "title": "Sound"},
        ],
        "site_credits": [{"id": "c1", "revision_id": 2, "parent_id": "1"}],
        "site_images": [
            {"id": image_id, "revision_id": 1, "parent_id": "1.0"}
            for image_id in ("m1", "m2")
        ],
    }
    paths = (
        write_parquet(tmp_path / f"{name}.parquet", name, *records)
        for name, records in tables.items()
    )
    edits.repair_item_children(spark, *paths, str(out))
    assert published_path(out, "log.csv").read_text().splitlines()[1:] == [
        "i1,true,c1:2,m1:1|m2:1,2,m2,m1"
    ]
    child_patch, item_patch = (
        request["body"]["data"] for request in read_requests(out)
    )
    assert (child_patch["id"], child_patch["attributes"]) == ("m1", {"parent_id": 1})
    assert [
        len(relationship["data"])
        for relationship in item_patch["relationships"].values()
    ] == [1, 2]
    assert select_columns(
        read_parquet(out, "site_images.parquet"), "id", "parent_id"
    ) == [("m1", "1"), ("m2", "1.0")]
    edits.repair_item_children(
        spark, *(f"{out}/{name}.parquet" for name in tables), str(out)
    )
    assert read_requests(out) == read_csv(out, "log.csv") == []
