"""Tests for the load jobs, individually and end to end."""

import json
from datetime import date
from itertools import count

import pytest

from songshelf.jobs import loading as jobs
from songshelf.jobs.replies import LOG, log_sender_replies
from songshelf.jobs.sheets import clean_catalog_sheet
from songshelf.operators.load.log import get_active_entries
from songshelf.site import Site
from songshelf.sources.sheets import MissingColumnsError
from tests.helpers import (
    at,
    with_row_numbers,
    select_columns,
    read_csv,
    read_parquet,
    read_requests,
    rows,
    settings,
    table,
    write_csv,
    write_parquet,
)

ROW = {
    "fileIdentifier": "k1",
    "title": "River Song",
    "field_box": "7",
    "field_publish_date_year": "1897.0",
    "composer": "Ada|Bo",
    "field_publisher": "Oak",
    "field_subjects": "Ships|Love",
    "field_instrumentation_metadata": "",
    "image": "b.jpg|a.jpg",
    "image_directory": "/scans",
    "copyright": "noCopyright",
    "pdf": "x.pdf",
    "pdf_directory": "/scans/",
}
RAW_ROW = {
    **dict.fromkeys(
        [
            "dc.description",
            "field_dedicatee",
            "dc.title.alternative",
            "field_publisher",
        ],
        "",
    ),
    "fileIdentifier": "item-007-010",
    "dc.title": "Tide",
    "field_item_author": "Ada (composer)",
    "field_publish_date_text": "1901",
    "field_subjects": "Love",
}


@pytest.fixture
def sheet(tmp_path):
    second_row = {
        **ROW,
        "fileIdentifier": "k2",
        "composer": "Bo",
        "image": "",
        "copyright": "",
        "field_subjects": "",
    }
    return write_csv(tmp_path / "sheet.csv", ROW, second_row)


@pytest.fixture
def terms(tmp_path):
    existing = [("t1", "subjects", "Love"), ("r1", "creator_r", "composer")]
    return write_csv(
        tmp_path / "terms.csv",
        *(dict(zip(("id", "taxonomy", "name"), term)) for term in existing),
    )


@pytest.fixture
def people(tmp_path):
    return write_csv(tmp_path / "people.csv", {"id": "p1", "title": "Ada"})


@pytest.fixture
def log(tmp_path):
    """Write the log of an interrupted load, with synthetic IDs and replies."""
    entries = with_row_numbers(
        "seq",
        {"kind": "term", "taxonomy": "subjects", "name": "Ships", "new_id": "t2"},
        {
            "kind": "term",
            "taxonomy": "publishers",
            "name": "Oak",
            "reply": '{"errors": [{"detail": "busy"}]}',
        },
        {
            "kind": "scan",
            "fileIdentifier": "k1",
            "filename": "/scans/b.jpg",
            "new_id": "f9",
        },
        {
            "kind": "scan",
            "fileIdentifier": "k1",
            "filename": "/scans/a.jpg",
            "new_id": "UPLOAD FAILED",
        },
        {
            "kind": "credit",
            "fileIdentifier": "k2",
            "person_id": "p7",
            "new_id": "c1",
            "revision_id": 5,
        },
        {"kind": "item", "fileIdentifier": "k2", "new_id": "i2", "nid": 20},
    )
    return write_csv(tmp_path / "log.csv", *entries)


def test_full_load_runs_in_phases_and_retries_failed_request(
    spark, tmp_path, sheet, terms, people
):
    out = tmp_path / "load"
    log_dir = tmp_path / "log"
    log = None
    seq_counter = count(1)
    batches = []

    def mock_reply(request):
        """Simulate the site's reply, failing the first PDF upload."""
        seq = next(seq_counter)
        failed = request["kind"] == "pdf" and len(batches) == 1
        attrs = request["body"]["data"]["attributes"] if request["body"] else {}
        body = {
            "data": {
                "id": f"{request['kind']}-{seq}",
                "attributes": attrs | {"nid": seq, "revision_id": seq + 9},
            }
        }
        request["made"] = body["data"]
        reply = (
            {"http_status": 500, "reply": "<html>"}
            if failed
            else {"http_status": 200, "reply": json.dumps(body)}
        )
        return {
            "request_id": request["request_id"],
            "seq": seq,
            "logged_at": at(seq),
            **reply,
        }

    while len(batches) < 7:
        jobs.resume_batch_load(spark, sheet, terms, people, str(out), log)
        batches.append(read_requests(out))
        if not batches[-1]:
            break
        replies = write_parquet(
            tmp_path / f"replies{len(batches)}.parquet",
            "sender_replies",
            *map(mock_reply, batches[-1]),
        )
        log_sender_replies(spark, f"{out}/requests", replies, str(log_dir))
        log = f"{log_dir}/{LOG}"

    assert [
        [(request["kind"], request.get("file_identifier")) for request in batch]
        for batch in batches
    ] == [
        [
            ("person", None),
            ("term", None),
            ("term", None),
            ("pdf", "k1"),
            ("scan", "k1"),
            ("scan", "k1"),
        ],
        [("pdf", "k1"), ("credit", "k2")],
        [
            ("credit", "k1"),
            ("credit", "k1"),
            ("image", "k1"),
            ("image", "k1"),
            ("item", "k2"),
        ],
        [("item", "k1"), ("child_patch", "k2"), ("item_patch", "k2")],
        [("child_patch", "k1")] * 4 + [("item_patch", "k1")],
        [],
    ]
    assert batches[0][3]["request_id"] == batches[1][0]["request_id"]
    images = {
        request["made"]["id"]: request["filename"]
        for request in batches[2]
        if request["kind"] == "image"
    }
    pages = batches[4][-1]["body"]["data"]["relationships"]["field_images"]["data"]
    assert [images[page["id"]] for page in pages] == ["/scans/b.jpg", "/scans/a.jpg"]
    assert batches[4][0]["body"]["data"]["attributes"] == {
        "parent_id": batches[3][0]["made"]["attributes"]["nid"]
    }
    assert select_columns(read_csv(out, "progress.csv"), "next_phase") == [("",), ("",)]

    log_sender_replies(spark, f"{out}/v00000005/requests", replies, str(log_dir))
    assert select_columns(read_parquet(log_dir, LOG), "seq") == [
        (seq,) for seq in range(1, next(seq_counter))
    ]


def test_resume_skips_successful_child_patches(spark, tmp_path, terms, people):
    blanks = dict.fromkeys(
        ["composer", "image", "copyright", "field_subjects", "field_publisher"], ""
    )
    entries = with_row_numbers(
        "seq",
        {"kind": "item", "fileIdentifier": "k1", "new_id": "i1", "nid": "20.0"},
        *(
            {"kind": "credit", "fileIdentifier": "k1", "new_id": child_id}
            for child_id in ("c1", "c2")
        ),
        {
            "kind": "child_patch",
            "fileIdentifier": "k1",
            "new_id": "c1",
            "http_status": 200,
        },
        {"kind": "child_patch", "fileIdentifier": "k1", "http_status": 500},
    )
    sheet = write_csv(tmp_path / "sheet.csv", ROW | blanks)
    log = write_csv(tmp_path / "log.csv", *entries)
    jobs.resume_batch_load(spark, sheet, terms, people, str(tmp_path / "out"), log)
    child_patch, item_patch = (
        request["body"]["data"] for request in read_requests(tmp_path / "out")
    )
    assert (child_patch["id"], child_patch["attributes"]) == ("c2", {"parent_id": 20})
    assert [
        link["id"] for link in item_patch["relationships"]["field_people"]["data"]
    ] == ["c1", "c2"]


def test_retried_scan_preserves_page_order(spark, tmp_path, sheet):
    attempts = [
        ("scan", "a", None),
        ("scan", "b", "fb"),
        ("image", "b", "mb"),
        ("scan", "a", "fa"),
        ("image", "a", "ma"),
    ]
    entries = (
        dict(zip(("kind", "filename", "new_id"), attempt))
        for attempt in [*attempts, ("image", "a", "again")]
    )
    log = write_csv(
        tmp_path / "log.csv",
        *(
            {**entry, "fileIdentifier": "k1"}
            for entry in with_row_numbers("seq", *entries)
        ),
    )
    jobs.sheet_add_asset_ids(spark, sheet, log, str(tmp_path / "out"))
    assert select_columns(read_csv(tmp_path / "out", "sheet.csv"), "image_id") == [
        ("",),
        ("ma|mb|again",),
    ]


def test_item_titles_are_mapped_from_cleaned_sheet(spark, tmp_path, terms):
    out = tmp_path / "out"
    cleaned_sheet = f"{tmp_path}/clean/cleaned.csv"
    clean_catalog_sheet(
        spark, write_csv(tmp_path / "raw.csv", RAW_ROW), str(tmp_path / "clean")
    )
    for columns, title in [
        ((), "Tide"),
        (["title=field_full_title", "field_artist=dc.title"], "007.010 - Tide"),
    ]:
        jobs.create_item_requests(
            spark, cleaned_sheet, terms, str(out), columns=columns
        )
        assert read_requests(out)[0]["body"]["data"]["attributes"]["title"] == title
    untitled_sheet = write_csv(
        tmp_path / "untitled.csv",
        {name: cell for name, cell in ROW.items() if name != "title"},
    )
    with pytest.raises(MissingColumnsError, match=r"No column feeds \['title'\]"):
        jobs.create_item_requests(spark, untitled_sheet, terms, str(out))


def test_raw_sheet_load_is_planned_in_single_run(spark, tmp_path, terms, log):
    overrides = [
        {},
        {"fileIdentifier": "k2"},
        {"fileIdentifier": "k3", "field_subjects": "Rain"},
    ]
    overrides += [{"fileIdentifier": "k4", "dc.title": " "}, {"fileIdentifier": ""}]
    sheet = write_csv(
        tmp_path / "raw.csv", *(RAW_ROW | override for override in overrides)
    )
    out = tmp_path / "out"
    jobs.plan_raw_sheet_load(spark, sheet, terms, str(out), log)
    assert [row["status"] for row in read_csv(out, "plan.csv")] == [
        "ready",
        "created",
        "waiting",
        "no_title",
    ]
    assert select_columns(read_csv(out, "quarantine.csv"), "row_id") == [("4",), ("5",)]
    term_request, item_request = read_requests(out)
    assert (
        term_request["name"],
        item_request["body"]["data"]["attributes"]["title"],
    ) == ("Rain", "Tide")
    jobs.create_item_requests(
        spark, f"{out}/mapped.csv", terms, str(tmp_path / "later"), log
    )
    assert read_requests(tmp_path / "later")[0] == item_request


def test_partial_and_full_rollbacks_delete_items_first(spark, tmp_path, log):
    out = tmp_path / "out"
    sheet = write_csv(tmp_path / "sheet.csv", ROW)
    jobs.roll_back_dropped_rows(spark, sheet, log, str(out))
    dropped_row_requests = read_requests(out)
    assert select_columns(dropped_row_requests, "phase", "method", "path") == [
        (1, "DELETE", "jsonapi/node/collection_item/i2"),
        (2, "DELETE", "jsonapi/paragraph/collection_name/c1"),
    ]
    (tmp_path / "empty.csv").write_text(",".join(ROW))
    jobs.roll_back_dropped_rows(spark, str(tmp_path / "empty.csv"), log, str(out))
    assert read_requests(out)[:2] == dropped_row_requests
    assert select_columns(read_requests(out)[2:], "phase", "path") == [
        (3, "jsonapi/file/file/f9"),
        (3, "jsonapi/taxonomy_term/subjects/t2"),
    ]


def test_row_restored_after_rollback_is_reloaded(spark, tmp_path, sheet, terms, log):
    rollback_dir = tmp_path / "undo"
    log_dir = tmp_path / "stored"
    out = tmp_path / "out"
    partial_sheet = write_csv(tmp_path / "shortened.csv", ROW)
    jobs.roll_back_dropped_rows(spark, partial_sheet, log, str(rollback_dir))
    reply_rows = (
        {"request_id": request["request_id"], "seq": seq, "http_status": 204}
        for seq, request in enumerate(read_requests(rollback_dir), start=7)
    )
    replies = write_parquet(tmp_path / "replies.parquet", "sender_replies", *reply_rows)
    log_sender_replies(spark, f"{rollback_dir}/requests", replies, str(log_dir), log)
    jobs.create_item_requests(spark, sheet, terms, str(out), f"{log_dir}/{LOG}")
    assert select_columns(read_requests(out), "file_identifier") == [("k1",), ("k2",)]
    jobs.roll_back_dropped_rows(
        spark, partial_sheet, f"{log_dir}/{LOG}", str(rollback_dir)
    )
    assert read_requests(rollback_dir) == []


def test_only_confirmed_deletes_deactivate_entries_and_later_entries_stay_active(spark):
    def make_entry(kind, key, new_id=None, http_status=200):
        return {
            "kind": kind,
            "file_identifier": key,
            "new_id": new_id,
            "http_status": http_status,
        }

    first_load = [
        make_entry("item", "k1", "i1"),
        make_entry("credit", "k1", "c1"),
        make_entry("child_patch", "k1", "c1"),
    ]
    first_load += [
        make_entry("item_patch", "k1"),
        make_entry("item", "k2", "i2"),
        make_entry("item_patch", "k2"),
    ]
    rollback = [
        make_entry("item_undo", "k1", "i1"),
        make_entry("credit_undo", "k1", "c1"),
        make_entry("item_undo", "k2", None, 500),
    ]
    second_load = [
        make_entry("item", "k1", "i3"),
        make_entry("item_patch", "k1"),
        make_entry(None, None),
    ]
    entries = with_row_numbers("seq", *first_load, *rollback, *second_load)
    log_df = table(spark, "load_log", *entries, entries[6])
    active_df = get_active_entries(log_df)
    assert active_df.columns == log_df.columns
    assert rows(active_df, "seq") == [(5,), (6,), (9,), (10,), (11,), (12,)]


def test_chained_jobs_enrich_sheet_with_ids(spark, tmp_path, terms, log):
    sheet = write_csv(tmp_path / "sheet.csv", {**ROW, "paragraph_id": "typed by hand"})
    jobs.add_term_ids_to_sheet(spark, sheet, terms, f"{tmp_path}/1", log)
    jobs.sheet_add_credit_ids(spark, f"{tmp_path}/1/sheet.csv", log, f"{tmp_path}/2")
    jobs.sheet_add_asset_ids(spark, f"{tmp_path}/2/sheet.csv", log, f"{tmp_path}/3")

    assert read_csv(tmp_path / "1", "field_subjects_id.csv") == [
        {"fileIdentifier": "k1", "field_subjects_id": "t1|t2"}
    ]
    ids_by_item = read_csv(tmp_path / "1", "ids_by_item.csv")
    assert select_columns(ids_by_item, "field_subjects_id", "field_publisher_id") == [
        ("t1|t2", "")
    ]
    [row] = read_csv(tmp_path / "3", "sheet.csv")
    expected_ids = {
        "field_subjects_id": "t1|t2",
        "paragraph_id_1": "typed by hand",
        "paragraph_id_2": "",
        "pdf_id": "",
    }
    assert row.items() >= {**ROW, **expected_ids}.items()


def test_shuffle_join_preserves_sheet_row_order(spark, tmp_path, log):
    keys = [f"k{i}" for i in range(30, 0, -1)]
    sheet = write_csv(
        tmp_path / "sheet.csv", *({"fileIdentifier": key} for key in keys)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs.sheet_add_credit_ids(spark, sheet, log, str(tmp_path / "out"))
    assert [
        row["fileIdentifier"] for row in read_csv(tmp_path / "out", "sheet.csv")
    ] == keys


def test_retries_failed_creates_and_skips_successful_ones(
    spark, tmp_path, sheet, terms, people, log
):
    out = tmp_path / "out"
    jobs.create_term_requests(spark, sheet, terms, str(out), log)
    assert select_columns(read_requests(out), "path", "name") == [
        ("jsonapi/taxonomy_term/publishers", "Oak")
    ]
    jobs.create_person_requests(
        spark,
        sheet,
        people,
        str(out),
        log,
        Site(api_root="api", person_type="node--maker"),
    )
    [request] = read_requests(out)
    assert request["path"] == "api/node/maker/"
    assert request["body"] == {
        "data": {"type": "node--maker", "attributes": {"title": "Bo", "status": True}}
    }
    jobs.create_image_requests(spark, log, str(out))
    assert select_columns(read_requests(out), "seq", "file_id") == [(3, "f9")]


def test_ambiguous_name_credits_all_matches_unless_resolved(
    spark, tmp_path, sheet, terms
):
    people = write_csv(
        tmp_path / "people.csv",
        {"id": "p1", "title": "Bo"},
        {"id": "p2", "title": "Bo"},
    )
    choice = {"role": "composer", "title": "Bo", "person_id": "p2"}
    choices = write_csv(
        tmp_path / "choices.csv",
        {**choice, "fileIdentifier": "k1", "status": "decided"},
        {**choice, "fileIdentifier": "k2", "status": "unsure"},
    )
    jobs.create_credit_requests(
        spark, sheet, people, terms, str(tmp_path / "out"), choices=choices
    )
    expected = [("k1", "p2"), ("k2", "p1"), ("k2", "p2")]
    credit_rows = read_csv(tmp_path / "out", "credits_to_add.csv")
    assert [
        (row["fileIdentifier"], row["person_id"]) for row in credit_rows
    ] == expected
    assert (
        select_columns(read_requests(tmp_path / "out"), "file_identifier", "person_id")
        == expected
    )


def test_item_request_has_typed_attributes_and_omits_empty_relationships(
    spark, tmp_path, sheet, terms, log
):
    jobs.create_item_requests(spark, sheet, terms, str(tmp_path / "out"), log)
    [request] = read_requests(tmp_path / "out")
    subjects = [
        {"type": "taxonomy_term--subjects", "id": term_id} for term_id in ("t1", "t2")
    ]
    assert request["body"]["data"] == {
        "type": "node--collection_item",
        "attributes": {
            "langcode": "en",
            "status": True,
            "title": "River Song",
            "field_box": "007",
            "field_publish_date_year": 1897,
        },
        "relationships": {
            "node_type": {"data": {"type": "node_type--node_type", "id": "item-type"}},
            "field_subjects": {"data": subjects},
        },
    }
    assert select_columns(
        read_csv(tmp_path / "out", "load_ready.csv"), "paragraph_id"
    ) == [("",), ("c1",)]


def test_patches_and_reports_require_only_load_log(spark, tmp_path, log):
    out = tmp_path / "out"
    jobs.patch_child_parents(spark, log, str(out))
    assert select_columns(read_requests(out), "method", "path") == [
        ("PATCH", "jsonapi/paragraph/collection_name/c1")
    ]
    jobs.patch_item_children(spark, log, str(out))
    credit = {
        "type": "paragraph--collection_name",
        "id": "c1",
        "meta": {"target_revision_id": 5},
    }
    assert read_requests(out)[0]["body"]["data"]["relationships"] == {
        "field_people": {"data": [credit]},
        "field_images": {"data": []},
    }
    jobs.write_item_load_report(spark, log, str(out), date(2024, 4, 2))
    assert select_columns(
        read_csv(out, "item_report_2024-04-02.csv"), "item_id", "status"
    ) == [("i2", "not_patched")]
    jobs.load_outcome_log(spark, log, str(out))
    assert select_columns(read_csv(out, "outcomes.csv/kind=term"), "outcome") == [
        ("ok",),
        ("rejected",),
    ]
    assert select_columns(
        read_parquet(out, "failures.parquet"), "seq", "error_details"
    ) == [(2, "busy"), (4, None)]


def test_reads_assets_from_staging_directory(spark, tmp_path, sheet, log):
    staging_dir = tmp_path / "staged é 1"
    staging_dir.mkdir()
    # Synthetic file contents with real magic bytes.
    (staging_dir / "b.jpg").write_bytes(b"\xff\xd8\xff\x00")
    (staging_dir / "x.pdf").write_bytes(b"")
    (staging_dir / "_c 1.jpg").write_bytes(b"%PDF-")
    out = tmp_path / "out"

    asset_sheet = write_csv(
        tmp_path / "named.csv", {**ROW, "image": "b.jpg|a.jpg|_c 1.jpg|../named.csv"}
    )
    jobs.read_staged_assets(
        spark, asset_sheet, str(staging_dir), str(out), staged_as="/scans"
    )
    assert select_columns(
        read_csv(out, "assets.csv"), "asset_path", "byte_count", "status"
    ) == [
        ("/scans/../named.csv", "", "absent"),
        ("/scans/_c 1.jpg", "5", "wrong_format"),
        ("/scans/a.jpg", "", "absent"),
        ("/scans/b.jpg", "4", "ok"),
        ("/scans/x.pdf", "0", "empty"),
    ]
    jobs.create_asset_upload_requests(
        spark, sheet, str(staging_dir), str(out), log, staged_as="/scans"
    )
    assert [request["filename"] for request in read_requests(out)] == [
        "/scans/x.pdf",
        "/scans/a.jpg",
    ]
    assert select_columns(read_csv(out, "absent.csv"), "asset_path") == [
        ("/scans/a.jpg",)
    ]
