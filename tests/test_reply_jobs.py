"""Tests for the jobs that process sender replies and for two bulk edit jobs, using synthetic requests and replies."""

import json
from datetime import date

import pytest

from songshelf.jobs import edits
from songshelf.jobs import replies as jobs
from songshelf.jobs.exports import build_catalog_snapshot
from tests.helpers import (
    children,
    with_row_numbers,
    select_columns,
    read_csv,
    read_parquet,
    read_requests,
    write_csv,
    write_parquet,
)

ITEM = "node--collection_item"
CREDIT = "paragraph--collection_name"
IMAGE = "paragraph--collection_item_image"


@pytest.fixture
def out(spark, tmp_path):
    return tmp_path / "out"


def text(record_id: str, subjects: list | None = None, **attributes) -> str:
    links = (
        {}
        if subjects is None
        else {"field_subjects": {"data": [{"id": subject} for subject in subjects]}}
    )
    return json.dumps(
        {
            "data": {
                "type": ITEM,
                "id": record_id,
                "attributes": attributes,
                "relationships": links,
            }
        }
    )


def write_requests_and_replies(
    output_dir, requests: list[dict], replies: list[tuple]
) -> tuple[str, str]:
    """Write requests and ``(request_id, http_status, reply)`` tuples to Parquet and return both paths.

    Both are numbered in order from 1. Each reply is written twice to exercise deduplication.
    """
    request_rows = with_row_numbers(
        "request_id",
        *(
            {"phase": 4, "method": "PATCH", "resource_type": ITEM} | request
            for request in requests
        ),
    )
    reply_rows = with_row_numbers(
        "seq",
        *(
            dict(zip(("request_id", "http_status", "reply"), reply))
            for reply in replies
        ),
    )
    return (
        write_parquet(output_dir / "sent.parquet", "change_set", *request_rows),
        write_parquet(
            output_dir / "replies.parquet", "replies", *reply_rows, *reply_rows[::-1]
        ),
    )


def test_logging_deduplicates_and_reports_unmatched_replies_and_unanswered_requests(
    spark, tmp_path, out
):
    requests = [{"kind": kind, "method": "POST"} for kind in ("item", "scan", "term")]
    replies = [
        (1, 201, "<html>"),
        (1, 201, text("i1", nid=7)),
        (2, None, None),
        (9, 201, "{}"),
        (None, 500, None),
    ]
    for _ in range(2):
        jobs.log_sender_replies(
            spark, *write_requests_and_replies(tmp_path, requests, replies), str(out)
        )
    assert select_columns(
        read_parquet(out, jobs.LOG), "seq", "new_id", "nid", "ok"
    ) == [
        (1, None, None, False),
        (2, "i1", 7, True),
        (3, "UPLOAD FAILED", None, False),
    ]
    assert select_columns(read_csv(out, "quarantine.csv"), "seq") == [("4",), ("5",)]
    assert select_columns(read_csv(out, "unanswered.csv"), "kind") == [("term",)]


def test_child_counts_as_patched_only_when_parent_id_matches(spark, tmp_path, out):
    patch = {
        "kind": "child_patch",
        "file_identifier": "k1",
        "body": text("any", parent_id=12),
    }
    targets = [
        ("c1", CREDIT),
        ("m2", IMAGE),
        ("m1", IMAGE),
        ("m3", IMAGE),
        ("m3", IMAGE),
        ("c1", CREDIT),
    ]
    requests = [
        {**patch, "target_id": child_id, "resource_type": resource_type}
        for child_id, resource_type in targets
    ]
    replies = [(6, 200, text("c1", parent_id="12")), (1, 500, None)]
    replies += [(2, 200, text("m2", parent_id="12.0")), (3, 200, "")]
    jobs.write_child_patch_report(
        spark,
        *write_requests_and_replies(tmp_path, requests, replies),
        str(out),
        date(2024, 6, 1),
    )
    [report] = read_csv(out, "child_report_2024-06-01.csv")
    assert list(report.values()) == [
        "k1",
        "1",
        "3",
        "c1:patched",
        "m2:wrong_parent|m1:failed|m3:unanswered",
        "3",
    ]
    assert select_columns(read_requests(out), "request_id") == [(2,), (3,), (4,)]


def test_reports_missing_duplicate_and_unexpected_subjects(spark, tmp_path, out):
    requests = [
        {
            "kind": "item_edit",
            "target_id": "i1",
            "body": text("i1", ["a", "b", "a", None]),
        }
    ] * 4
    error_body = '{"errors": [{"detail": "first"}, {"detail": "last"}]}'
    replies = [
        (1, 200, text("i1", ["b", "a"])),
        (1, 500, error_body),
        (2, 200, text("i1", ["a", "a", "missing"])),
    ]
    jobs.verify_subject_patches(
        spark,
        *write_requests_and_replies(
            tmp_path, requests, [*replies, (3, 422, error_body)]
        ),
        str(out),
    )
    assert sorted(list(row.values())[2:] for row in read_csv(out, "log.csv")) == [
        ["confirmed", "2", "2", "2", "", "", ""],
        ["failed", "2", "", "", "", "", "last"],
        ["mismatch", "2", "3", "2", "b", "missing", ""],
        ["unanswered", "2", "", "", "", "", ""],
    ]
    assert select_columns(read_csv(out, "unconfirmed.csv"), "request_id") == [
        ("2",),
        ("3",),
        ("4",),
    ]


def test_confirmed_changes_are_applied_in_order_and_idempotently(spark, tmp_path, out):
    export_path = tmp_path / "export.jsonl"
    export_path.write_text(
        "\n".join(
            text(f"i{n}", ["old"], nid=n, title="Old", plate="7", ad="x")
            for n in range(1, 5)
        )
    )
    build_catalog_snapshot(
        spark, str(export_path), str(tmp_path / "site"), layout="lines"
    )
    requests = [
        {},
        {"method": "DELETE", "target_id": "i2"},
        {"method": "DELETE", "target_id": "i3"},
    ]
    replies = [
        (1, 200, text("i1", [], title="First", ad=None)),
        (1, 200, text("i1", title=None)),
    ]
    replies += [
        (2, 204, None),
        (1, 200, text("i3", nid=8)),
        (3, 204, None),
        (1, 200, text("i3", title="Back")),
    ]
    replies += [
        (1, 500, text("i4", title="Refused")),
        (1, 201, text("i5", ["new"], nid=5)),
    ]
    for _ in range(2):
        jobs.apply_replies_to_catalog(
            spark,
            *write_requests_and_replies(tmp_path, requests, replies),
            str(tmp_path / "site"),
            str(out),
        )
        items = read_parquet(out, "site_items.parquet")
        assert select_columns(
            items, "id", "nid", "title", "field_subjects", "other_attributes"
        ) == [
            ("i1", 1, None, [], '{"ad":null,"plate":"7"}'),
            ("i3", None, "Back", None, "{}"),
            ("i4", 4, "Old", ["old"], '{"ad":"x","plate":"7"}'),
            ("i5", 5, None, ["new"], "{}"),
        ]


def test_takedown_retains_files_referenced_by_other_items(spark, tmp_path, out):
    items = [
        {"id": "i1", "field_pdf": "f3", "field_images": children("m1", "m2")},
        {"id": "i2", "field_pdf": "f2"},
    ]
    images = [{"id": f"m{n}", "field_item_image": {"id": f"f{n}"}} for n in (1, 2)]
    tables = {
        "site_items": items,
        "site_images": images,
        "site_files": [{"id": f"f{n}"} for n in (1, 2, 3)],
    }
    *table_paths, files_path = (
        write_parquet(tmp_path / f"{name}.parquet", name, *records)
        for name, records in tables.items()
    )
    takedown_path = write_csv(
        tmp_path / "list.csv",
        {"item_id": "i1", "why": "claim"},
        {"item_id": "i9", "why": "slip"},
    )
    edits.take_down_item_assets(
        spark, takedown_path, *table_paths, files_path, str(out)
    )
    assert select_columns(read_requests(out), "path") == [
        ("jsonapi/file/file/f1",),
        ("jsonapi/file/file/f3",),
    ]
    assert select_columns(read_csv(out, "log.csv"), "why", "file_id", "outcome") == [
        ("claim", "f1", "deleted"),
        ("claim", "f2", "kept"),
        ("claim", "f3", "deleted"),
        ("slip", "", ""),
    ]
    assert len(read_csv(out, "assets.csv")) == 5
    edits.take_down_item_assets(
        spark, takedown_path, *table_paths, f"{out}/site_files.parquet", str(out)
    )
    assert read_requests(out) == [] and select_columns(
        read_parquet(out, "site_files.parquet"), "id"
    ) == [("f2",)]


def test_sheet_update_patches_only_changed_fields(spark, tmp_path, out):
    base_item = {"field_box": "001", "title": "Old", "field_publish_date_year": 1900}
    item_numbers = {"i1": "001", "i2": "002", "i3": "002"}
    items = [
        {**base_item, "id": item_id, "field_item_id": number}
        for item_id, number in item_numbers.items()
    ]
    sheet_rows = [
        ("1", "Overruled", "1"),
        (" 01", " ", "1901.0"),
        ("2", "Shared", ""),
        ("3", "Unknown", ""),
        ("", "", ""),
    ]
    header = "field_item_id", "title", "field_publish_date_year"
    sheet = write_csv(
        tmp_path / "sheet.csv",
        *({"field_box": "1", **dict(zip(header, row))} for row in sheet_rows),
    )
    items_path = write_parquet(tmp_path / "items.parquet", "site_items", *items)
    edits.update_items_from_sheet(
        spark, sheet, items_path, str(out), attributes=header[1:]
    )
    [patch] = read_requests(out)
    assert patch["body"] == {
        "data": {
            "type": ITEM,
            "id": "i1",
            "attributes": {"field_publish_date_year": 1901},
        }
    }
    assert select_columns(
        read_csv(out, "log.csv"), "field", "old_value", "new_value"
    ) == [(header[2], "1900", "1901")]
    assert select_columns(
        read_csv(out, "unmatched.csv"), "row_id", "matching_items"
    ) == [("3", "2"), ("4", "0"), ("5", "0")]
    assert select_columns(read_parquet(out, "site_items.parquet"), *header[1:]) == [
        ("Old", 1900),
        ("Old", 1900),
        ("Old", 1901),
    ]
    edits.update_items_from_sheet(
        spark, sheet, f"{out}/site_items.parquet", str(out), attributes=header[1:]
    )
    assert read_requests(out) == []
