"""Tests for the search and edit jobs against a minimal catalog."""

from types import SimpleNamespace

import pytest

from songshelf.jobs import curation, edits, searches
from songshelf.jobs.replies import LOG, log_sender_replies
from songshelf.operators.load.log import outcomes
from songshelf.sources.tables import read_log
from tests.helpers import (
    children,
    select_columns,
    read_csv,
    read_parquet,
    read_requests,
    rows,
    write_csv,
    write_parquet,
)

ITEMS = [
    {
        "id": "i1",
        "nid": 1,
        "title": "River",
        "path": {"alias": "/river"},
        "field_box": "001",
        "field_item_id": "002",
        "field_publish_date_text": "1924-1925",
        "field_publisher": "t5",
        "field_pdf": "f3",
        "field_subjects": ["t1", "missing", "t1"],
        "field_images": children("m1", "missing", "m2", "m1"),
    },
    {
        "id": "i2",
        "nid": 2,
        "title": "Sea",
        "field_subjects": ["t3", "t2", "t1", "missing", None],
    },
]
TERMS = [
    {"id": "t1", "tid": 2, "taxonomy": "subjects", "name": "Love", "parent": ["t3"]},
    {
        "id": "t2",
        "tid": 3,
        "taxonomy": "subjects",
        "name": "Ships",
        "parent": ["t3", "t1"],
    },
    {
        "id": "t3",
        "tid": 1,
        "taxonomy": "subjects",
        "name": " love",
        "parent": ["virtual"],
    },
]
IMAGES = [
    {
        "id": "m1",
        "field_restricted": True,
        "field_item_image": {"id": "f1", "alt": "Cover", "width": 9},
    },
    {"id": "m2", "field_item_image": {"id": "f2", "alt": "Page"}},
]
FILES = [{"id": f"f{number}", "filename": f"{number}.jpg"} for number in range(1, 5)]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    tables = {"items": ITEMS, "terms": TERMS, "images": IMAGES, "files": FILES}
    return SimpleNamespace(
        **{
            name: write_parquet(site_dir / f"{name}.parquet", f"site_{name}", *rows)
            for name, rows in tables.items()
        }
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_item_searches_write_all_attributes(spark, tmp_path, site, out):
    search_path = write_csv(
        tmp_path / "wanted.csv",
        {"subject": "Ships", "link": "https://catalog.example/001/002/"},
    )
    searches.find_items_by_subject(spark, search_path, site.terms, site.items, str(out))
    assert select_columns(read_csv(out, "items.csv"), "item_id", "field_subjects") == [
        ("i2", "t3|t2|t1|missing")
    ]
    searches.find_items_by_url(spark, search_path, site.items, str(out))
    assert select_columns(
        read_csv(out, "items.csv"), "row_id", "field_pdf", "path"
    ) == [("1", "f3", '{"alias":"/river"}')]
    searches.find_items_by_year(
        spark, site.items, str(out), years=["1925", "1925", "1930"]
    )
    assert select_columns(read_csv(out, "items.csv"), "year_searched", "title") == [
        ("1925", "River")
    ]
    searches.export_first_items_per_subject(
        spark, site.items, site.terms, str(out), cap=1
    )
    assert select_columns(
        read_csv(out, "items.csv"), "term_id", "item_id", "total_items"
    )[0] == ("t1", "i1", "2")


def test_result_limit_applies_per_search(spark, tmp_path, site, out):
    search_path = write_csv(
        tmp_path / "wanted.csv", {"subjects": "Love"}, {"subjects": "Ships"}
    )
    searches.find_items_by_subject(
        spark, search_path, site.terms, site.items, str(out), cap=1
    )
    assert select_columns(
        read_csv(out, "items.csv"), "subject_searched", "item_id"
    ) == [("Love", "i1"), ("Ships", "i2")]


def test_file_searches_report_unmatched_rows_and_preserve_input_columns(
    spark, tmp_path, site, out
):
    records = [
        {"filename": " 1.jpg", "item_id": "i1", "note": "urgent"},
        {"filename": "9.jpg", "item_id": "i9"},
    ]
    search_path = write_csv(tmp_path / "wanted.csv", *records)
    searches.find_files_by_name(spark, search_path, site.files, str(out))
    assert select_columns(read_csv(out, "files.csv"), "filename", "status") == [
        ("1.jpg", "found"),
        ("9.jpg", "not found"),
    ]
    searches.list_item_assets(
        spark, search_path, site.items, site.images, site.files, str(out)
    )
    expected_assets = [
        ("file", "1.jpg"),
        ("file", "2.jpg"),
        ("file", "3.jpg"),
        ("image", "1.jpg"),
        ("image", "2.jpg"),
    ]
    actual = select_columns(
        read_csv(out, "assets.csv"), "kind", "filename", "listed_filename", "note"
    )
    assert actual == [(*asset, " 1.jpg", "urgent") for asset in expected_assets]


def test_replace_audit_and_delete_log_one_row_per_listed_asset(
    spark, tmp_path, site, out
):
    search_path = write_csv(
        tmp_path / "wanted.csv", {"item_id": "i1", "note": "urgent"}
    )
    searches.list_item_assets(
        spark, search_path, site.items, site.images, site.files, str(tmp_path / "found")
    )
    assets_path = f"{tmp_path}/found/assets.csv"
    columns = ("kind", "file_id", "note")
    expected = [
        (*row, "1")
        for row in select_columns(read_csv(tmp_path / "found", "assets.csv"), *columns)
    ]
    log_path = write_csv(
        tmp_path / "log.csv",
        {"seq": 1, "kind": "replacement", "filename": "1.jpg", "new_id": "f9"},
    )

    edits.replace_images(
        spark, assets_path, site.files, site.images, str(out), log_path
    )
    assert (
        select_columns(read_csv(out, "log.csv"), *columns, "source_row_id") == expected
    )
    assert select_columns(read_csv(out, "log.csv"), "status").count(("replaced",)) == 1
    assert select_columns(read_parquet(out, "site_images.parquet"), "id") == [
        ("m1",),
        ("m2",),
    ]
    edits.audit_image_replacements(
        spark, assets_path, site.images, site.files, str(out)
    )
    assert (
        select_columns(read_csv(out, "audit.csv"), *columns, "source_row_id")
        == expected
    )
    edits.delete_files(spark, assets_path, site.files, str(out))
    assert (
        select_columns(read_csv(out, "log.csv"), *columns, "source_row_id") == expected
    )
    assert (
        select_columns(read_csv(out, "log.csv"), "http_status")
        == [("204",)] * 3 + [("404",)] * 2
    )
    assert select_columns(read_parquet(out, "site_files.parquet"), "id") == [("f4",)]


def test_edits_tolerate_duplicate_row_ids_and_spreadsheet_formatting(
    spark, tmp_path, site, out
):
    base_record = {"row_id": 7, "paragraph_id": "m1", "filename": "n.jpg"}
    records = [
        {**base_record, "file_id": "f1", "kind": "one"},
        {**base_record, "file_id": "unknown", "kind": "other"},
    ]
    spreadsheet_values = {"filesize": "5120.0", "requested_at": "3/5/24"}
    csv_path = write_csv(
        tmp_path / "list.csv", *(record | spreadsheet_values for record in records)
    )
    for input_path in (
        csv_path,
        write_parquet(tmp_path / "list.parquet", "work_lists", *records),
    ):
        edits.delete_files(spark, input_path, site.files, str(out))
        assert select_columns(read_csv(out, "log.csv"), "file_id", "http_status") == [
            ("f1", "204"),
            ("unknown", "404"),
        ]
    edits.replace_images(
        spark, csv_path, site.files, site.images, str(out), kind="other"
    )
    assert select_columns(
        read_csv(out, "log.csv"), "filesize", "old_filesize", "requested_at"
    ) == [("5120.0", "5120", "3/5/24")]


def test_add_subjects_patches_full_subject_list_and_is_idempotent(
    spark, tmp_path, site, out
):
    additions_path = write_csv(
        tmp_path / "additions.csv",
        {"item_identifier": "i1", "subjectsToAdd": "Love|Ships|Rain"},
        {"item_identifier": "i2", "subjectsToAdd": "Love"},
    )
    edits.add_subjects(spark, additions_path, site.items, site.terms, str(out))
    [patch] = read_requests(out)
    assert patch["path"] == "jsonapi/node/collection_item/i1"
    assert [
        link["id"]
        for link in patch["body"]["data"]["relationships"]["field_subjects"]["data"]
    ] == ["t1", "t2"]
    assert select_columns(
        read_parquet(out, "site_items.parquet"), "id", "field_subjects"
    ) == [
        ("i1", ["t1", "t2"]),
        ("i2", ITEMS[1]["field_subjects"]),
    ]
    log = read_csv(out, "log.csv")
    assert select_columns(log, "status", "unresolved_names") == [
        ("already_existed", ""),
        ("patched", "Rain"),
    ]

    edits.add_subjects(
        spark, additions_path, f"{out}/site_items.parquet", site.terms, str(out)
    )
    assert read_requests(out) == []


def test_old_file_is_deleted_only_after_replacement_is_uploaded_and_linked(
    spark, tmp_path, site, out
):
    input_path = write_csv(
        tmp_path / "list.csv",
        {"paragraph_id": "m1", "file_id": "f1", "filename": "n.jpg", "by": "Lu"},
    )
    edits.replace_images(
        spark, input_path, site.files, site.images, str(out), directory="/rescans"
    )
    assert select_columns(read_requests(out), "content_disposition") == [
        ('file; filename="/rescans/n.jpg"',)
    ]
    assert len(read_parquet(out, "site_files.parquet")) == len(FILES)

    def log_mock_replies(*replies: dict) -> str:
        """Log mock site replies to the current requests and return the log path."""
        records = [
            {"request_id": request["request_id"], **reply}
            for request, reply in zip(read_requests(out), replies)
        ]
        path = write_parquet(
            tmp_path / f"replies{replies[0]['seq']}.parquet", "sender_replies", *records
        )
        log_sender_replies(spark, f"{out}/requests", path, f"{tmp_path}/log")
        return f"{tmp_path}/log/{LOG}"

    upload_reply = '{"data": {"id": "f9", "attributes": {"filename": "n.jpg", "uri": {"url": "/n.jpg"}, "filesize": 7}}}'
    log_path = log_mock_replies({"seq": 1, "http_status": 201, "reply": upload_reply})
    edits.replace_images(spark, input_path, site.files, site.images, str(out), log_path)
    assert [(request["method"], request["path"]) for request in read_requests(out)] == [
        ("PATCH", "jsonapi/paragraph/collection_item_image/m1"),
        ("DELETE", "jsonapi/file/file/f1"),
    ]
    assert select_columns(read_parquet(out, "site_files.parquet"), "id") == [
        ("f2",),
        ("f3",),
        ("f4",),
        ("f9",),
    ]
    links = [
        image["field_item_image"] for image in read_parquet(out, "site_images.parquet")
    ]
    assert select_columns(links, "id", "alt", "width") == [
        ("f2", "Page", None),
        ("f9", None, None),
    ]
    assert select_columns(read_csv(out, "log.csv"), "by", "status", "new_filesize") == [
        ("Lu", "replaced", "7")
    ]
    log_path = log_mock_replies(
        {"seq": 2, "http_status": 200, "reply": '{"data": {"id": "m1"}}'},
        {"seq": 3, "http_status": 204},
    )
    assert rows(outcomes(read_log(spark, log_path)), "result_id", "outcome") == [
        ("f1", "ok"),
        ("f9", "ok"),
        ("m1", "ok"),
    ]

    edits.audit_image_replacements(
        spark,
        input_path,
        f"{out}/site_images.parquet",
        f"{out}/site_files.parquet",
        str(out),
    )
    audit = read_csv(out, "audit.csv")
    assert select_columns(audit, "by", "deleted", "patch_posted", "new_uri") == [
        ("Lu", "true", "true", "/n.jpg")
    ]


def test_orphan_file_deletion_is_idempotent(spark, tmp_path, site, out):
    searches.find_orphan_files(
        spark, site.files, site.images, site.items, str(tmp_path / "found")
    )
    orphans_path = f"{tmp_path}/found/orphans.csv"
    edits.delete_files(spark, orphans_path, site.files, str(out))
    assert select_columns(read_requests(out), "method", "path") == [
        ("DELETE", "jsonapi/file/file/f4")
    ]

    edits.delete_files(spark, orphans_path, f"{out}/site_files.parquet", str(out))
    assert read_requests(out) == []
    assert select_columns(read_csv(out, "log.csv"), "http_status") == [("404",)]
    assert select_columns(read_parquet(out, "site_files.parquet"), "id") == [
        ("f1",),
        ("f2",),
        ("f3",),
    ]


def test_images_are_unlinked_before_deletion(spark, tmp_path, site, out):
    records = [
        {"item_id": "i1", "paragraph_id": "m1|missing|m"},
        {"item_id": "i2", "paragraph_id": "m2"},
    ]
    deletions_path = write_csv(tmp_path / "doomed.csv", *records)
    edits.delete_item_images(spark, deletions_path, site.items, site.images, str(out))
    assert [(request["method"], request["path"]) for request in read_requests(out)] == [
        ("PATCH", "jsonapi/node/collection_item/i1"),
        ("DELETE", "jsonapi/paragraph/collection_item_image/m1"),
    ]
    assert select_columns(read_csv(out, "log.csv"), "removed_ids", "skipped_ids") == [
        ("", "m2"),
        ("m1|missing", "m"),
    ]

    edits.delete_item_images(
        spark,
        deletions_path,
        f"{out}/site_items.parquet",
        f"{out}/site_images.parquet",
        str(out),
    )
    assert read_requests(out) == []
    assert select_columns(
        read_parquet(out, "site_items.parquet"), "id", "field_images"
    ) == [("i1", children("m2")), ("i2", None)]
    assert select_columns(read_parquet(out, "site_images.parquet"), "id") == [("m2",)]


def test_public_domain_release_clears_each_image_restriction_once(spark, site, out):
    edits.release_public_domain(spark, site.items, site.images, site.files, str(out))
    [patch] = read_requests(out)
    assert (patch["body"]["data"]["id"], patch["body"]["data"]["attributes"]) == (
        "m1",
        {"field_restricted": False},
    )
    edits.release_public_domain(
        spark, site.items, f"{out}/site_images.parquet", site.files, str(out)
    )
    assert read_requests(out) == []


def test_term_merge_updates_item_and_parent_references(spark, site, out):
    curation.merge_duplicate_terms(spark, site.terms, site.items, str(out))
    assert select_columns(read_csv(out, "merges.csv"), "term_id", "survivor_id") == [
        ("t3", "t1")
    ]
    assert select_columns(
        read_parquet(out, "site_items.parquet"),
        "id",
        "field_publisher",
        "field_subjects",
    ) == [
        ("i1", "t5", ["t1", "missing", "t1"]),
        ("i2", None, ["t1", "t2", "missing", None]),
    ]
    assert select_columns(read_parquet(out, "site_terms.parquet"), "id", "parent") == [
        ("t1", ["virtual"]),
        ("t2", ["t1"]),
    ]

    curation.merge_duplicate_terms(
        spark, f"{out}/site_terms.parquet", f"{out}/site_items.parquet", str(out)
    )
    assert read_csv(out, "merges.csv") == []
