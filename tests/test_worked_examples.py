"""Tests for report and audit queries against hand-computed results on a small synthetic catalog."""

import json

import pytest

from songshelf.plans.registry import QUERIES
from tests.helpers import (
    at,
    children,
    sort_nulls_first,
    with_row_numbers,
    rows,
    write_parquet,
)

ITEM_TYPE = "node--collection_item"
PDF_RESOURCE_IDENTIFIER = {
    "type": "file",
    "id": "f1",
    "meta": {"target_revision_id": 3},
}


def version(changed: int | None, title, subjects: list[str], **links) -> str:
    links["field_subjects"] = [{"type": "term", "id": subject} for subject in subjects]
    relationships = {name: {"data": data} for name, data in links.items()}
    attributes = {"changed": changed, "title": title}
    return json.dumps(
        {
            "type": ITEM_TYPE,
            "id": "i1",
            "attributes": attributes,
            "relationships": relationships,
        }
    )


# Versions are compared in 65,536-second buckets, so these span a bucket boundary. The last fetched version is stale.
DOCUMENT_BODIES = [
    version(65_536, "B", ["a"]),
    version(65_537, "B", ["b", "a"]),
    version(10**6, None, ["a", "b", "a"]),
    version(None, 7, []),
    version(
        65_535,
        "A",
        ["a", "missing"],
        pdf=PDF_RESOURCE_IDENTIFIER,
        unset=None,
        emptied=[],
    ),
]
INPUT_TABLES = {
    "api_documents": [
        {"doc_id": n, "fetched_at": at(n), "body": body}
        for n, body in enumerate(DOCUMENT_BODIES)
    ]
    * 2,
    "site_items": [
        {
            "id": "i1",
            "nid": 1,
            "title": "River",
            "status": True,
            "path": {"alias": "/river"},
            "field_box": "001",
            "field_publish_date_year": 1909,
            "field_publisher": "oak",
            "field_pdf": "f1",
            "field_subjects": ["b", "missing", "a", "b", None],
            "field_people": children("c1", "c9", "c2"),
            "field_images": children("m3", "m1", "m1", "m2"),
        },
        {
            "id": "i2",
            "nid": 2,
            "status": True,
            "field_box": "001",
            "field_publish_date_year": 9999,
            "field_publisher": "elm",
            "field_people": children("c1"),
        },
        {
            "id": "i3",
            "nid": 3,
            "status": False,
            "field_pdf": "f1",
            "field_subjects": ["a"],
        },
    ],
    "site_credits": [
        {
            "id": "c1",
            "revision_id": 1,
            "parent_id": "1",
            "field_name": "p1",
            "field_roles": ["r", "r9"],
        },
        {
            "id": "c2",
            "revision_id": 2,
            "parent_id": "1",
            "field_name": "missing",
            "field_roles": [],
        },
        {"id": "c3", "revision_id": 1, "field_name": "p2", "field_roles": ["r", "r"]},
    ],
    "site_images": [
        {
            "id": "m1",
            "revision_id": 1,
            "parent_id": "1",
            "field_page": "01",
            "field_item_image": {"id": "f1"},
        },
        {
            "id": "m2",
            "revision_id": 1,
            "parent_id": "1.0",
            "field_page": "3a",
            "field_item_image": {"id": "f2"},
        },
        {
            "id": "m3",
            "revision_id": 1,
            "field_page": "3",
            "field_item_image": {"id": "f9"},
        },
    ],
    "site_files": [
        {"id": "f1", "filesize": 2**31},
        {"id": "f2"},
        {"id": "f3", "filesize": 5},
    ],
    "site_people": [{"id": "p1", "title": " Ada"}, {"id": "p2", "title": "Bo"}],
    "site_terms": [
        {"id": "a", "taxonomy": "subjects", "name": "Love", "parent": ["virtual"]},
        {"id": "b", "taxonomy": "subjects", "name": "Sea", "parent": ["a", "a"]},
        {"id": "idle", "taxonomy": "subjects", "name": "Sea"},
        {"id": "elm", "taxonomy": "publishers", "name": "Elm"},
        {"id": "oak", "taxonomy": "publishers", "name": "Oak"},
        {"id": "r", "taxonomy": "creator_r", "name": "composer"},
    ],
    "work_lists": with_row_numbers(
        "row_id",
        {"kind": "add_subjects", "item_id": "i1"},
        {"kind": "delete_images", "item_id": " i1"},
        {"kind": "replace_image", "paragraph_id": "m1", "file_id": "f2"},
        {"kind": "replace_image", "paragraph_id": "m9", "file_id": " f2"},
        {"kind": "delete_file", "file_id": " f2"},
        {"kind": "delete_file", "file_id": "f3"},
    ),
    "load_sheet": with_row_numbers(
        "row_id",
        {
            "file_identifier": "k1",
            "composer": " Ada|Bo| Ada",
            "copyright": "noCopyright",
        },
        {"file_identifier": "k2", "composer": "Ada|"},
        {"composer": "Cy"},
    ),
    "raw_sheet": with_row_numbers(
        "row_id",
        *({"dc_title": title, "received_at": at(n)} for n, title in enumerate("ABAA")),
    ),
}
EXPECTED_ROWS = {
    "relationship_edges": [
        (ITEM_TYPE, "i1", "field_subjects", 0, "term", "a", True, None),
        (ITEM_TYPE, "i1", "field_subjects", 1, "term", "missing", True, None),
        (ITEM_TYPE, "i1", "pdf", 0, "file", "f1", False, 3),
    ],
    "profile_export_attributes": [
        (ITEM_TYPE, "changed", 5, 1, "number"),
        (ITEM_TYPE, "title", 5, 1, "number|string"),
    ],
    "item_change_history": [
        ("i1", 65_535, 65_536, 1, "A", None, "a", None),
        ("i1", 65_536, 65_537, 2, "B", None, "a", "title"),
        ("i1", 65_537, 10**6, 3, "B", None, "a|b", "field_subjects"),
        ("i1", 10**6, None, 4, None, None, "a|b", "title"),
    ],
    "drop_dangling_links": [
        *(("i1", "field_subjects", *link) for link in [("b", 0, 0), ("a", 2, 1)]),
        *(
            ("i1", "field_people", *link)
            for link in [("c1", 0, 0), ("c9", 1, 1), ("c2", 2, 2)]
        ),
        *(
            ("i1", "field_images", *link)
            for link in [("m3", 0, 0), ("m1", 1, 1), ("m2", 3, 2)]
        ),
        ("i2", "field_people", "c1", 0, 0),
        ("i3", "field_subjects", "a", 0, 0),
    ],
    "item_link_counts": [
        ("i1", "field_subjects", 5, 2, 2, 1),
        ("i1", "field_people", 3, 0, 3, 0),
        ("i1", "field_images", 4, 0, 3, 1),
        ("i2", "field_subjects", 0, 0, 0, 0),
        ("i2", "field_people", 1, 0, 1, 0),
        ("i2", "field_images", 0, 0, 0, 0),
        ("i3", "field_subjects", 1, 0, 1, 0),
        ("i3", "field_people", 0, 0, 0, 0),
        ("i3", "field_images", 0, 0, 0, 0),
    ],
    "expand_item_credits": [
        *((item, 0, 0, "c1", "p1", " Ada", "r", "composer") for item in ("i1", "i2")),
        *((item, 0, 1, "c1", "p1", " Ada", "r9", None) for item in ("i1", "i2")),
        ("i1", 1, None, "c9", None, None, None, None),
        ("i1", 2, None, "c2", "missing", None, None, None),
    ],
    "audit_child_parents": [
        ("credit", "c1", "shared", "1", 2, None, None),
        ("credit", "c2", "stale_revision", "1", 1, "i1", 1),
        ("credit", "c3", "unlisted", None, 0, None, None),
        ("image", "m2", "wrong_parent", "1.0", 1, "i1", 1),
        ("image", "m3", "no_parent", None, 1, "i1", 1),
    ],
    "audit_page_order": [("i1", 4, 1, 1, 2, 1)],
    "validate_edit_lists": [
        (2, "unknown_item", "delete_images"),
        (3, "wrong_file", "replace_image"),
        (3, "also_deleted", "replace_image"),
        (4, "unknown_image", "replace_image"),
        (4, "unknown_file", "replace_image"),
        (5, "file_in_use", "delete_file"),
    ],
    "term_usage": [
        ("a", "subjects", "Love", 2, 0, 0, 1, False),
        ("b", "subjects", "Sea", 1, 0, 0, 0, False),
        ("idle", "subjects", "Sea", 0, 0, 0, 0, True),
        ("elm", "publishers", "Elm", 1, 0, 0, 0, False),
        ("oak", "publishers", "Oak", 1, 0, 0, 0, False),
        ("r", "creator_r", "composer", 0, 2, 0, 0, False),
    ],
    "catalog_facet_counts": [
        *((subject, decade, 1) for subject in "ab" for decade in ("1900", "all")),
        *(("none", decade, 1) for decade in ("unknown", "all")),
        *(("all", decade, 1) for decade in ("1900", "unknown")),
        ("all", "all", 2),
    ],
    "person_credit_summary": [
        ("p1", " Ada", 2, "composer", 1909, 1909, "elm"),
        ("p2", "Bo", 0, None, None, None, None),
    ],
    "storage_by_box": [("001", 2, 2, 2**31, 1), (None, 1, 1, 2**31, 0)],
    "count_sheet_values": [
        *(
            ("composer", *value_count)
            for value_count in [("Ada", 2), (" Ada", 1), ("Bo", 1), ("", 1)]
        ),
        ("copyright", "noCopyright", 1),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, records in INPUT_TABLES.items():
        write_parquet(input_dir / f"{name}.parquet", name, *records)
    return lambda name: QUERIES[name](spark, str(input_dir))


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(run, name):
    assert rows(run(name)) == sort_nulls_first(EXPECTED_ROWS[name])


def test_listed_items_are_looked_up_by_exact_id(run):
    assert rows(run("look_up_listed_items"), "row_id", "nid", "title", "found") == [
        (1, 1, "River", True),
        (2, None, None, False),
    ]


def test_exploding_cells_preserves_raw_values(run):
    exploded_df = run("explode_sheet_cells")
    expected = [
        (1, 0, " Ada"),
        (1, 1, "Bo"),
        (1, 2, " Ada"),
        (2, 0, "Ada"),
        (2, 1, ""),
        (3, 0, "Cy"),
    ]
    assert (
        rows(exploded_df.filter("field = 'composer'"), "row_id", "pos", "piece")
        == expected
    )
    assert (
        rows(exploded_df.filter("field = 'image'"), "pos", "piece")
        == [(None, None)] * 3
    )


def test_deduplication_keeps_first_row_and_counts_copies(run):
    assert rows(run("distinct_sheet_lines"), "row_id", "dc_title", "copies") == [
        (1, "A", 3),
        (2, "B", 1),
    ]
