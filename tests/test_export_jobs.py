"""Tests for jobs that read folders of exported documents. All documents are synthetic, some deliberately malformed."""

import json
from datetime import date

import pytest

from songshelf.jobs import exports as jobs
from songshelf.jobs.searches import catalog_to_sheet, find_items_by_year
from songshelf.plans.audits import audit_broken_links
from songshelf.plans.exports import export_people
from songshelf.session import REQUIRED_SETTINGS
from songshelf.site import Site
from tests.helpers import (
    select_columns,
    published_path,
    read_csv,
    read_parquet,
    rows,
    settings,
    write_parquet,
)

ITEM = "node--collection_item"
PERSON = "node--collection_names"
CREDIT = "paragraph--collection_name"
IMAGE = "paragraph--collection_item_image"


def resource(resource_type, resource_id, links=None, **attributes):
    relationships = {name: {"data": data} for name, data in (links or {}).items()}
    return {
        "type": resource_type,
        "id": resource_id,
        "attributes": attributes,
        "relationships": relationships,
    }


def link(target_id, **meta):
    return {"type": "any", "id": target_id, "meta": meta}


LINKS = {
    "field_subjects": [link("t1"), link("missing")],
    "field_people": [link("c1", target_revision_id=3)],
    "field_images": [link("m1")],
    "field_pdf": None,
}
DOCUMENTS = [
    {
        "data": [resource(ITEM, "i1", title="Old", changed=1)],
        "links": {"self": {"href": "a"}, "next": {"href": "b"}},
    },
    {
        "data": resource(
            ITEM,
            "i1",
            LINKS,
            title="New",
            changed=5,
            vid=1,
            **{"editor's.note": {"page": 1}},
        ),
        "included": [resource(PERSON, "p9", title="Side")],
    },
    resource(ITEM, "i2", title="Dated", changed=5, field_publish_date_year=1900),
    {
        "data": [
            resource(PERSON, "p1", title="Ada"),
            resource(
                CREDIT,
                "c1",
                {"field_name": link("p1"), "field_roles": link("r1")},
                parent_id="1",
            ),
            resource(
                IMAGE,
                "m1",
                {"field_item_image": link("f1", width=9)},
                field_restricted=True,
            ),
            resource("file--file", "f1", filename="a.jpg"),
            resource("taxonomy_term--subjects", "t1", name="Love"),
            resource("taxonomy_term--creator_r", "r1", name="composer"),
            resource("taxonomy_term--c", "t3"),
        ],
        "links": {"self": {"href": "c"}},
    },
]
MALFORMED_JSON = '{"data": [{"type": "node--'


@pytest.fixture
def documents(tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    for index, body in enumerate(
        [*(json.dumps(document, indent=1) for document in DOCUMENTS), MALFORMED_JSON]
    ):
        (folder / f"page{index}.json").write_text(body)
    return str(folder)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_export_items_includes_all_discovered_attributes(spark, documents, out):
    jobs.export_items(spark, documents, str(out))
    items = read_csv(out, "items.csv")
    assert select_columns(items, "id", "title", "editor's.note", "field_subjects") == [
        ("i1", "New", '{"page":1}', "any:::t1|any:::missing"),
        ("i2", "Dated", "", ""),
    ]
    assert "vid" not in items[0]
    assert select_columns(read_parquet(out, "rejects.parquet"), "shape", "body") == [
        ("not_json", MALFORMED_JSON)
    ]


@pytest.mark.parametrize(
    ("options", "lacking"), [({}, "i1"), ({"field": "field_subjects"}, "i2")]
)
def test_exports_items_missing_a_field(spark, documents, out, options, lacking):
    jobs.export_items_without_year(spark, documents, str(out), **options)
    assert select_columns(read_csv(out, "items.csv"), "id") == [(lacking,)]


def test_export_items_respects_row_limit(spark, documents, out):
    jobs.export_items(spark, documents, str(out), cap=1)
    assert select_columns(read_csv(out, "items.csv"), "id") == [("i1",)]


def test_reads_json_lines_documents(spark, tmp_path, out):
    jsonl_path = tmp_path / "export.jsonl"
    jsonl_path.write_text("\n".join([*map(json.dumps, DOCUMENTS), MALFORMED_JSON]))
    jobs.read_api_resources(spark, str(jsonl_path), str(out), layout="lines")
    items = read_parquet(out, f"resources.parquet/resource_type={ITEM}")
    assert select_columns(items, "doc_id", "envelope", "id") == [
        (1, "page", "i1"),
        (2, "single", "i1"),
        (3, "bare", "i2"),
    ]
    assert select_columns(read_parquet(out, "rejects.parquet"), "doc_id") == [(5,)]


def test_exports_combined_terms_and_per_vocabulary_sheets_without_empty_columns(
    spark, documents, out
):
    jobs.export_vocabularies(spark, documents, str(out), date(2024, 5, 1))
    assert len(read_csv(out, "terms_2024-05-01.csv")) == 3
    assert read_csv(out, "subjects.csv") == [
        {"taxonomy": "subjects", "id": "t1", "name": "Love"}
    ]
    assert read_csv(out, "c.csv") == [{"taxonomy": "c", "id": "t3"}]


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (jobs.export_people, "people.csv", {"id": "p1", "title": "Ada"}),
        (jobs.export_credits, "credits.csv", {"id": "c1", "parent_id": "1"}),
        (
            jobs.export_restricted_images,
            "restricted_images.csv",
            {"id": "m1", "restricted": "true", "parent_id": ""},
        ),
    ],
)
def test_exports_single_resource_type(spark, documents, out, job, name, expected):
    job(spark, documents, str(out))
    assert read_csv(out, name) == [expected]


def test_document_validation_pagination_and_included_resources(spark, documents, out):
    jobs.validate_api_documents(spark, documents, str(out))
    assert [
        shape
        for _, shape in select_columns(
            read_parquet(out, "shapes.parquet"), "doc_id", "shape"
        )
    ] == [
        "page",
        "single",
        "bare",
        "page",
        "not_json",
    ]
    jobs.check_export_pagination(spark, documents, str(out))
    assert select_columns(
        read_csv(out, "exports.csv"), "start_url", "status", "resume_url"
    ) == [
        ("a", "broken", "b"),
        ("c", "complete", ""),
    ]
    jobs.read_included_resources(spark, documents, str(out))
    assert select_columns(
        read_parquet(out, "included.parquet"), "primary_id", "attributes"
    ) == [("i1", '{"title":"Side"}')]


def test_snapshot_built_from_exports_is_queryable(spark, tmp_path, documents, out):
    jobs.build_catalog_snapshot(spark, documents, str(out))
    assert read_parquet(out, "site_images.parquet")[0]["field_item_image"]["width"] == 9
    assert rows(audit_broken_links(spark, str(out)), "source_id", "problem") == [
        ("i1", "deleted")
    ]
    table_names = ("items", "terms", "credits", "people", "images", "files")
    catalog_to_sheet(
        spark,
        *(f"{out}/site_{name}.parquet" for name in table_names),
        str(tmp_path / "sheet"),
    )
    assert select_columns(
        read_csv(tmp_path / "sheet", "catalog.csv"),
        "title",
        "subjects",
        "composer",
        "image",
    ) == [
        ("Dated", "", "", ""),
        ("New", "Love", "Ada", "a.jpg"),
    ]


def test_snapshot_preserves_all_attributes_with_site_specific_names(
    spark, tmp_path, out
):
    attributes = {"own_nid": 4, "own_vid": 9, "field_plate_number": "77", "Title": "B"}
    attributes["field_publish_date_text"] = "1925"
    document = {
        "data": resource(ITEM, "i1", title="A", **attributes),
        "included": [resource("file--file", "f1", n=3)],
    }
    (tmp_path / "item.json").write_text(json.dumps(document))
    site = Site(
        number_attribute="own_nid",
        version_attribute="own_vid",
        file_number_attribute="n",
    )
    jobs.build_catalog_snapshot(spark, str(tmp_path / "item.json"), str(out), site=site)
    assert select_columns(
        read_parquet(out, "site_files.parquet"), "id", "fid", "other_attributes"
    ) == [("f1", 3, "{}")]
    find_items_by_year(
        spark, f"{out}/site_items.parquet", str(tmp_path / "found"), cap=5
    )
    items = read_csv(tmp_path / "found", "items.csv")
    assert select_columns(
        items, "nid", "vid", "field_plate_number", "title", "Title_2"
    ) == [("4", "9", "77", "A", "B")]


@pytest.mark.parametrize("layout", ["files", "lines"])
def test_reads_hidden_files_and_suffixes_colliding_column_names(
    spark, tmp_path, out, layout
):
    folder = tmp_path / "export"
    (folder / "_later").mkdir(parents=True)
    for index, name in enumerate(
        ["a.json", "_b.json", "_later/c.json", "_page=2.json"]
    ):
        (folder / name).write_text(
            json.dumps(resource(ITEM, f"i{index}", title="A", Title="B", ID=index))
            + "\n"
        )
    for name in ("empty.json", "_SUCCESS"):
        (folder / name).touch()
    jobs.export_items(spark, str(folder), str(out), layout)
    expected = [(f"i{index}", "A", "B", str(index)) for index in range(4)]
    assert (
        select_columns(read_csv(out, "items.csv"), "id", "title", "Title_2", "ID_2")
        == expected
    )
    assert select_columns(read_parquet(out, "rejects.parquet"), "shape", "url") == [
        ("blank", f"file:{folder}/empty.json")
    ]


def test_duplicate_json_key_is_accepted_in_caller_provided_session(spark, tmp_path):
    body = f'{{"type": "{PERSON}", "id": "p1", "attributes": {{"title": "first", "title": "last"}}}}'
    write_parquet(
        tmp_path / "api_documents.parquet", "api_documents", {"doc_id": 1, "body": body}
    )
    with settings(spark, dict.fromkeys(REQUIRED_SETTINGS, "false")):
        assert rows(export_people(spark, str(tmp_path))) == [("p1", "last")]


def test_merge_preserves_newer_items_and_links_omitted_from_export(
    spark, tmp_path, documents, out
):
    items_path = write_parquet(
        tmp_path / "items.parquet",
        "site_items",
        {
            "id": "i1",
            "title": "Stored",
            "changed": 2,
            "field_publisher": "t7",
            "field_pdf": "f7",
        },
        {"id": "i2", "title": "Newer", "changed": 9},
    )
    jobs.merge_export_into_catalog(spark, items_path, documents, str(out))
    first_run_path = published_path(out)
    merged = read_parquet(out, "site_items.parquet")
    assert select_columns(
        merged, "id", "title", "field_publisher", "field_pdf", "field_people"
    ) == [
        ("i1", "New", "t7", None, [{"id": "c1", "target_revision_id": 3}]),
        ("i2", "Newer", None, None, None),
    ]
    jobs.merge_export_into_catalog(spark, items_path, documents, str(out))
    assert published_path(out) != first_run_path
    assert select_columns(
        read_parquet(out, "site_items.parquet"), *merged[0]
    ) == select_columns(merged, *merged[0])
