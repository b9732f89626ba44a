"""Check that resolving item links minimizes shuffle count and size, and handles nulls, duplicates and skewed keys."""

import re

import pytest

from songshelf.operators.catalog import audits, links, readable, repairing
from songshelf.plans.registry import QUERIES
from songshelf.sources.tables import read_tables
from tests.helpers import (
    children,
    physical_plan,
    rows,
    settings,
    count_downstream_shuffles,
    downstream_operators,
    table,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
SHEET_TABLES = (
    "site_items",
    "site_terms",
    "site_credits",
    "site_people",
    "site_images",
    "site_files",
)


def child(
    child_id: str | None, parent_id: str | None, revision_id: int | None = 1
) -> dict:
    return {"id": child_id, "parent_id": parent_id, "revision_id": revision_id}


def site(spark, **tables: list[dict]) -> list:
    return [table(spark, f"site_{name}", *records) for name, records in tables.items()]


def collect_repair_log(spark, **tables: list[dict]) -> list[tuple]:
    return rows(
        repairing.build_repair_log(repairing.plan_repairs(*site(spark, **tables)))
    )


def sheet(spark, *items: dict) -> list[tuple]:
    """Return the readable sheet rows for ``items``, using a synthetic catalog with null and duplicate IDs and names."""

    def make_records(columns: str, *values: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in values]

    roles = [("r1", 1, "composer"), ("r2", 2, "lyricist"), ("r3", 3, "engraver")]
    subjects = [
        ("t1", 4, "Sea"),
        ("t2", 5, "Sea"),
        ("t3", 6, None),
        ("t4", 7, "War"),
        ("t4", 8, "Love"),
        (None, 9, ""),
    ]
    credits = [
        ("c1", "p1", ["r1", None, "r2", "r1"]),
        ("c2", "p2", ["r3", "r1"]),
        ("c3", "p1", ["r1"]),
    ]
    edge_case_credits = [
        ("c4", "p2", None),
        ("c4", None, ["r1"]),
        ("c5", "p2", []),
        (None, "p2", ["r2"]),
    ]
    images = [
        ("m1", {"id": "f1"}),
        ("m2", {"id": "f2"}),
        ("m3", {"id": "f1"}),
        ("m4", None),
        ("m4", {"id": "f3"}),
    ]
    tables = site(
        spark,
        items=items,
        terms=make_records("id tid name", *roles, *subjects),
        credits=make_records("id field_name field_roles", *credits, *edge_case_credits),
        people=make_records(
            "id title", ("p1", "Ann"), ("p2", "Bo"), ("p2", "Bo"), (None, "Cy")
        ),
        images=make_records("id field_item_image", *images),
        files=make_records(
            "id filename",
            ("f1", "a.jpg"),
            ("f2", "a.jpg"),
            ("f3", "b.jpg"),
            ("f4", "c.pdf"),
            (None, "d"),
        ),
    )
    return rows(
        readable.build_readable_sheet(*tables).drop("field_box", "field_item_id")
    )


@pytest.mark.parametrize(
    ("other_id", "other_nid", "key"),
    [
        ("i2", 2, "nid"),
        ("i2", 1, "id"),
        ("i2", None, "id"),
        ("i1", 1, "id"),
        ("i1", 2, "id"),
        (None, 2, "id"),
    ],
)
def test_item_key_is_nid_only_without_nulls_or_duplicates(
    spark, other_id, other_nid, key
):
    items_df = table(
        spark, "site_items", {"id": "i1", "nid": 1}, {"id": other_id, "nid": other_nid}
    )
    assert links.choose_item_key(items_df) == key


def test_repair_partitions_links_by_nid(spark, data_dir):
    plan = physical_plan(QUERIES["repair_item_children"](spark, data_dir))
    assert re.search(r"Exchange hashpartitioning\(item#\d+L,", plan)


@pytest.mark.parametrize(("nid", "reparented"), [(2, "m2"), (1, ""), (None, "m2")])
def test_repair_distinguishes_items_regardless_of_nid(spark, nid, reparented):
    items = [
        {"id": "i1", "nid": 1, "field_images": children("m1")},
        {"id": "i2", "nid": nid, "field_images": children("m2")},
    ]
    assert collect_repair_log(
        spark,
        items=items,
        credits=[],
        images=[child("m1", "1", 2), child("m2", "1", 3)],
    ) == [
        ("i1", True, "", "m1:2", 0, "", ""),
        ("i2", True, "", "m2:3", 0, "", reparented),
    ]


def test_repair_reuses_join_shuffle_to_count_links(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONF):
        df = QUERIES["repair_item_children"](spark, data_dir)
        assert sorted(count_downstream_shuffles(df, "site_items")) == [1, 2]
        assert (
            count_downstream_shuffles(df, "site_credits")
            == count_downstream_shuffles(df, "site_images")
            == [2]
        )


@pytest.mark.parametrize(
    "partitions",
    ["1", "4", "64"],
    ids=["no_common_ids", "some_common_ids", "only_common_ids"],
)
def test_repair_handles_null_and_duplicate_ids(spark, partitions):
    items = [
        {
            "id": "i1",
            "nid": 1,
            "field_people": [None, *children("c1", None, "c1")],
            "field_images": children("m1"),
        },
        {
            "id": "i2",
            "nid": 2,
            "field_people": [],
            "field_images": children("m1", "c1", "m2"),
        },
        {"id": "twice", "nid": 3, "field_images": children("m3")},
        {"id": "twice", "nid": 4, "field_images": children("missing")},
        {"id": None, "nid": 5, "field_images": children("m1")},
        {"id": "bare", "nid": 6},
    ]
    images = [
        child("m1", "1"),
        child("m2", "2", None),
        child("m2", None, 2),
        child("m3", "3"),
        child(None, "1"),
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert collect_repair_log(
            spark, items=items, credits=[child("c1", "1.0")], images=images
        ) == [
            (None, True, "", "", 1, "", ""),
            ("i1", True, "c1:1", "m1:1", 3, "m1", "c1"),
            ("i2", True, "", "m1:1|m2|m2:2", 0, "m1", "m2"),
            ("twice", False, "", "m3:1", 0, "", "m3"),
        ]
        assert collect_repair_log(spark, items=[], credits=[], images=images) == []


def test_sheet_filters_roles_before_shuffling_credits(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONF):
        items_df, terms_df, *other_dfs = read_tables(spark, data_dir, *SHEET_TABLES)
        plan = physical_plan(
            readable.build_readable_sheet(
                items_df, terms_df.hint("broadcast"), *other_dfs
            )
        )
    (operators,) = downstream_operators(plan, "site_credits")
    assert next(op for op in operators if re.match(r"Exchange|\w+Join", op)).startswith(
        "BroadcastHashJoin [role_id"
    )


def test_sheet_handles_null_duplicate_and_dangling_links(spark):
    item = {
        "id": "i1",
        "nid": 1,
        "title": "One",
        "field_publisher": "t4",
        "field_pdf": "f4",
        "field_subjects": ["t2", None, "t4", "t3", "missing", "t1", "t2"],
        "field_people": [
            None,
            *children("c2", "c4", "c5", None, "missing", "c1", "c3"),
        ],
        "field_images": children("m3", "m4", "missing", "m1", None, "m2", "m3"),
    }
    assert sheet(spark, item, {"id": "i2", "nid": 2, "field_subjects": []}) == [
        (
            "i1",
            "One",
            "Love",
            "Sea|Love|Sea",
            "Bo|Ann",
            "Ann",
            None,
            "a.jpg|b.jpg|a.jpg",
            "c.pdf",
        ),
        ("i2", *[None] * 8),
    ]
    assert sheet(spark) == []


def test_expand_credits_returns_nulls_for_missing_record_person_or_roles(spark):
    tables = site(
        spark,
        items=[{"id": "i1", "field_people": children("c1", "c2", "missing", None)}],
        credits=[
            {"id": "c1", "field_name": "p1", "field_roles": []},
            {"id": "c2", "field_roles": [None, "r1"]},
        ],
        people=[{"id": "p1", "title": "Ann"}],
        terms=[{"id": "r1", "name": "composer"}] * 2,
    )
    assert rows(links.expand_credits(*tables).drop("item_id")) == [
        (0, None, "c1", "p1", "Ann", None, None),
        (1, 0, "c2", None, None, None, None),
        *[(1, 1, "c2", None, None, "r1", "composer")] * 2,
        (2, None, "missing", None, None, None, None),
        (3, *[None] * 6),
    ]


def test_sheet_partitions_links_by_nid(spark, data_dir):
    plan = physical_plan(QUERIES["catalog_to_sheet"](spark, data_dir))
    assert re.search(r"Exchange hashpartitioning\(item_id#\d+L,", plan)


@pytest.mark.parametrize(
    ("other_id", "other_nid", "subjects"),
    [
        ("i2", 2, [("i1", "Sea"), ("i2", "Love")]),
        ("i2", 1, [("i1", "Sea"), ("i2", "Love")]),
        ("i2", None, [("i1", "Sea"), ("i2", "Love")]),
        ("i1", 2, [("i1", "Sea|Love")] * 2),
        (None, 2, [(None, None), ("i1", "Sea")]),
    ],
)
def test_sheet_distinguishes_items_by_id_regardless_of_nid(
    spark, other_id, other_nid, subjects
):
    item = {"id": "i1", "nid": 1, "field_subjects": ["t1"]}
    other_item = {"id": other_id, "nid": other_nid, "field_subjects": ["t4"]}
    assert [
        (item_id, names) for item_id, _, _, names, *_ in sheet(spark, item, other_item)
    ] == subjects


def test_audit_shuffles_duplicate_free_link_arrays_once(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = physical_plan(QUERIES["audit_child_parents"](spark, data_dir))
    for field in ("field_people", "field_images"):
        paths = downstream_operators(plan, field)
        assert [
            sum("Exchange hashpartitioning(child_id" in op for op in operators)
            for operators in paths
        ] == [1, 2]


def test_audit_prunes_item_ids_from_links_and_does_not_broadcast_them(spark, data_dir):
    plan = physical_plan(QUERIES["audit_child_parents"](spark, data_dir))
    assert re.findall(r"(\w+Join) \[owner_nid", plan) == ["SortMergeJoin"]
    assert set(
        re.findall(r"ReadSchema: struct<(.*),field_(?:people|images):", plan)
    ) == {"nid:bigint"}


def test_audit_handles_null_and_duplicate_links_and_children(spark):
    def make_links(child_id: str, *revisions: int | None) -> list[dict]:
        return [
            {"id": child_id, "target_revision_id": revision} for revision in revisions
        ]

    items = [
        {
            "id": "i1",
            "nid": 1,
            "field_images": [
                *make_links("m1", 1, 2, None, 3),
                None,
                *make_links("m2", 1, 3),
            ],
        },
        {
            "id": "i2",
            "nid": 2,
            "field_images": [*make_links("m3", None), *children("m4", "m5", None)],
        },
        {
            "id": "i3",
            "nid": 3,
            "field_images": children("m5", "m5", "c1"),
            "field_people": children("c2", "c3"),
        },
        {"id": "bare", "nid": 4, "field_people": []},
    ]
    credits = [
        child("c1", "3"),
        child("c2", "3.0"),
        child("c2", "3.0"),
        child("c3", "3"),
        child("c3", None),
    ]
    images = [
        child("m1", "1", 2),
        child("m2", "1", 2),
        child("m3", "2"),
        child("m4", "2", None),
        child("m5", "2"),
    ]
    tables = site(
        spark, items=items, credits=credits, images=[*images, child(None, "2")]
    )
    assert rows(audits.audit_parent_child_links(*tables)) == [
        ("credit", "c1", "unlisted", "3", 0, None, None),
        *[("credit", "c2", "wrong_parent", "3.0", 1, "i3", 3)] * 2,
        ("credit", "c3", "no_parent", None, 1, "i3", 3),
        ("image", None, "unlisted", "2", 0, None, None),
        ("image", "m2", "stale_revision", "1", 1, "i1", 1),
        ("image", "m3", "stale_revision", "2", 1, "i2", 2),
        ("image", "m5", "shared", "2", 2, None, None),
    ]
    assert (
        rows(
            audits.audit_parent_child_links(
                *site(spark, items=[], credits=[], images=[])
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("owners", "found"),
    [
        ([("i1", 1), ("i1", 1)], [("wrong_parent", 1, "i1", 1)]),
        ([("i1", 1), ("i1", 2)], [("shared", 2, None, None)]),
        ([("i1", 1), ("i2", 1)], [("shared", 2, None, None)]),
        ([(None, 1)], [("wrong_parent", 1, None, 1)]),
        ([("i1", None)], [("stale_revision", 1, "i1", None)]),
    ],
)
def test_audit_handles_null_and_duplicate_item_ids_and_nids(spark, owners, found):
    items = [
        {"id": item_id, "nid": nid, "field_images": children("m1")}
        for item_id, nid in owners
    ]
    problems_df = audits.audit_parent_child_links(
        *site(spark, items=items, credits=[], images=[child("m1", "9", 2)])
    )
    assert rows(problems_df, "problem", "owner_count", "owner_id", "owner_nid") == found
