"""Tests for bucketed catalog storage: lookups avoid shuffling the table, and edits rewrite only changed buckets."""

import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from songshelf.jobs import curation, edits, searches
from songshelf.jobs.storage import store_catalog
from songshelf.sources import buckets
from songshelf.sources.outputs import OutputVersion
from songshelf.sources.tables import open_input, read_table
from tests.helpers import (
    physical_plan,
    select_columns,
    published_path,
    read_csv,
    read_parquet,
    read_requests,
    rows,
    settings,
    count_downstream_shuffles,
    downstream_operators,
    write_csv,
    write_parquet,
)


@pytest.fixture(scope="module")
def plain(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def store(spark, plain, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("catalog") / "Ada's store"
    store_catalog(spark, plain, str(store_dir), buckets=6)
    return store_dir


def content(spark, catalog_dir, name: str) -> list[tuple]:
    return rows(
        read_table(spark, str(catalog_dir), name).select(F.to_json(F.struct("*")))
    )


def data_files(output_dir: Path) -> list[Path]:
    return list(published_path(output_dir).rglob("part-*.parquet"))


@pytest.mark.parametrize("key", [["id"], ["field_box", "field_item_id"], ["filename"]])
def test_bulk_lookup_does_not_shuffle_table(
    spark, plain, store, written_plans, monkeypatch, key
):
    monkeypatch.setattr(buckets, "_FEW_KEYS", 0)
    name = "site_files" if key == ["filename"] else "site_items"
    source_df = read_table(spark, plain, name)
    keys_df = source_df.filter("hash(id) % 3 = 0").select(key)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = open_input(spark, f"{store}/{name}.parquet", name).having(keys_df)
        assert count_downstream_shuffles(result_df, "Bucketed: true") == [0]
        assert (
            rows(result_df, "id")
            == rows(source_df.join(keys_df, key, "left_semi"), "id")
            != []
        )
    ops_per_index_scan = [
        ops
        for plan in written_plans
        for ops in downstream_operators(plan, "Bucketed: true")
    ]
    assert len(ops_per_index_scan) == (key != ["id"])
    for ops in ops_per_index_scan:
        assert next(op for op in ops if "Join" in op or "Exchange" in op).startswith(
            "SortMergeJoin"
        )


def test_point_lookup_prunes_to_one_sorted_file_with_bloom_filter(spark, plain, store):
    keys_df = read_table(spark, plain, "site_files").select(F.min("id").alias("id"))
    result_df = open_input(spark, f"{store}/site_files.parquet", "site_files").having(
        keys_df
    )
    assert rows(result_df, "id") == rows(keys_df)
    assert "EqualTo(id," in physical_plan(
        result_df
    ) and "PartitionFilters: [isnotnull(id_bucket" in physical_plan(result_df)
    for file in map(
        str, published_path(store, "site_files.parquet/_rows").glob("*/part-*")
    ):
        ids = duckdb.execute("SELECT id FROM read_parquet(?)", [file]).fetchall()
        bloom_probe = duckdb.execute(
            "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'id', '8')",
            [file],
        )
        assert ids == sorted(ids) and bloom_probe.fetchall() == [(True,)]


def test_index_distributes_skewed_key_and_reflects_edits(spark, tmp_path):
    df = spark.range(3_000).selectExpr(
        "'f' || id AS id", "if(id % 3 = 0, 'cover', nullif('n' || id, 'n1')) AS name"
    )
    buckets.write_bucketed(df, f"{tmp_path}/old", 30, [["name"]])
    sizes = duckdb.sql(
        f"SELECT count(*) FROM '{tmp_path}/old/_by_name/*/part-*.parquet' GROUP BY id_bucket"
    ).fetchall()
    assert max(sizes)[0] < 500

    def apply_edits(input_df):
        updated_df = input_df.withColumn(
            "name",
            F.expr("CASE id WHEN 'f0' THEN 'n2' WHEN 'f1' THEN 'cover' ELSE name END"),
        )
        return updated_df.filter("id <> 'f3'").union(spark.sql("SELECT 'new', 'cover'"))

    changed_ids_df = spark.createDataFrame(zip(["f0", "f1", "f3", "new"]), "id string")
    buckets.BucketedTable(spark, f"{tmp_path}/old").write_edited(
        f"{tmp_path}/new", changed_ids_df, apply_edits
    )
    keys_df = spark.createDataFrame(zip(["cover", "n2", "absent", None]), "name string")
    for version, expected_df in (("old", df), ("new", apply_edits(df))):
        result_df = buckets.BucketedTable(spark, f"{tmp_path}/{version}").having(
            keys_df
        )
        assert rows(result_df) == rows(expected_df.filter("name IN ('cover', 'n2')"))


def test_single_item_edit_writes_one_file_and_is_atomic(
    spark, tmp_path, plain, store, monkeypatch
):
    out, (first_item, second_item) = tmp_path / "out", read_table(
        spark, plain, "site_items"
    ).take(2)
    terms_path = write_csv(
        tmp_path / "terms.csv", {"id": "new", "taxonomy": "subjects", "name": "Tides"}
    )

    def tag_item(item, catalog_dir) -> None:
        additions_path = write_csv(
            tmp_path / f"{item.id}.csv", {"item_id": item.id, "subjects": "Tides"}
        )
        edits.add_subjects(
            spark,
            additions_path,
            f"{catalog_dir}/site_items.parquet",
            terms_path,
            str(out),
        )

    def get_tagged_ids(catalog_dir) -> list[tuple]:
        return rows(
            read_table(spark, str(catalog_dir), "site_items").filter(
                "array_contains(field_subjects, 'new')"
            ),
            "id",
        )

    tag_item(first_item, store)
    assert len(data_files(out)) == 1
    tag_item(first_item, out)
    assert data_files(out) == []
    monkeypatch.setattr(OutputVersion, "sheet", None)
    with pytest.raises(TypeError):
        tag_item(second_item, out)
    assert (get_tagged_ids(out), get_tagged_ids(store)) == ([(first_item.id,)], [])
    store_catalog(spark, str(out), str(tmp_path / "plain"), plain=True)
    assert len(read_parquet(tmp_path / "plain", "site_items.parquet")) == len(
        content(spark, plain, "site_items")
    )


def test_term_merge_rewrites_only_affected_buckets(spark, tmp_path):
    terms = [
        {"id": f"t{n}", "tid": n, "taxonomy": "subjects", "name": f"Subject {n}"}
        for n in range(40)
    ]
    terms[1]["name"], terms[2]["parent"] = " subject 0", ["t1"]
    items = [{"id": f"i{n}", "field_subjects": [f"t{n}"]} for n in range(40)]
    for name, records in (("site_terms", terms), ("site_items", items)):
        write_parquet(tmp_path / f"{name}.parquet", name, *records)
    out = tmp_path / "store"
    store_catalog(spark, str(tmp_path), str(out), buckets=8)
    curation.merge_duplicate_terms(
        spark, f"{out}/site_terms.parquet", f"{out}/site_items.parquet", str(out)
    )
    assert 2 <= len(data_files(out)) <= 3
    subjects = rows(
        read_table(spark, str(out), "site_items").select(
            "id", F.explode("field_subjects")
        )
    )
    assert dict(subjects) == {f"i{n}": f"t{n}" for n in range(40)} | {"i1": "t0"}
    parents = rows(
        read_table(spark, str(out), "site_terms").select(
            "id", F.explode_outer("parent")
        )
    )
    assert dict(parents) == {f"t{n}": None for n in range(40) if n != 1} | {"t2": "t0"}


def test_copy_of_edited_store_is_self_contained(spark, tmp_path):
    original_dir = tmp_path / "old"
    copy_dir = tmp_path / "copy"
    buckets.write_bucketed(
        spark.range(20).selectExpr("string(id) AS id"), f"{original_dir}/v1/table", 4
    )
    v1_table = buckets.BucketedTable(spark, f"{original_dir}/v1/table")
    deleted_df = spark.sql("SELECT '7' AS id")
    v1_table.write_edited(
        f"{original_dir}/v2/table", deleted_df, lambda df: df.subtract(deleted_df)
    )
    shutil.copytree(original_dir, copy_dir)
    for store_dir in (original_dir, copy_dir):
        input_files = rows(
            buckets.BucketedTable(spark, f"{store_dir}/v2/table").rows.select(
                F.input_file_name()
            )
        )
        assert len(input_files) == 19 and all(
            file.startswith(store_dir.as_uri()) for (file,) in input_files
        )


def test_missing_data_directory_raises_but_empty_table_loads(spark, tmp_path):
    buckets.write_bucketed(
        spark.range(0).selectExpr("string(id) AS id"), f"{tmp_path}/table", 2
    )
    assert rows(buckets.BucketedTable(spark, f"{tmp_path}/table").rows) == []
    (tmp_path / "copy").mkdir()
    (tmp_path / "copy/_BUCKETS").write_text(
        (tmp_path / "table/_BUCKETS").read_text().replace("_rows", "_cleared")
    )
    with pytest.raises(FileNotFoundError, match="which are gone"):
        buckets.BucketedTable(spark, f"{tmp_path}/copy")


@pytest.mark.parametrize(
    ("job", "kind", "inputs", "sheet"),
    [
        (searches.find_items_by_url, "url_search", ["items"], "items.csv"),
        (searches.find_files_by_name, "file_search", ["files"], "files.csv"),
        (searches.look_up_records, "asset_search", ["items"], "records.csv"),
        (
            edits.audit_image_replacements,
            "audit_replacement",
            ["images", "files"],
            "audit.csv",
        ),
        (edits.replace_images, "replace_image", ["files", "images"], "log.csv"),
        (edits.delete_files, "delete_file", ["files"], "log.csv"),
        (edits.delete_item_images, "delete_images", ["items", "images"], "log.csv"),
        (
            edits.take_down_item_assets,
            "asset_search",
            ["items", "images", "files"],
            "assets.csv",
        ),
    ],
)
def test_job_output_matches_for_bucketed_and_plain_tables(
    spark, tmp_path, plain, store, job, kind, inputs, sheet
):
    def run_job(catalog_dir, out: Path) -> list:
        options = (
            {"log": f"{plain}/load_log.parquet"} if kind == "replace_image" else {}
        )
        paths = (f"{catalog_dir}/site_{name}.parquet" for name in inputs)
        job(
            spark, f"{plain}/work_lists.parquet", *paths, str(out), kind=kind, **options
        )
        records = read_csv(out, sheet)
        table_paths = sorted(published_path(out).glob("site_*"))
        return [
            select_columns(records, *records[0]),
            read_requests(out),
            *(content(spark, out, path.stem) for path in table_paths),
        ]

    assert run_job(store, tmp_path / "stored") == run_job(plain, tmp_path / "plain")
