"""Tests for reading folders of documents and scanned images from a Hadoop-only file system. All data is synthetic."""

import gzip
import hashlib
import json
import uuid

import pytest

from songshelf.jobs.exports import export_items
from songshelf.jobs.loading import read_staged_assets
from songshelf.sources import assets, folders
from songshelf.sources.documents import read_documents
from tests.helpers import select_columns, read_csv, read_parquet, rows, write_csv


@pytest.fixture
def mount(spark, tmp_path):
    """Provide a function that writes files and returns the ``viewfs`` URI of their folder."""

    def write_and_mount(contents: dict[str, bytes]) -> str:
        for name, content in contents.items():
            (tmp_path / "store" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "store" / name).write_bytes(content)
        mount_table = f"store{uuid.uuid4().hex}"
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
        )
        return f"viewfs://{mount_table}/data/store"

    return write_and_mount


def item(item_id: str) -> bytes:
    return json.dumps(
        {"type": "node--collection_item", "id": item_id, "attributes": {"title": "é"}}
    ).encode()


def test_reads_all_documents_regardless_of_file_name(
    spark, tmp_path, mount, monkeypatch
):
    monkeypatch.setattr(folders, "_FILES_PER_SCAN", 3)
    names = [
        "a+b %41.json",
        "_b é%20.json",
        ".c",
        "_d/e.json",
        "_f=1/g.json",
        "_metadata/h.json",
        "i/j/_k${x}.JSON",
    ]
    extra_files = {
        "_SUCCESS": b"",
        "empty.json": b"",
        "_empty": b"",
        "_z.json.gz": gzip.compress(item("zipped")),
    }
    folder = mount({name: item(name) for name in names} | extra_files)
    export_items(spark, folder, str(tmp_path / "out"))
    assert select_columns(read_csv(tmp_path / "out", "items.csv"), "id") == sorted(
        zip([*names, "zipped"])
    )
    assert select_columns(
        read_parquet(tmp_path / "out", "rejects.parquet"), "body"
    ) == [("",), ("",)]
    expected = enumerate(
        sorted(
            f"{folder}/{name}" for name in [*names, *extra_files] if name != "_SUCCESS"
        ),
        start=1,
    )
    assert rows(
        read_documents(spark, folder).filter("year(fetched_at) > 2000"), "doc_id", "url"
    ) == list(expected)


def test_preserves_line_order_in_hidden_files(spark, mount):
    folder = mount({"_first.jsonl": b"1\r\n\n3\n", "second.jsonl": b"4"})
    assert rows(read_documents(spark, folder, "lines"), "doc_id", "body") == [
        (1, "1"),
        (2, ""),
        (3, "3"),
        (4, "4"),
    ]
    assert len(rows(read_documents(spark, f"{folder}/_first.jsonl", "lines"))) == 3


@pytest.mark.parametrize("few_files", [0, 100])
def test_folder_scan_and_per_file_reads_return_same_assets(
    spark, tmp_path, mount, monkeypatch, few_files
):
    monkeypatch.setattr(assets, "_FEW_FILES", few_files)
    contents = {
        "_DSC0001.jpg": b"\xff\xd8\xff1",
        "box 1/a+b.jpg": b"\xff\xd8\xff2",
        "empty.jpg": b"",
        "x.gz": b"?",
    }
    folder = mount(contents | {"unlisted.jpg": b"!"})
    row = {
        "fileIdentifier": "k1",
        "image": "|".join([*contents, "lost.jpg", "box 1"]),
        "image_directory": "/s/./",
    }
    sheet_path = write_csv(
        tmp_path / "sheet.csv",
        row | dict.fromkeys(["copyright", "pdf", "pdf_directory"], ""),
    )
    read_staged_assets(spark, sheet_path, folder, str(tmp_path / "out"), staged_as="/s")
    statuses = zip(contents.items(), ["ok", "ok", "empty", "wrong_format"])
    expected = [
        (f"/s/./{name}", hashlib.sha256(content).hexdigest(), status)
        for (name, content), status in statuses
    ]
    expected += [("/s/./lost.jpg", "", "absent"), ("/s/./box 1", "", "absent")]
    assert select_columns(
        read_csv(tmp_path / "out", "assets.csv"), "asset_path", "sha256", "status"
    ) == sorted(expected)
