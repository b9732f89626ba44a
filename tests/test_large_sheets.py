"""Tests for parallel reads of large CSV files, single-file output and batched sheet writes. All data is synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from songshelf import cli
from songshelf.sources import splitting
from songshelf.sources.outputs import publishing
from songshelf.sources.sheets import SINGLE_FILE_CONF_KEY, read_sheet, write_sheet_file
from tests.helpers import published_path, read_csv, rows, settings, write_csv

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}
ROW_ID_SCHEMA = {"row_id": "bigint"}
CSV_FRAGMENTS = ["a", "é𝄞", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "\\", "#", "007"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_matches_unsplit_read(spark, tmp_path, line_end):
    rng = random.Random(1)
    path = tmp_path / "sheet.csv"
    records = [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(600)
    ]
    records[300][1] = "a cell that fills many splits\n" * 200
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([["fileIdentifier", "a.b, c", "row_id"], *records[:200]])
        # Simulate hand-edited rows: unescaped quotes (inch marks), missing or extra fields, and blank lines.
        file.write(
            line_end.join(
                [
                    '7" disc,"two\nlines",12"',
                    "",
                    "short",
                    " ",
                    "1,2,3,4",
                    'x,5" disc,y',
                    "",
                ]
            )
        )
        writer.writerows(records[200:])
        file.write('last,"without\na line end"')
    unsplit_df = read_sheet(spark, str(path), ROW_ID_SCHEMA)
    with settings(spark, SMALL_SPLITS_CONF):
        split_df = read_sheet(spark, str(path), ROW_ID_SCHEMA, split_above=0)
        assert (
            splitting._read_lines(spark, str(path), line_end)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 15
        )
    assert (
        split_df.columns
        == unsplit_df.columns
        == ["row_id", "file_identifier", "a.b, c", "source_row_id"]
    )
    assert rows(split_df) == rows(unsplit_df) and unsplit_df.count() == 606


@pytest.mark.parametrize("text", ["a,b", "a,b\n", '\n\n"a\nb",row_id\n1,7\n2,5\n'])
def test_split_read_handles_header_edge_cases(spark, tmp_path, text):
    (tmp_path / "sheet.csv").write_text(text)
    unsplit_df, split_df = (
        read_sheet(spark, f"{tmp_path}/sheet.csv", ROW_ID_SCHEMA, split_above=size)
        for size in (99, 0)
    )
    assert (split_df.columns, rows(split_df)) == (unsplit_df.columns, rows(unsplit_df))


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_folder_read_splits_only_large_files_and_preserves_order(
    spark, tmp_path, pattern, monkeypatch
):
    rng, folder, expected = random.Random(2), tmp_path / "Ada's 100% sheets", []
    folder.mkdir()
    file_specs = [
        ("a.csv", 2, "\n"),
        ("b é.csv", 300, "\r\n"),
        ("c.csv", 0, "\n"),
        ("d.csv", 200, "\n"),
    ]
    for name, size, line_end in [
        *file_specs,
        ("e.csv.gz", 900, "\n"),
        ("f.csv", 250, "\r"),
        ("g.csv", 200, "\n"),
    ]:
        records = [
            (f"{name} {n}", "x" + "".join(rng.choices(["a", ",", '"', "\n"], k=4)))
            for n in range(size)
        ]
        with (gzip.open if name.endswith(".gz") else open)(
            folder / name, "wt", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("key", "note"), *records]
            )
        expected += records
    split_files, original_fn = [], splitting._records
    monkeypatch.setattr(
        splitting,
        "_records",
        lambda df: split_files.extend(rows(df, "_file")) or original_fn(df),
    )
    with settings(spark, SMALL_SPLITS_CONF):
        split_df = read_sheet(
            spark, f"{folder}{pattern}", ROW_ID_SCHEMA, split_above=1_000
        )
    assert rows(split_df) == [
        (row_id, *record) for row_id, record in enumerate(expected, 1)
    ]
    assert {uri.rpartition("/")[2][0] for (uri,) in split_files} == set("bdfg")


@pytest.mark.parametrize("header", ["note,key", "key", "key,note,more"])
def test_split_read_rejects_mismatched_header(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text("key,note\n" + "1,2\n" * 100)
    (tmp_path / "b.csv").write_text(f"{header}\n3,4\n")
    with pytest.raises(Exception, match="does not have the header"):
        read_sheet(spark, str(tmp_path), split_above=0)


@pytest.mark.parametrize("size", [0, 5_000])
def test_single_file_output_has_one_header_and_preserves_row_order(
    spark, tmp_path, size
):
    sheet_df = spark.range(size).selectExpr(
        "id AS file_identifier", "'two\nlines, \"' || id AS note"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sheet_file(
            sheet_df.orderBy(F.desc("file_identifier")), str(tmp_path / "sheet.csv")
        )
    with (tmp_path / "sheet.csv").open(newline="") as file:
        expected = [
            [str(index), f'two\nlines, "{index}'] for index in reversed(range(size))
        ]
        assert list(csv.reader(file)) == [["fileIdentifier", "note"], *expected]
    (tmp_path / "sheet.csv").write_text("note\nedited by hand\n")
    assert rows(read_sheet(spark, str(tmp_path / "sheet.csv"))) == [("edited by hand",)]


def test_cli_one_file_flag_enables_single_file_output(spark, tmp_path):
    sheet = write_csv(tmp_path / "in.csv", {"fileIdentifier": "k1"})
    log = write_csv(
        tmp_path / "log.csv",
        {"seq": 1, "kind": "credit", "fileIdentifier": "k1", "new_id": "c1"},
    )
    with settings(spark, {SINGLE_FILE_CONF_KEY: "false"}):
        cli.main(
            [
                "--one-file",
                "sheet-add-credit-ids",
                "--sheet",
                sheet,
                "--log",
                log,
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert (
        published_path(tmp_path / "out", "sheet.csv").read_text()
        == "row_id,fileIdentifier,paragraph_id\n1,k1,c1\n"
    )


def test_sheet_per_value_writes_once_per_distinct_schema(spark, tmp_path, monkeypatch):
    writes, original_csv = [], DataFrameWriter.csv
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda writer, path: writes.append(original_csv(writer, path)),
    )
    df = spark.range(2_000).selectExpr(
        "CASE id % 1000 WHEN 0 THEN NULL WHEN 1 THEN '../up' ELSE 'v' || id % 1000 END AS value",
        "id",
        "if(id % 1000 % 3 = 1 AND id < 1000, 'x', '') AS `dc.title`",
        "if(id % 1000 % 3 = 2, 'y', NULL) AS note",
    )
    with publishing(spark, str(tmp_path)) as out:
        out.sheet_per_value(df, "value", df.columns[1:])
    assert (len(writes), len(list(published_path(tmp_path).glob("*.csv")))) == (
        3,
        1_000,
    )
    for name, expected in {
        "unknown.csv": [{"id": "0"}, {"id": "1000"}],
        "..%2Fup.csv": [{"id": "1", "dc.title": "x"}, {"id": "1001", "dc.title": ""}],
        "v998.csv": [{"id": "998", "note": "y"}, {"id": "1998", "note": "y"}],
    }.items():
        assert (
            sorted(read_csv(tmp_path, name), key=lambda row: int(row["id"])) == expected
        )


def test_sheet_per_value_supports_single_file_output(spark, tmp_path):
    with settings(spark, {SINGLE_FILE_CONF_KEY: "true"}), publishing(
        spark, str(tmp_path)
    ) as out:
        out.sheet_per_value(
            spark.range(6).selectExpr("id % 2 AS value", "'x' AS note"),
            "value",
            ["note"],
        )
    assert [
        published_path(tmp_path, f"{value}.csv").read_text() for value in range(2)
    ] == ["note\nx\nx\nx\n"] * 2
