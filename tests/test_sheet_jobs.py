"""End-to-end tests for the jobs that clean, index, split and validate sheets."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from songshelf import cli
from songshelf.jobs import sheets as jobs
from songshelf.sources import numbering
from songshelf.sources.indexes import read_index_folder
from songshelf.sources.sheets import MissingColumnsError, read_sheet, write_sheet
from tests.helpers import (
    at,
    select_columns,
    published_path,
    read_csv,
    read_parquet,
    rows,
    write_csv,
    write_parquet,
)

RAW_ROW = {
    "fileIdentifier": "item-007-010",
    "dc.title": 'The "Tide",\nreturns',
    "field_item_author": "Ada Fenn (composer & editor)|Bo Hale (Composer)|Cy (arr. & dc_title)",
    "dc.description": "piano",
    "field_dedicatee": "To A.|and B.",
    "dc.title.alternative": "",
    "field_publish_date_text": "1901",
    "shelf": "NA",
    "received_at": "3/5/2024",
}
INDEXED_ROW = dict.fromkeys(
    [
        "composer",
        "lyricist",
        "arranger",
        "field_publisher",
        "field_subjects",
        "field_instrumentation_metadata",
    ],
    "",
)


def test_cleaning_writes_all_columns_and_roles_fully_quoted(spark, tmp_path):
    sheet_path = write_csv(tmp_path / "raw.csv", RAW_ROW)
    cli.main(
        [
            "clean-catalog-sheet",
            "--sheet",
            sheet_path,
            "--output",
            str(tmp_path / "out"),
        ]
    )

    [row] = read_csv(tmp_path / "out", "cleaned.csv")
    assert row.items() >= {**RAW_ROW, "field_dedicatee": "To A. and B."}.items()
    assert (row["composer"], row["editor"], row["arr."], row["field_box"]) == (
        "Ada Fenn",
        "Ada Fenn",
        "Cy",
        "007",
    )
    assert row["other_roles"] == "Composer=Bo Hale;dc_title=Cy"
    [part_file] = published_path(tmp_path / "out", "cleaned.csv").glob("part-*")
    assert '\n"1","item-007-010",' in part_file.read_text()


def test_high_cardinality_roles_each_get_a_column(spark, tmp_path):
    author_statement = "|".join(f"Name {n} (role{n})" for n in range(260))
    sheet_path = write_csv(
        tmp_path / "raw.csv", {**RAW_ROW, "field_item_author": author_statement}
    )
    jobs.clean_catalog_sheet(spark, sheet_path, str(tmp_path / "out"))
    [row] = read_csv(tmp_path / "out", "cleaned.csv")
    assert (
        row.items()
        >= {"other_roles": "", **{f"role{n}": f"Name {n}" for n in range(260)}}.items()
    )


def test_missing_column_fails_job_with_column_name(spark, tmp_path):
    sheet_path = write_csv(
        tmp_path / "raw.csv",
        {name: cell for name, cell in RAW_ROW.items() if name != "field_dedicatee"},
    )
    with pytest.raises(
        MissingColumnsError, match=r"raw.csv lacks the columns \['field_dedicatee'\]"
    ):
        jobs.clean_catalog_sheet(spark, sheet_path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from('",\\\r\n #\0a𝄞') | st.characters(codec="utf-8")),
        min_size=40,
    ),
    st.booleans(),
)
@example(["NA", "007", "1897.0", " a ", "\r", "a\r\nb", '"', "\\", ""], False)
def test_csv_round_trip_preserves_cell_values(
    spark, tmp_path_factory, cells, quote_all
):
    path = str(tmp_path_factory.mktemp("cells") / "sheet.csv")
    sheet_df = spark.createDataFrame(
        [(cell, n, cell) for n, cell in enumerate(cells)],
        "a string, n int, dc_title string",
    )
    write_sheet(sheet_df, path, quote_all)
    expected = [(n, cell or None, cell or None) for n, cell in enumerate(cells)]
    assert rows(read_sheet(spark, path, {"n": "int"}), "n", "a", "dc_title") == expected


def test_sheet_to_csv_uses_cataloger_headers(spark, tmp_path):
    record = {
        "row_id": 4,
        "received_at": at(0.001),
        "file_identifier": "007",
        "dc_title": "a\r\nb",
    }
    jobs.sheet_to_csv(
        spark,
        write_parquet(tmp_path / "raw.parquet", "raw_sheet", record),
        str(tmp_path / "out"),
    )
    assert select_columns(
        read_csv(tmp_path / "out", "sheet.csv"), "fileIdentifier", "dc.title"
    ) == [("007", "a\r\nb")]


@pytest.mark.parametrize("splits_per_task", [1, 100])
def test_missing_row_ids_are_assigned_in_file_and_line_order(
    spark, tmp_path, monkeypatch, splits_per_task
):
    monkeypatch.setattr(numbering, "_SPLITS_PER_TASK", splits_per_task)
    write_csv(tmp_path / "in.csv" / "a.csv", {"cell": "first\nline"})
    write_csv(tmp_path / "in.csv" / "b.csv", *({"cell": f"b{n}"} for n in range(3)))
    numbered_df = read_sheet(spark, str(tmp_path / "in.csv"), {"row_id": "bigint"})
    assert rows(numbered_df) == [(1, "first\nline"), (2, "b0"), (3, "b1"), (4, "b2")]


def test_existing_row_ids_are_used_only_if_valid_and_unique(spark, tmp_path):
    valid_path = write_csv(tmp_path / "sound.csv", {"row_id": "9"}, {"row_id": "4.0"})
    assert rows(read_sheet(spark, valid_path, {"row_id": "bigint"})) == [(4,), (9,)]
    invalid_path = write_csv(
        tmp_path / "typed.csv", {"row_id": "9"}, {"row_id": "9"}, {"row_id": "A-1"}
    )
    assert rows(read_sheet(spark, invalid_path, {"row_id": "bigint"})) == [
        (1, "9"),
        (2, "9"),
        (3, "A-1"),
    ]


def test_rows_with_unparseable_timestamps_go_to_unknown_delivery(spark, tmp_path):
    sheet_path = write_csv(
        tmp_path / "sheet.csv", {"received_at": "3/5/2024", "title": "A"}
    )
    jobs.drop_empty_sheet_columns(spark, sheet_path, str(tmp_path / "out"))
    assert read_csv(tmp_path / "out", "unknown.csv") == [{"title": "A"}]


def test_indexes_are_written_per_column_and_read_back(spark, tmp_path):
    sheet_path = write_csv(
        tmp_path / "sheet.csv",
        {
            **INDEXED_ROW,
            "fileIdentifier": "k1",
            "field_subjects": "Ships|Love",
            "composer": "Ada",
        },
        {**INDEXED_ROW, "fileIdentifier": "k2", "field_subjects": " Love|Love "},
        {**INDEXED_ROW, "fileIdentifier": "k3", "field_subjects": "Ships| Love"},
    )
    out = tmp_path / "out"
    jobs.invert_sheet_indexes(spark, sheet_path, str(out))

    assert [path.name for path in published_path(out, "roles").iterdir()] == [
        "AggregatedBycomposer.csv"
    ]
    assert read_csv(out, "roles") == [
        {"title": "Ada", "fileIdentifier": "k1", "count": "1"}
    ]
    subjects = [
        tuple(row.values())
        for row in read_csv(out, "taxonomies/AggregatedByfield_subjects.csv")
    ]
    assert subjects == [
        (" Love", "k3", "1"),
        ("Love", "k1|k2", "2"),
        ("Ships", "k1|k3", "2"),
    ]

    roles_df = read_index_folder(spark, f"{out}/roles", ["lyricist", "composer"])
    assert rows(roles_df) == [("composer", "Ada", None, "k1", 1)]
    jobs.read_index_folder(spark, f"{out}/taxonomies", str(tmp_path / "stacked"))
    assert select_columns(
        read_parquet(tmp_path / "stacked", "indexes.parquet"), "field", "name", "title"
    ) == [("field_subjects", name, None) for name in (" Love", "Love", "Ships")]


def test_empty_columns_are_dropped_per_delivery(spark, tmp_path):
    sheet_path = write_parquet(
        tmp_path / "sheet.parquet",
        "load_sheet",
        {
            "row_id": 1,
            "received_at": at(1439),
            "file_identifier": "k1",
            "title": "",
            "pdf": " ",
        },
        {"row_id": 2, "received_at": at(1440), "title": "B", "composer": "Bo"},
    )
    jobs.drop_empty_sheet_columns(spark, sheet_path, str(tmp_path / "out"))
    assert read_csv(tmp_path / "out", "2024-04-01.csv") == [
        {"fileIdentifier": "k1", "pdf": " "}
    ]
    assert [
        list(row.items()) for row in read_csv(tmp_path / "out", "2024-04-02.csv")
    ] == [[("title", "B"), ("composer", "Bo")]]


def test_invalid_rows_are_quarantined_with_reasons(spark, tmp_path):
    valid_row = {
        "fileIdentifier": "item-001-001",
        "title": "A",
        "field_box": "1",
        "field_item_id": "1",
        "image": "a.jpg",
    }
    valid_row |= {"field_publisher": "Oak| Oak", "copyright": "", "pdf": ""}
    sheet_path = write_csv(
        tmp_path / "sheet.csv",
        valid_row,
        {**valid_row, "field_item_id": "2", "copyright": "noCopyright"},
    )
    items_path = write_parquet(
        tmp_path / "items.parquet",
        "site_items",
        {"field_box": "001", "field_item_id": "002"},
    )
    jobs.validate_load_sheet(spark, sheet_path, items_path, str(tmp_path / "out"))
    assert read_csv(tmp_path / "out", "to_load.csv") == [{"row_id": "1", **valid_row}]
    assert select_columns(
        read_csv(tmp_path / "out", "quarantine.csv"), "row_id", "problems"
    ) == [("2", "repeated_key|no_pdf|already_cataloged")]
