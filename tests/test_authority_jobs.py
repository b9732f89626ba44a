"""Tests for the jobs that reconcile a batch against the authority tables and upsert into stored copies of them."""

from contextlib import contextmanager

import pytest

from songshelf.jobs import authorities as jobs
from songshelf.sources.outputs import OutputVersion
from tests.helpers import (
    with_row_numbers,
    select_columns,
    read_csv,
    read_parquet,
    write_csv,
    write_parquet,
)

TERM_CELLS = {
    "field_publisher": "",
    "field_subjects": "",
    "field_instrumentation_metadata": "",
}
RAW_CELLS = dict.fromkeys(
    "dc.title field_item_author dc.description field_dedicatee dc.title.alternative field_publish_date_text"
    " field_publisher field_subjects".split(),
    "",
)


@pytest.fixture
def terms(spark, tmp_path):
    subject_term = {"id": "t1", "tid": 1, "taxonomy": "subjects", "name": "Love"}
    role_term = {"id": "r1", "tid": 2, "taxonomy": "creator_r", "name": "composer"}
    return write_parquet(
        tmp_path / "terms.parquet", "site_terms", subject_term, role_term
    )


@pytest.fixture
def people(tmp_path):
    return write_csv(tmp_path / "people.csv", {"id": "p1", "title": " Ada "})


def test_terms_are_split_into_done_and_to_create(spark, tmp_path, terms):
    sheet_path = write_csv(
        tmp_path / "sheet.csv",
        {
            **TERM_CELLS,
            "fileIdentifier": "k1",
            "field_subjects": "Ships|Love",
            "field_publisher": "Love",
        },
        {**TERM_CELLS, "fileIdentifier": "k2", "field_subjects": " Love| Love"},
    )
    out = tmp_path / "out"
    jobs.reconcile_terms(spark, sheet_path, terms, str(out))
    assert select_columns(
        read_csv(out, "done.csv"), "name", "term_id", "file_identifiers"
    ) == [("Love", "t1", "k1|k2")]
    assert select_columns(read_csv(out, "to_create.csv"), "taxonomy", "name") == [
        ("publishers", "Love"),
        ("subjects", " Love"),
        ("subjects", "Ships"),
    ]
    assert [row["name"] for row in read_csv(out, "matched_field_subjects.csv")] == [
        " Love",
        "Love",
        "Ships",
    ]


def test_people_are_matched_when_role_is_missing(spark, tmp_path, people, terms):
    sheet_path = write_csv(
        tmp_path / "sheet.csv",
        {"fileIdentifier": "k1", "composer": "Ada| Bo", "lyricist": "Bo"},
    )
    out = tmp_path / "out"
    jobs.reconcile_people(spark, sheet_path, people, terms, str(out))
    assert select_columns(
        read_csv(out, "done.csv"), "title", "person_id", "creator_role_id"
    ) == [("Ada", "p1", "r1")]
    assert read_csv(out, "to_create.csv") == [{"title": "Bo"}]
    assert len(read_csv(out, "matched.csv")) == 3


def test_term_upsert_is_idempotent_and_recovers_from_interruption(
    spark, tmp_path, terms, monkeypatch
):
    first_batch = write_csv(
        tmp_path / "a.csv",
        {**TERM_CELLS, "fileIdentifier": "k1", "field_subjects": "Ships|Love"},
    )
    second_batch = write_csv(
        tmp_path / "b.csv",
        {**TERM_CELLS, "fileIdentifier": "k2", "field_subjects": "Rain"},
    )
    out = tmp_path / "out"
    jobs.upsert_term_authority(spark, first_batch, terms, str(out))
    upserted_terms = select_columns(read_parquet(out, jobs.TERMS), "name", "tid", "id")
    assert [row[:2] for row in upserted_terms] == [
        ("Love", 1),
        ("Ships", None),
        ("composer", 2),
    ]

    with stopping_after(monkeypatch, jobs.TERMS), pytest.raises(InterruptedError):
        jobs.upsert_term_authority(spark, second_batch, terms, str(out))
    jobs.upsert_term_authority(spark, first_batch, terms, str(out))
    assert (
        select_columns(read_parquet(out, jobs.TERMS), "name", "tid", "id")
        == upserted_terms
    )


def test_person_upsert_from_log_is_idempotent(spark, tmp_path, people):
    entries = [
        {"kind": "person", "name": name, "new_id": f"n{n}"}
        for n, name in enumerate(["Ada", "Bo", " Bo"])
    ]
    log_path = write_csv(tmp_path / "log.csv", *with_row_numbers("seq", *entries))
    for _ in range(2):
        jobs.upsert_person_authority(spark, people, log_path, str(tmp_path / "out"))
        assert select_columns(
            read_parquet(tmp_path / "out", jobs.PEOPLE), "id", "title"
        ) == [("n1", "Bo"), ("p1", " Ada ")]


def test_ingest_recovers_from_interruption_and_applies_corrections(
    spark, tmp_path, terms, people, monkeypatch
):
    first_batch = write_csv(
        tmp_path / "first.csv",
        {
            **RAW_CELLS,
            "fileIdentifier": "k1",
            "dc.title": "Draft",
            "field_subjects": "Love",
        },
        {
            **RAW_CELLS,
            "fileIdentifier": "k1",
            "dc.title": "Final",
            "field_item_author": "Bo (composer & lyricist)",
        },
        {
            **RAW_CELLS,
            "fileIdentifier": "k2",
            "dc.title": "Other",
            "dc.description": "harp",
        },
        {
            **RAW_CELLS,
            "fileIdentifier": "",
            "dc.title": "No key",
            "field_subjects": "Lost",
        },
    )
    out = tmp_path / "out"
    with stopping_after(monkeypatch, jobs.PEOPLE), pytest.raises(InterruptedError):
        jobs.ingest_raw_sheet(spark, first_batch, terms, people, str(out))
    jobs.ingest_raw_sheet(spark, first_batch, terms, people, str(out))
    assert select_columns(read_csv(out, "quarantine.csv"), "dc.title") == [("No key",)]
    assert select_columns(
        read_parquet(out, jobs.ITEMS), "file_identifier", "dc_title"
    ) == [("k1", "Final"), ("k2", "Other")]

    correction = {
        **RAW_CELLS,
        "fileIdentifier": "k2",
        "dc.title": "Mended",
        "field_item_author": "Bo (arranger)",
    }
    jobs.ingest_raw_sheet(
        spark, write_csv(tmp_path / "second.csv", correction), terms, people, str(out)
    )
    [(_, _), (person_name, person_id)] = select_columns(
        read_parquet(out, jobs.PEOPLE), "title", "id"
    )
    assert person_name == "Bo"
    assert select_columns(read_parquet(out, jobs.TERMS), "name") == [
        ("Love",),
        ("composer",),
        ("harp",),
    ]
    assert select_columns(read_parquet(out, jobs.ITEMS), "dc_title") == [
        ("Final",),
        ("Mended",),
    ]
    assert select_columns(
        read_parquet(out, jobs.LINKS), "file_identifier", "field", "target_id"
    ) == [
        ("k1", "composer", person_id),
        ("k1", "field_subjects", "t1"),
        ("k1", "lyricist", person_id),
        ("k2", "arranger", person_id),
    ]


@contextmanager
def stopping_after(monkeypatch, last_table: str):
    """Make a job raise InterruptedError immediately after it writes `last_table`."""
    original_write = OutputVersion.table

    def write_and_interrupt(self, name, df):
        original_write(self, name, df)
        if name == last_table:
            raise InterruptedError(name)

    with monkeypatch.context() as patch:
        patch.setattr(OutputVersion, "table", write_and_interrupt)
        yield
