"""Streams give the batch answer however their rows arrive, and resume after a stop."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from songshelf.jobs import streams as jobs
from songshelf.plans.registry import get_query_sql
from songshelf.sources.schemas import TABLES
from songshelf.sources.stored import KeyedTable
from songshelf.streaming import failure_rates, new_terms, resources, tagging, unattached
from tests.comparing import assert_matches_sql
from tests.helpers import (
    at,
    select_columns,
    read_csv,
    rows,
    settings,
    write_csv,
    write_parquet,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def latest_labels(spark, store):
    return resources.latest_resources(spark, store).drop("attributes", "relationships")


STREAMING_JOB_CASES = [
    (jobs.stream_new_terms, "load_sheet", ["site_terms"], new_terms.terms_to_create),
    (jobs.stream_export_upsert, "api_documents", [], latest_labels),
    (
        jobs.stream_subject_tagging,
        "work_lists",
        ["site_items", "site_terms"],
        tagging.added_links,
    ),
    (jobs.stream_load_failure_rates, "load_log", [], failure_rates.hourly_rates),
    (jobs.stream_unattached_uploads, "load_log", [], unattached.alerts),
]


@pytest.mark.parametrize(
    ("job", "source", "static", "result"),
    STREAMING_JOB_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_JOB_CASES],
)
def test_shuffled_arrivals_with_a_crash(
    spark, odd_dir, tmp_path, monkeypatch, job, source, static, result
):
    table = pq.read_table(f"{odd_dir}/{source}.parquet")
    order = random.Random(0).sample(range(len(table)), len(table))
    inbox = tmp_path / "inbox"
    store = str(tmp_path / "store")
    inbox.mkdir()

    def deliver(part: int) -> None:
        pq.write_table(table.take(order[part::3]), inbox / f"part{part}.parquet")

    def catch_up() -> None:
        job(spark, str(inbox), *(f"{odd_dir}/{name}.parquet" for name in static), store)

    def upsert_and_crash(self, batch, folder, upsert=KeyedTable.upsert):
        upsert(self, batch, folder)
        raise InterruptedError("stopped after writing, before the batch was committed")

    deliver(0)
    catch_up()
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        catch_up()
    jobs.compact_stream_tables(spark, store)
    deliver(2)
    catch_up()

    assert (
        assert_matches_sql(result(spark, store), get_query_sql(job.__name__), odd_dir)
        > 0
    )
    if job is jobs.stream_new_terms:
        requests = spark.read.json(f"{store}/{new_terms.REQUESTS_FOLDER}")
        assert rows(requests, "taxonomy", "name") == rows(
            result(spark, store), "taxonomy", "name"
        )


def test_an_alert_is_withdrawn_when_the_image_entry_turns_up(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = str(tmp_path / "store")
    scans = [
        {"seq": n, "logged_at": at(7), "kind": "scan", "new_id": f"f{n}"}
        for n in range(4)
    ]
    write_parquet(inbox / "scans.parquet", "load_log", *scans)
    jobs.stream_unattached_uploads(spark, str(inbox), store)
    assert unattached.alerts(spark, store, as_of=at(17)).count() == 0
    assert unattached.alerts(spark, store, as_of=at(18)).count() == 4

    minutes = {"f0": 7, "f1": 17, "f2": 17.001, "f3": 6.999}
    images = [
        {
            "seq": seq,
            "logged_at": at(minute),
            "kind": "image",
            "file_id": file_id,
            "new_id": f"m{seq}",
        }
        for seq, (file_id, minute) in enumerate(minutes.items(), start=len(scans))
    ]
    write_parquet(inbox / "images.parquet", "load_log", *images)
    jobs.stream_unattached_uploads(spark, str(inbox), store)
    assert rows(unattached.alerts(spark, store), "file_id") == [("f2",), ("f3",)]


def test_entries_that_come_a_year_late_count_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = str(tmp_path / "store")
    first = {"seq": 1, "logged_at": at(1), "kind": "scan", "new_id": "f1"}
    next_year = {"seq": 3, "logged_at": at(600_000), "kind": "pdf"}
    deliveries = [[first, next_year], [first, {**first, "seq": 2, "new_id": None}]]
    for number, entries in enumerate(deliveries):
        write_parquet(inbox / f"{number}.parquet", "load_log", *entries)
        jobs.stream_load_failure_rates(spark, str(inbox), store)
    assert rows(
        failure_rates.hourly_rates(spark, store),
        "kind",
        "request_count",
        "failure_rate",
    ) == [
        ("pdf", 1, 1.0),
        ("scan", 2, 0.5),
    ]


def test_csv_lists_are_followed_and_their_problems_quarantined(spark, tmp_path):
    line = {
        **dict.fromkeys(TABLES["work_lists"], ""),
        "kind": "add_subjects",
        "requested_at": "2024-04-01T00:00:00Z",
    }
    line = {
        ("fileIdentifier" if name == "file_identifier" else name): cell
        for name, cell in line.items()
    }
    write_csv(
        tmp_path / "inbox" / "monday.csv",
        {**line, "row_id": 1, "item_id": "i1", "subjects": "Love|Lvoe"},
        {**line, "row_id": 2, "item_id": "i9", "subjects": "Love"},
    )
    items = write_parquet(tmp_path / "items.parquet", "site_items", {"id": "i1"})
    terms = write_csv(
        tmp_path / "terms.csv", {"id": "t1", "taxonomy": "subjects", "name": "Love"}
    )
    jobs.stream_subject_tagging(
        spark, f"{tmp_path}/inbox/*.csv", items, terms, f"{tmp_path}/store"
    )
    jobs.export_stream_results(spark, f"{tmp_path}/store", f"{tmp_path}/out")
    assert select_columns(
        read_csv(tmp_path / "out", "added_links.csv"), "item_id", "subject_id"
    ) == [("i1", "t1")]
    assert select_columns(
        read_csv(tmp_path / "out", "quarantine.csv"), "row_id", "name", "problem"
    ) == [
        ("1", "Lvoe", "unresolved_name"),
        ("2", "Love", "unknown_item"),
    ]


def test_unreadable_documents_are_set_aside_and_the_rest_kept_whole(spark, tmp_path):
    person = {
        "type": "node--collection_names",
        "id": "p1",
        "attributes": {"title": "Ada"},
        "relationships": {},
    }
    # The second body is a made-up error page.
    bodies = [json.dumps(person), "<html>"]
    documents = [
        {"doc_id": n, "fetched_at": at(0), "url": f"u{n}", "body": body}
        for n, body in enumerate(bodies)
    ]
    store = str(tmp_path / "store")
    jobs.stream_export_upsert(
        spark,
        write_parquet(tmp_path / "documents.parquet", "api_documents", *documents),
        store,
    )
    assert rows(
        resources.latest_resources(spark, store), "attributes", "relationships"
    ) == [('{"title":"Ada"}', "{}")]
    assert rows(resources.REJECTS.read(spark, store), "url", "shape") == [
        ("u1", "not_json")
    ]


def test_a_store_without_batches_reads_as_empty(spark, tmp_path):
    assert failure_rates.hourly_rates(spark, str(tmp_path)).count() == 0
