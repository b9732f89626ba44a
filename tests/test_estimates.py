"""Tests for approximate aggregates against exact values, and for model predictions against held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from songshelf.jobs import curation as jobs
from songshelf.jobs.edits import add_subjects
from songshelf.operators.catalog.summaries import QUANTILES
from songshelf.operators.curation import homonyms, subject_model, year_model
from songshelf.operators.curation.holdout import TEST_ID_SUFFIXES, held_out
from songshelf.plans import curation, reports
from songshelf.sources.tables import read_tables
from tests.helpers import children, select_columns, read_csv, rows, table


def records(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_publisher_reach_is_within_tolerance(spark, folder):
    person_by_credit = {
        credit["id"]: credit["field_name"] for credit in records(folder, "site_credits")
    }
    item_counts = Counter()
    subjects = defaultdict(set)
    people = defaultdict(set)
    for item in records(folder, "site_items"):
        item_counts[item["field_publisher"]] += 1
        subjects[item["field_publisher"]].update(item["field_subjects"] or [])
        people[item["field_publisher"]].update(
            person_by_credit.get(link["id"])
            for link in item["field_people"] or []
            if link
        )

    estimates = rows(reports.approx_publisher_reach(spark, folder))
    assert {row[0] for row in estimates} == item_counts.keys() - {None, "missing"}
    for publisher, item_count, *approx_counts in estimates:
        assert item_count == item_counts[publisher]
        for estimate, values in zip(
            approx_counts, (subjects[publisher], people[publisher])
        ):
            exact_count = len(values - {None, "missing"})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_file_size_quantiles_are_within_rank_tolerance(spark, folder):
    sizes = defaultdict(list)
    for file in records(folder, "site_files"):
        if file["filesize"] is not None:
            sizes["unknown" if file["filemime"] is None else file["filemime"]].append(
                file["filesize"]
            )

    summaries = rows(reports.approx_file_size_quantiles(spark, folder))
    assert [row[0] for row in summaries] == sorted(sizes)
    for media_type, count, min_size, max_size, *estimates in summaries:
        sorted_sizes = sorted(sizes[media_type])
        assert (count, min_size, max_size) == (
            len(sorted_sizes),
            sorted_sizes[0],
            sorted_sizes[-1],
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(sorted_sizes, estimate) + 1
            max_rank = bisect_right(sorted_sizes, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_subject_suggestions_beat_frequency_baseline_without_label_leakage(
    spark, data_dir
):
    subject_ids = {
        term["id"]
        for term in records(data_dir, "site_terms")
        if term["taxonomy"] == "subjects"
    }
    labels = {
        item["id"]: subject_ids & set(item["field_subjects"] or [])
        for item in records(data_dir, "site_items")
    }
    test_ids = [
        item_id
        for item_id in labels
        if labels[item_id] and item_id.endswith(TEST_ID_SUFFIXES)
    ]
    train_counts = Counter(
        subject
        for item_id in labels.keys() - set(test_ids)
        for subject in labels[item_id]
    )
    top_subjects = {subject for subject, _ in train_counts.most_common(3)}

    result = rows(curation.suggest_subjects(spark, data_dir))
    suggestions = defaultdict(set)
    for item_id, _, _, subject in result:
        suggestions[item_id].add(subject)
    assert suggestions.keys() == {
        *test_ids,
        *(item_id for item_id in labels if not labels[item_id]),
    }
    assert all(
        len(subjects) == 3 and subjects <= train_counts.keys()
        for subjects in suggestions.values()
    )
    hit_rate = mean(
        bool(labels[item_id] & suggestions[item_id]) for item_id in test_ids
    )
    assert (
        hit_rate
        > mean(bool(labels[item_id] & top_subjects) for item_id in test_ids) + 0.3
    )

    items_df, terms_df = read_tables(spark, data_dir, "site_items", "site_terms")
    corrupted_labels = F.when(
        F.col("id").isin(test_ids), F.array(F.lit(min(subject_ids)))
    ).otherwise(F.col("field_subjects"))
    corrupted_df = items_df.withColumn("field_subjects", corrupted_labels).repartition(
        5
    )
    assert rows(subject_model.suggest_for_catalog(corrupted_df, terms_df)) == result


def test_saved_model_scores_without_retraining_and_feeds_add_subjects(
    spark, data_dir, tmp_path, monkeypatch
):
    items_path = f"{data_dir}/site_items.parquet"
    terms_path = f"{data_dir}/site_terms.parquet"
    out = tmp_path / "out"
    jobs.suggest_subjects(spark, items_path, terms_path, str(out))
    [evaluation] = read_csv(out, "evaluation.csv")
    assert float(evaluation["hit_rate"]) > float(evaluation["baseline_hit_rate"]) + 0.3
    additions = select_columns(read_csv(out, "additions.csv"), "item_id", "subjects")

    monkeypatch.delattr(subject_model, "train")
    jobs.suggest_subjects(
        spark, items_path, terms_path, str(out), model=f"{out}/model.parquet"
    )
    assert (
        select_columns(read_csv(out, "additions.csv"), "item_id", "subjects")
        == additions
    )

    add_subjects(
        spark, f"{out}/additions.csv", items_path, terms_path, str(tmp_path / "tagged")
    )
    log = read_csv(tmp_path / "tagged", "log.csv")
    assert (
        select_columns(log, "status", "unresolved_names")
        == [("patched", "")] * len(additions)
        != []
    )


def test_year_estimates_beat_median_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    years = {
        item["id"]: item["field_publish_date_year"]
        for item in records(data_dir, "site_items")
    }
    labels = {
        item_id: year
        for item_id, year in years.items()
        if year and 1500 <= year <= 2100
    }
    train_labels = {
        item_id: year
        for item_id, year in labels.items()
        if not item_id.endswith(TEST_ID_SUFFIXES)
    }

    result = rows(curation.estimate_missing_years(spark, data_dir))
    assert [item_id for item_id, _, _ in result] == sorted(
        years.keys() - train_labels.keys()
    )
    assert all(
        min(train_labels.values()) <= year <= max(train_labels.values())
        for _, _, year in result
    )
    model_mae = mean(
        abs(year - labels[item_id])
        for item_id, split, year in result
        if split == "test"
    )
    baseline_mae = mean(
        abs(median(train_labels.values()) - labels[item_id])
        for item_id in labels.keys() - train_labels.keys()
    )
    assert model_mae < 0.5 * baseline_mae

    items_df, credits_df = read_tables(spark, data_dir, "site_items", "site_credits")
    year_col = F.col("field_publish_date_year")
    corrupted_labels = F.when(
        held_out("id") & year_col.between(1500, 2100), 1500
    ).otherwise(year_col)
    corrupted_df = (
        items_df.withColumn("field_publish_date_year", corrupted_labels)
        .drop("field_publish_date_text")
        .repartition(5)
    )
    assert rows(year_model.estimate_years(corrupted_df, credits_df)) == result

    paths = f"{data_dir}/site_items.parquet", f"{data_dir}/site_credits.parquet"
    jobs.estimate_missing_years(spark, *paths, str(tmp_path))
    [report] = read_csv(tmp_path, "evaluation.csv")
    assert (
        float(report["model_error"]),
        float(report["median_error"]),
    ) == pytest.approx((model_mae, baseline_mae))
    assert len(read_csv(tmp_path, "estimates.csv")) == len(years) - len(labels)


def test_models_handle_minimal_training_data(spark):
    labeled_item = {
        "id": "a",
        "field_subjects": ["t1", None],
        "field_publish_date_year": 1900,
    }
    unlabeled_item = {
        "id": "b",
        "field_publish_date_year": 9999,
        "field_people": [None],
    }
    items_df = table(spark, "site_items", labeled_item, unlabeled_item)
    terms_df = table(spark, "site_terms", {"id": "t1", "taxonomy": "subjects"})
    credits_df = table(spark, "site_credits")
    assert rows(subject_model.suggest_for_catalog(items_df, terms_df)) == [
        ("b", 1, "untagged", "t1")
    ]
    assert rows(year_model.estimate_years(items_df, credits_df)) == [
        ("b", "undated", 1900)
    ]
    assert (
        rows(subject_model.suggest_for_catalog(items_df.filter("id = 'b'"), terms_df))
        == []
    )
    with pytest.raises(ValueError, match="No dated item"):
        year_model.estimate_years(items_df.filter("id = 'b'"), credits_df)


@pytest.mark.parametrize("few_traits", [0, 64])
def test_each_evidence_type_disambiguates_homonyms(spark, monkeypatch, few_traits):
    monkeypatch.setattr(homonyms, "_FEW_TRAITS", few_traits)
    names = {
        "early": "Ada",
        "late": "Ada ",
        "friend": "Bo",
        **{f"other{n}": f"Other {n}" for n in range(200)},
    }
    publications = [("early", 1850, "oak")] * 2 + [("late friend", 1920, "elm")] * 2
    publications += [(f"other{n}", 1700, None) for n in range(200)]
    items = [
        {
            "id": f"i{n}",
            "field_people": children(*credit_ids.split()),
            "field_publish_date_year": year,
            "field_publisher": publisher,
        }
        for n, (credit_ids, year, publisher) in enumerate(publications)
    ]
    sheet_rows = [
        {
            "file_identifier": "k1",
            "composer": "Ada",
            "field_publish_date_year": "1852.0",
        },
        {"file_identifier": "k2", "composer": "Ada", "field_publisher": "Ash|ELM"},
        {"file_identifier": "k3", "composer": "Ada", "lyricist": "Bo"},
        {
            "file_identifier": "k4",
            "composer": "Ada",
            "field_publish_date_year": "[n.d.]",
        },
        {
            "file_identifier": "k5",
            "composer": "Ada",
            "lyricist": "|".join(f"Stranger {n}" for n in range(20_000)),
        },
    ]
    choices_df = homonyms.split_credits(
        table(spark, "load_sheet", *sheet_rows),
        table(
            spark,
            "site_people",
            *({"id": person_id, "title": title} for person_id, title in names.items()),
        ),
        table(
            spark,
            "site_credits",
            *({"id": person_id, "field_name": person_id} for person_id in names),
        ),
        table(spark, "site_items", *items),
        table(
            spark,
            "site_terms",
            {"id": "oak", "name": "Oak"},
            {"id": "elm", "name": "Elm"},
        ),
    )
    *decided_rows, no_evidence_row, unknown_partners_row = rows(
        choices_df, "file_identifier", "evidence", "status", "person_id"
    )
    assert decided_rows == [
        ("k1", "period", "decided", "early"),
        ("k2", "publisher", "decided", "late"),
        ("k3", "partner", "decided", "late"),
    ]
    assert no_evidence_row[:3] == ("k4", "", "unsure") and unknown_partners_row[:3] == (
        "k5",
        "",
        "unsure",
    )


def test_homonym_disambiguation_is_accurate_on_held_out_items(
    spark, data_root, tmp_path
):
    table_names = (
        "load_sheet",
        "site_people",
        "site_credits",
        "site_items",
        "site_terms",
    )
    jobs.disambiguate_credits(
        spark,
        *(f"{data_root}/sf0.1/{name}.parquet" for name in table_names),
        str(tmp_path),
    )
    report = {row["status"]: row for row in read_csv(tmp_path, "evaluation.csv")}
    assert float(report["decided"]["accuracy"]) > 0.95
    assert int(report["decided"]["credit_count"]) > int(
        report["unsure"]["credit_count"]
    )
    choices = read_csv(tmp_path, "choices.csv")
    assert (
        len(set(select_columns(choices, "fileIdentifier", "role", "title")))
        == len(choices)
        > 0
    )
