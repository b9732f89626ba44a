"""Tests for the containment join against a nested-loop reference, and for the jobs that use it. All text is synthetic."""

import random

from pyspark.sql import functions as F

from songshelf.jobs.curation import tag_subject_mentions
from songshelf.jobs.edits import add_subjects
from songshelf.jobs.searches import find_items_by_year
from songshelf.operators import containment
from tests.helpers import (
    sort_nulls_first,
    physical_plan,
    select_columns,
    published_path,
    read_csv,
    read_parquet,
    rows,
    settings,
    write_csv,
    write_parquet,
)


def test_find_phrases_matches_nested_loop_for_10k_phrases(spark, written_plans):
    rng = random.Random(1)

    def generate_text(length_limit: int) -> str:
        return "".join(rng.choices("abc é𝄞.%\n", k=rng.randrange(length_limit)))

    texts = [
        (n % 290, generate_text(90), rng.choice([None, generate_text(30)]))
        for n in range(300)
    ]
    texts += [texts[0], (None, "a" * 50_000, ""), (1, None, None)]
    substrings = [
        text[start : start + rng.randrange(45)]
        for _, text, _ in texts[:300]
        for start in range(0, 50, 5)
    ]
    phrases = [
        None,
        "",
        "a" * 9_000,
        *(f"{left}\n{right}" for _, left, right in texts[:9]),
        *substrings,
    ]
    phrases += [generate_text(20) for _ in range(10_000 - len(phrases))]
    df = spark.createDataFrame(texts, "id long, `a.b` string, gram string").withColumn(
        "phrase", F.lit("mine")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = containment.find_phrases(
            df, ["a.b", "gram"], spark.createDataFrame(zip(phrases), "phrase string")
        )
        assert not any(
            op in physical_plan(result_df) + "".join(written_plans)
            for op in ("NestedLoop", "Cartesian")
        )
        assert rows(result_df) == sort_nulls_first(
            (*row, phrase, matched_cols)
            for phrase in set(filter(None, phrases))
            for row in texts
            if (
                matched_cols := [
                    name
                    for name, text in zip(["a.b", "gram"], row[1:])
                    if text and phrase in text
                ]
            )
        )


def test_phrases_with_common_prefix_and_suffix_get_distinct_anchors(spark):
    phrases_df = spark.range(1_000).selectExpr(
        "'United States -- History -- ' || id || ' -- Songs and music' AS phrase"
    )
    assert (
        containment._select_anchor_ngrams(phrases_df).select("gram").distinct().count()
        == 1_000
    )
    assert (
        rows(
            containment.find_phrases(
                phrases_df.toDF("title"), ["title"], phrases_df.limit(0)
            )
        )
        == []
    )


def test_year_search_reads_years_from_csv(spark, tmp_path):
    dates = {"i1": "c1924-1928", "i2": "19251925", "i3": None, "i4": "[n.d.]"}
    items = (
        {"id": key, "field_publish_date_text": date} for key, date in dates.items()
    )
    items_path = write_parquet(tmp_path / "items.parquet", "site_items", *items)
    years_path = write_csv(
        tmp_path / "years.csv",
        *({"year": year} for year in [1924, 1925, 1925, 1928, "n.d"]),
    )
    find_items_by_year(spark, items_path, str(tmp_path / "out"), wanted=years_path)
    matches = select_columns(
        read_csv(tmp_path / "out", "items.csv"), "year_searched", "item_id"
    )
    assert matches == [("1924", "i1"), ("1925", "i2"), ("1928", "i1"), ("n.d", "i4")]


def test_subject_mentions_produce_input_for_add_subjects(spark, tmp_path):
    names = {"t1": "sea", "t2": " SEA\xa0", "t3": "Love", "t4": "a|b", "t5": " "}
    subjects = (
        {"id": key, "taxonomy": "subjects", "name": name} for key, name in names.items()
    )
    terms_path = write_csv(tmp_path / "terms.csv", *subjects)
    items_path = write_parquet(
        tmp_path / "items.parquet",
        "site_items",
        {"id": "i1", "title": "Seasons of Gloves", "field_subjects": ["t1", None]},
        {
            "id": "i2",
            "title": "A|B",
            "field_publish_location": "Chelsea",
            "field_first_line": "love",
        },
    )
    out = tmp_path / "out"
    columns = ["title", "field_publish_location"]
    tag_subject_mentions(spark, items_path, terms_path, str(out), columns)
    assert published_path(out, "additions.csv").is_file()
    assert select_columns(read_csv(out, "additions.csv"), "item_id", "subjects") == [
        ("i1", "Love"),
        ("i2", " SEA\xa0"),
    ]
    add_subjects(
        spark, f"{out}/additions.csv", items_path, terms_path, str(tmp_path / "tagged")
    )
    tag_subject_mentions(
        spark, f"{tmp_path}/tagged/site_items.parquet", terms_path, str(out), columns
    )
    assert read_csv(out, "additions.csv") == []
    assert [
        row["subject"]
        for row in read_parquet(out, "mentions.parquet")
        if not row["tagged"]
    ] == ["a|b"]
