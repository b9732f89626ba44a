"""Tests that the item and name similarity joins find every pair a brute-force comparison would."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from songshelf.operators.curation import people, similarity
from tests.helpers import rows, table


def word_sets() -> dict[str, set[str]]:
    """Generate clusters of near-duplicate word sets, sized around each boundary where combination length changes."""
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(600)]
    token_sets = []
    for size in (1, 2, 5, 6, 8, 10, 15, 30, 33, 38, 250, 262, 290):
        base_words = rng.sample(vocabulary, size)
        for _ in range(9):
            shared_words = rng.sample(base_words, size - rng.randint(0, size // 6 + 1))
            token_sets.append(
                {*shared_words, *rng.sample(vocabulary, rng.randint(0, size // 12 + 1))}
            )
        token_sets += [set(base_words)] * 2
    return {f"i{i:03d}": words for i, words in enumerate(token_sets)}


@pytest.mark.parametrize(("threshold", "min_words"), [("0.8", 6), ("0.7", 1), ("1", 2)])
def test_similar_items_match_brute_force_jaccard(spark, threshold, min_words):
    token_sets = word_sets()
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(token_sets.items(), 2)
        if min(len(a), len(b)) >= min_words
        and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    items = [
        {"id": item_id, "field_first_line": ", ".join(sorted(words)).upper()}
        for item_id, words in token_sets.items()
    ]
    assert (
        rows(
            similarity.find_similar_items(
                table(spark, "site_items", *items), float(threshold), min_words
            )
        )
        == expected
    )


def test_name_key_strips_accents_and_preserves_other_letters(spark):
    expected_keys = {
        "Fenn, Adé": "ade fenn",
        "ADE\N{COMBINING ACUTE ACCENT}  fenn.": "ade fenn",
        "Łukasz Ø 2": "2 ø łukasz",
        "ﬁn ﬁn": "ﬁn ﬁn",
        "—": "",
    }
    titles_df = spark.createDataFrame(
        [(title,) for title in expected_keys], "title string"
    )
    assert (
        dict(rows(titles_df.withColumn("key", people.name_key(F.col("title")))))
        == expected_keys
    )


def test_edit_distance_uses_code_points_and_counts_transposition_as_two(spark):
    sheet_df = table(
        spark,
        "load_sheet",
        {"file_identifier": "k", "composer": "𝄞 Roe|ADA|Aad|Boo|Cy"},
    )
    titles = ["x Roe", "Ada", "Bo", "Bo ", "Cy", "Cyd"]
    people_df = table(
        spark,
        "site_people",
        *({"id": f"p{n}", "title": title} for n, title in enumerate(titles)),
    )
    assert rows(
        people.find_fuzzy_matches(sheet_df, people_df),
        "new_title",
        "person_id",
        "distance",
    ) == [
        ("ADA", "p1", 0),
        ("Boo", "p2", 1),
        ("Boo", "p3", 1),
        ("𝄞 Roe", "p0", 1),
    ]
