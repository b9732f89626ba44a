"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from songshelf.llm import near_duplicates, queries
from songshelf.llm.minhash import MinHasher
from songshelf.sources.scratch import materialize
from tests.helpers import rows, settings, count_downstream_shuffles
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    run_sql,
    with_conflicting_columns,
    split_words,
)


def brute_force_groups(texts: dict[int, str], percent: int = 80) -> list[tuple]:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        i: {tuple(seq[j : j + 5]) for j in range(max(len(seq) - 4, bool(seq)))}
        for i, seq in words.items()
    }
    groups = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(shingles, 2):
        if (common := len(shingles[a] & shingles[b])) and 100 * common >= percent * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((groups[a], groups[b]))
            groups = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in groups.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id in texts
    )


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", f"new{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("common", [0, 100, 170, 200])
def test_jaccard_estimates_are_unbiased_for_any_bit_width(bits, common):
    hasher = MinHasher(bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        union = rng.integers(2**63, size=200)
        n_exclusive = (200 - common) // 2
        signatures = hasher.pack(
            np.stack(
                [
                    hasher.minima(union[n_exclusive:]),
                    hasher.minima(union[: 200 - n_exclusive]),
                ]
            )
        )
        estimates.extend(hasher.estimate(signatures[0], signatures[1:]))
    assert signatures.shape == (2, 32 * bits)
    assert np.mean(estimates) == pytest.approx(common / 200, abs=0.015)
    assert min(estimates) >= hasher.lowest_estimate(common / 200)


def test_sample_document_groups_match_brute_force(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    assert rows(queries.group_near_duplicates(spark, sample_dir)) == brute_force_groups(
        texts, 85
    )


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 3_000), (80, 1 << 18)])
def test_loose_clusters_chains_and_borderline_pairs_are_exact_for_any_tile_size(
    spark, percent, block_shingles
):
    rng = random.Random(0)
    center = random_text(150, seed=0)
    chain = [random_text(100, seed=1)]
    while len(chain) < 40:
        chain.append(edited(chain[-1], 1, rng))
    borderline = split_words(random_text(104, seed=2)), split_words(
        random_text(104, seed=3)
    )
    texts = (
        [edited(center, rng.randint(0, 6), rng) for _ in range(300)]
        + chain
        + [center.upper()] * 50
    )
    texts += [
        " ".join(words)
        for words in (
            borderline[0],
            borderline[0][: percent + 4],
            borderline[1],
            borderline[1][: percent + 3],
        )
    ]
    texts += ["a b", "A\tB", "a b c", "É", "é"]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    groups = near_duplicates.find_near_duplicate_groups(
        docs, percent=percent, block_shingles=block_shingles
    )
    assert rows(groups.drop("identity")) == brute_force_groups(
        dict(enumerate(texts)), percent
    )


def test_large_tight_and_templated_groups_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    """A blockwise all-pairs comparison of these groups would produce millions of tile rows."""
    tile_row_counts = []
    original_verify = near_duplicates._confirmed

    def verify_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    unique_words = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(20)), lambda n: F.concat_ws("-", "id", n)
        ),
        " ",
    )
    tight = F.when(
        F.col("id") < 1_500, F.concat_ws(" ", F.lit(random_text(100, seed=0)), "id")
    )
    templated = F.concat_ws(" ", F.lit(random_text(100, seed=1)), unique_words)
    docs = spark.range(3_000).select(
        F.col("id").alias("doc_id"), tight.otherwise(templated).alias("text")
    )
    groups = near_duplicates.find_near_duplicate_groups(docs, block_shingles=2_000)
    assert rows(groups.filter("kept"), "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(1_500, 3_000)),
    ]
    assert sum(tile_row_counts) < 20 * 3_000


def test_prunes_candidates_by_estimated_similarity_before_loading_shingles(
    spark, monkeypatch
):
    """Most pairs with similarity 0.55 share an LSH band, but their signatures are enough to rule them out."""
    counts = []
    original_filter = near_duplicates._hopeful

    def filter_spy(tiles, *args):
        filtered = original_filter(tiles, *args)
        counts.append((tiles.count(), filtered.count()))
        return filtered

    monkeypatch.setattr(near_duplicates, "_hopeful", filter_spy)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(100)
        for size in (204, 114)
    ]
    texts += [random_text(100, seed=0), random_text(100, seed=0) + " x"]
    groups = near_duplicates.find_near_duplicate_groups(documents(spark, texts))
    assert rows(groups.drop("identity")) == brute_force_groups(dict(enumerate(texts)))
    [(num_candidates, num_retained)] = counts
    assert num_candidates > 80 and num_retained == 2


def test_null_and_duplicate_ids_do_not_lose_texts_or_matches(spark):
    first, second, third, fourth = (random_text(100, seed) for seed in range(4))
    texts = [
        (5, first),
        (5, second),
        (7, first + " x"),
        (8, second + " x"),
        (None, first + " y"),
    ]
    texts += [
        (None, third),
        (None, third),
        (None, third + " x"),
        (None, fourth),
        (0, fourth),
    ]
    docs = documents(spark, [(*row, "en", "a") for row in texts])
    groups = near_duplicates.find_near_duplicate_groups(docs)
    dropped = rows(groups.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [(None, None), (None, 0), (None, 5), (7, 5), (8, 5)]
    deduped = rows(near_duplicates.deduplicate_by_group(docs, groups), "doc_id", "text")
    assert deduped[0] in [(None, third), (None, third + " x")]
    assert deduped[1:] == sorted([(0, fourth), (5, first), (5, second)])


@pytest.mark.parametrize("ids", [(1, 2, 3), (1, 1, 3)])
def test_deduplication_shuffles_texts_at_most_once(spark, ids):
    docs = materialize(
        documents(
            spark, [(doc_id, random_text(40, seed=0), "en", "a") for doc_id in ids]
        )
    )
    groups = near_duplicates.find_near_duplicate_groups(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped = near_duplicates.deduplicate_by_group(docs, groups)
        assert count_downstream_shuffles(deduped, "text#") == [1] and rows(
            deduped, "doc_id"
        ) == [(1,)]


def test_handles_edge_case_rows_and_empty_input(spark):
    extra_rows = [
        (10, LONG_TEXT + " end", "", ""),
        (11, "one text", "", ""),
        (11, "another text", "", ""),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    groups = near_duplicates.find_near_duplicate_groups(docs)
    non_null_id_groups = brute_force_groups(
        {row[0]: row[1] for row in EDGE_CASE_ROWS + extra_rows if row[0] is not None}
    )
    assert rows(groups.drop("identity")) == [
        (None, 66, None, True),
        *non_null_id_groups,
        (11, 1, 11, True),
    ]
    deduped = near_duplicates.deduplicate_by_group(docs, groups)
    assert deduped.columns == docs.columns
    assert rows(deduped, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, -9, 1, 2, 3, 4, 5, 6, 11, 11)
    ]
    assert near_duplicates.find_near_duplicate_groups(documents(spark, [])).isEmpty()
