"""Tests for quality rule metrics and verdicts, and for cascade ordering and short-circuiting."""

import math
import random
from itertools import combinations, permutations

from songshelf.llm import quality, queries
from tests.helpers import physical_plan, rows
from tests.llm.corpus import documents, edge_case_documents, random_text, run_sql

CLEAN_TEXT = random_text(120, seed=0)
# Synthetic low-quality texts, keyed by the rule that each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(49, seed=0),
    "repeated_phrases": "buy this now " * 40,
    "repeated_lines": CLEAN_TEXT
    + "\nsubscribetothenewsletternowandtellallyourfriends" * 8,
    "many_symbols": CLEAN_TEXT.replace("e", "e#"),
    "odd_word_length": random_text(1_200, seed=0).replace(" ", ""),
    "few_real_words": CLEAN_TEXT + " " + " ".join(map(str, range(1000, 1040))),
    "shouting": random_text(120, seed=0, alphabet="ÄБCДÉFGH"),
}


def test_counts_match_sql_and_verdicts_match_labels(spark, data_dir):
    assessed_df = queries.assess_quality(spark, data_dir)
    assert "Exchange" not in physical_plan(assessed_df)
    assert rows(assessed_df.drop("kept")) == run_sql(queries.TEXT_COUNTS_SQL, data_dir)
    verdicts = {
        doc_id: (failed, kept)
        for doc_id, failed, kept in rows(assessed_df, "doc_id", "base_failed", "kept")
    }
    assert (True, True) not in verdicts.values()
    labels = run_sql("SELECT doc_id, quality = 1 FROM labels", data_dir)
    assert [
        doc_id
        for doc_id, is_high_quality in labels
        if verdicts[doc_id] == (False, not is_high_quality)
    ] == []


def test_text_metrics_match_hand_computed_values():
    metrics = quality.Text("a b c é#\n\n a b c\n \n a b c\n \nx\xa0y <".encode())
    assert (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    ) == (12, 15, 2, 1, 9)
    assert [quality.Text(b"a " * count).n_repeat_words for count in range(6)] == [
        0,
        0,
        0,
        0,
        4,
        5,
    ]


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    docs = documents(
        spark, [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, random_text(50, seed=0)]
    )
    assessed_df = quality.apply_cascade(docs, quality.RULES)
    assert [rule for _, rule in rows(assessed_df, "doc_id", "rejected_by")] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]
    assert rows(quality.filter_by_rules(docs, quality.RULES[::-1]), "doc_id") == [
        (7,),
        (8,),
    ]


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"cheap": 1, "its twin": 2, "costly": 20, "idle": 5}
    outcomes = {
        frozenset({"cheap", "its twin"}): 10,
        frozenset({"costly"}): 50,
        frozenset(): 40,
    }
    assert quality.Profile(costs, outcomes).best_order() == [
        "cheap",
        "costly",
        "its twin",
        "idle",
    ]


def test_best_order_minimizes_cost_for_independent_rules():
    def total_cost(order) -> float:
        def cost_per_document(failed_rules) -> float:
            stop_index = next(
                (i for i, rule in enumerate(order) if rule in failed_rules), len(order)
            )
            return sum(costs[rule] for rule in order[: stop_index + 1])

        return sum(
            count * cost_per_document(failed_rules)
            for failed_rules, count in outcomes.items()
        )

    for rng in map(random.Random, range(20)):
        costs, reject_weights = (
            {rule: rng.randint(1, 9) for rule in "abcde"} for _ in range(2)
        )
        subsets = (
            frozenset(subset)
            for size in range(6)
            for subset in combinations(costs, size)
        )
        outcomes = {
            subset: math.prod(
                n if rule in subset else 10 - n for rule, n in reject_weights.items()
            )
            for subset in subsets
        }
        assert total_cost(quality.Profile(costs, outcomes).best_order()) == min(
            map(total_cost, permutations(costs))
        )


def test_slow_rule_runs_last_and_cascade_short_circuits(spark):
    def slow(metrics):
        return sum(range(100_000)) and metrics.n_words < 3

    def fast(metrics):
        return metrics.n_words < 3

    def fails_on_short_texts(metrics):
        return not metrics.words[2]

    docs = documents(spark, ["short", CLEAN_TEXT] * 10)
    assert quality.order_rules(docs, [slow, fast]) == [fast, slow]
    assert quality.filter_by_rules(docs, [fast, fails_on_short_texts]).count() == 10


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    cascade = quality.order_rules(docs)
    assessed_df = quality.apply_cascade(docs, cascade, measures=["n_words"])
    expected_kept = [(None, 70), (5, 60_000), (6, 80), (6, 80), (7, 80)]
    assert rows(assessed_df.filter("kept"), "doc_id", "n_words") == expected_kept
    assert rows(assessed_df.filter("NOT kept"), "doc_id", "n_words") == [
        (-9, 5),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 3),
    ]
    assert rows(quality.filter_by_rules(docs, cascade), "doc_id", "kept") == [
        (doc_id, "mine") for doc_id, _ in expected_kept
    ]
    empty_df = documents(spark, [])
    assert (
        quality.order_rules(empty_df) == list(quality.RULES)
        and quality.apply_cascade(empty_df, cascade).isEmpty()
    )
