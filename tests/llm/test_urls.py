"""Tests for URL rules and for gradient-boosted trees evaluated on held-out examples. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from songshelf.llm import boosting, urls
from tests.helpers import physical_plan, rows
from tests.llm.corpus import with_conflicting_columns

RULES = [
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "a.test", "/xy/"),
    urls.UrlRule("block", "b.a.test", "/x"),
]


def make_labelled_urls(spark, count: int, seed: int):
    """Generate URLs, labelled blocked for a mostly numeric host, a rare TLD, or a deep path with many parameters."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        has_numeric_host = rng.random() < 0.15
        has_rare_tld = rng.random() < 0.15
        depth, num_params = rng.randint(0, 6), rng.randint(0, 6)
        name = "".join(
            rng.choices(
                "x0123456789" if has_numeric_host else "aeilnorst", k=rng.randint(5, 12)
            )
        )
        query = "&".join(f"p{n}={rng.randrange(99)}" for n in range(num_params))
        url = f"https://{name}.{'invalid' if has_rare_tld else 'example'}{'/page' * depth}?{query}"
        examples.append(
            (url, has_numeric_host or has_rare_tld or (depth > 3 and num_params > 3))
        )
    return spark.createDataFrame(examples, "url string, blocked boolean").coalesce(1)


@pytest.fixture(scope="module")
def untaught(spark):
    return urls.train(
        spark.createDataFrame(
            [("https://a.test/", None)], "url string, blocked boolean"
        )
    )


def test_model_classifies_held_out_urls_without_python_udfs(spark):
    classified_df = urls.classify_urls(
        make_labelled_urls(spark, 500, seed=1),
        urls.train(make_labelled_urls(spark, 1_500, seed=0), trees=6),
    )
    assert "EvalPython" not in physical_plan(classified_df)
    outcomes = Counter(rows(classified_df, "verdict", "blocked"))
    assert (
        outcomes["block", True] + outcomes["allow", False] >= 490
        and outcomes["block", True] > 150
    )


def test_single_split_leaves_match_hand_computed_newton_steps(spark):
    examples = spark.range(40).selectExpr(
        "int(id % 4) AS x", "int(id % 5) AS noise", "id % 4 = 3 AS yes"
    )
    model = boosting.fit(examples, ["noise", "x"], "yes", trees=1, depth=2, rate=1)
    prior = 10.5 / 41
    hessian = prior * (1 - prior)
    leaves = {
        2: -30 * prior / (30 * hessian + 1),
        3: 10 * (1 - prior) / (10 * hessian + 1),
    }
    assert model.trees == [({1: ("x", 2)}, pytest.approx(leaves, abs=1e-6))]


def test_probabilities_match_exact_greedy_reference_booster(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(6, size=(400, 3))
    labels = ((features[:, 0] > 2) & (features[:, 1] < 4) | (features[:, 2] == 0)) ^ (
        rng.random(400) < 0.1
    )
    log_odds = np.full(400, math.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5)))

    def newton_step(mask) -> float:
        return (labels - probs)[mask].sum() / ((probs * (1 - probs))[mask].sum() + 1)

    def gain(*masks) -> float:
        return sum(newton_step(mask) * (labels - probs)[mask].sum() for mask in masks)

    def split_into_leaves(mask, depth: int) -> list:
        splits = [
            (mask & (column <= value), mask & (column > value))
            for column in features.T
            for value in range(6)
        ]
        best_split = max(splits, key=lambda split: gain(*split))
        should_split = depth and gain(*best_split) - gain(mask) >= 1
        return (
            [
                leaf
                for child in best_split
                for leaf in split_into_leaves(child, depth - 1)
            ]
            if should_split
            else [mask]
        )

    for _ in range(3):
        probs = 1 / (1 + np.exp(-log_odds))
        log_odds = log_odds + sum(
            0.5 * newton_step(leaf) * leaf
            for leaf in split_into_leaves(np.full(400, True), 2)
        )
    examples = spark.createDataFrame(
        zip(*features.T.tolist(), labels.tolist()), "a int, b int, c int, yes boolean"
    )
    model = boosting.fit(examples, ["a", "b", "c"], "yes", trees=3, depth=2)
    actual = [row[0] for row in examples.select(model.probability()).collect()]
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_block_rule_takes_precedence_over_equivalent_allow_rule(spark, untaught):
    conflicting_rules = [
        urls.UrlRule(verdict, "a.test") for verdict in ("block", "allow")
    ]
    pages = spark.createDataFrame([("https://a.test/",)], "url string")
    assert [
        rows(urls.classify_urls(pages, untaught, rules), "verdict")
        for rules in (conflicting_rules, conflicting_rules[::-1])
    ] == [[("block",)]] * 2


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "aaaa", "abab", "a.b/é𝄞𝄞\\"]
    df = spark.createDataFrame(enumerate(texts), "n int, text string").select(
        "n", urls.entropy(F.col("text"))
    )
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    assert [bits for _, bits in rows(df)] == pytest.approx(expected)


def test_applies_longest_matching_rule_to_edge_case_urls(spark, untaught):
    cases = {
        "HTTP://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "https://example.org?/en/1": ("example.org", "", None, "allow"),
        "https://É.test:80/a\nb?u=https://example.org/en/1": (
            "É.test:80",
            "/a\nb",
            None,
            "allow",
        ),
        "https://b.a.test/xy/": ("b.a.test", "/xy/", "b.a.test/x", "block"),
        "https://org/" + "é" * 100_000: ("org", "/" + "é" * 100_000, "org/", "allow"),
        "example.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        spark.createDataFrame(enumerate([*cases, None]), "suffix int, url string")
    )
    classified_df = urls.classify_urls(pages, untaught, RULES)
    actual = [
        row[1:]
        for row in rows(classified_df, "suffix", "host", "path", "rule", "verdict")
    ]
    assert actual == [*cases.values(), cases[None]]
    assert set(rows(classified_df, "row", "`a.b`")) == {("mine", "mine")}
    assert urls.classify_urls(pages.limit(0), untaught).isEmpty()
