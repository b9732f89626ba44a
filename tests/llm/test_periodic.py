"""Tests periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from songshelf.llm import periodic
from songshelf.llm.catchers import RunDetector
from tests.helpers import physical_plan, rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, edge_case_documents


def reference_runs(words, min_length: int = 24, min_repeats: int = 3) -> list[tuple]:
    vocab = {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_remove_repeats(words, runs) -> list:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    parts = [
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 4)
        for _ in range(rng.randint(1, 3))
    ]
    return [
        word
        for part in parts
        for word in part[: rng.randint(len(part) // 2 + 1, len(part) + 3)]
    ]


def test_short_binary_sequences_match_brute_force():
    for words in product("ab", repeat=13):
        assert periodic.find_text_runs(
            " ".join(words).encode(), 6, 2
        ) == reference_runs(words, 6, 2)


@pytest.mark.parametrize("limits", [(24, 3), (6, 2), (7, 3), (30, 2), (64, 5)])
def test_nested_and_overlapping_runs_match_brute_force(limits):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 2_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in [
        list(fibonacci[-1]),
        *(generate_nested_repeats(rng) for _ in range(300)),
    ]:
        text = " ".join(words).encode()
        runs = periodic.find_text_runs(text, *limits)
        assert runs == reference_runs(words, *limits)
        assert periodic.collapse_repeats(
            text, runs
        ).decode().split() == reference_remove_repeats(words, runs)


def test_detects_minimum_length_run_for_each_period_and_offset():
    for period, offset in product(range(1, 70), range(33)):
        length = max(24, 3 * period)
        words = [*range(-offset, 0), *(pos % period for pos in range(length))]
        full_detector = RunDetector(24, 3)
        truncated_detector = RunDetector(24, 3)
        assert full_detector.extend(words) + full_detector.finish() == [
            (offset, length, period)
        ]
        assert truncated_detector.extend(words[:-1]) + truncated_detector.finish() == []


def test_emits_run_at_first_mismatching_word():
    words = [
        word
        for seed in range(9)
        for word in generate_nested_repeats(random.Random(seed))
    ]
    detector = RunDetector(8, 2)
    emitted = [
        (pos, run)
        for pos, word in enumerate([*words, "end"])
        for run in detector.extend([word])
    ]
    assert (
        sorted(emitted)
        == sorted((run[0] + run[1], run) for run in reference_runs(words, 8, 2))
        != []
    )


def test_detects_very_long_runs_without_splitting():
    assert periodic.find_text_runs(b"again " * 200_000) == [(0, 200_000, 1)]
    assert periodic.find_text_runs(
        f"intro {' '.join([LONG_TEXT] * 3)} outro".encode()
    ) == [(1, 180_000, 60_000)]
    runs = periodic.find_text_runs((b"la " * 5_000 + b"rest ") * 4)
    assert [run.period for run in runs] == [1, 5_001, 1, 1, 1]


def test_collapse_preserves_whitespace_and_ties_select_first_run(spark):
    text = " Title\n\n" + "é\xa0é two\t" * 12 + "\nmiddle " + "x y " * 12 + "end\n"
    runs_df = periodic.find_runs(documents(spark, [text])).withColumn(
        "top", periodic.most_repeated_run(F.col("runs"))
    )
    assert rows(runs_df, "collapsed", "top.*") == [
        (" Title\n\né\xa0é two\t\nmiddle x y end\n", 1, 24, 2)
    ]
    assert "Exchange" not in physical_plan(runs_df)


def test_leaves_edge_case_texts_unchanged(spark):
    docs = edge_case_documents(spark).withColumns(
        dict.fromkeys(["runs", "collapsed", "_findings"], F.lit("mine"))
    )
    runs_df = periodic.find_runs(docs)
    assert runs_df.columns == docs.columns
    actual = rows(
        runs_df, "runs", F.col("collapsed").eqNullSafe(F.col("text")), "_findings"
    )
    assert actual == [([], True, "mine")] * len(EDGE_CASE_ROWS)
    assert rows(
        runs_df.select(periodic.most_repeated_run(F.col("runs"))).distinct()
    ) == [(None,)]
    assert rows(periodic.find_runs(docs.limit(0))) == []
    with pytest.raises(ValueError, match="2 repeats"):
        periodic.find_runs(docs, min_repeats=1)
