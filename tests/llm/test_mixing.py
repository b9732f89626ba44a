"""Tests that balanced sampling preserves totals and inclusion probabilities, and that sources meet their targets."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from songshelf.llm import cube, mixing, queries
from tests.helpers import physical_plan, rows, settings
from tests.llm.corpus import documents, edge_case_documents, run_sql


def test_flight_phase_preserves_totals_and_leaves_few_fractional_units():
    rng = np.random.default_rng(0)
    for sizes in (
        rng.lognormal(5, 1.5, 5_000).round(),
        np.full(5_000, 7.0),
        np.zeros(5_000),
    ):
        probs = rng.random(5_000)
        updated = cube.run_flight_phase(probs, sizes, rng)
        assert ((updated >= 0) & (updated <= 1)).all() and (
            updated % 1 > 0
        ).sum() <= cube.MAX_LANDING_UNITS
        assert (updated.sum(), updated @ sizes) == pytest.approx(
            (probs.sum(), probs @ sizes)
        )
        selected = cube.run_landing_phase(updated, sizes, rng)
        assert set(selected) == {0, 1} and abs(selected.sum() - probs.sum()) < 3


def test_flight_phase_preserves_inclusion_probabilities_in_expectation():
    rng = np.random.default_rng(0)
    probs = rng.random(40)
    sizes = rng.lognormal(5, 1, 40).round()
    mean = np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(1_500)], axis=0
    )
    assert np.abs(mean - probs).max() < 0.05


def test_landing_phase_rounding_is_not_dominated_on_size_and_count_error():
    for rng in map(np.random.default_rng, range(20)):
        probs = rng.random(cube.MAX_LANDING_UNITS)
        sizes = rng.lognormal(5, 1, cube.MAX_LANDING_UNITS).round()
        error = cube.run_landing_phase(probs, sizes, rng) - probs
        for rounding in product((0, 1), repeat=cube.MAX_LANDING_UNITS):
            other_error = rounding - probs
            assert abs(other_error @ sizes) >= abs(error @ sizes) - 1e-9 or abs(
                other_error.sum()
            ) > abs(error.sum())


def test_targets_match_sql_and_are_met_within_tolerance(spark, data_dir):
    plan = queries.mix_sources(spark, data_dir)
    expected = run_sql(queries.SOURCE_TARGETS_SQL, data_dir)
    assert np.array(
        rows(plan, "doc_id", "size", "source_size", "target")
    ) == pytest.approx(np.array(expected))
    by_source = defaultdict(list)
    for source, target, size, sampled_size in rows(
        plan, "source", "target", "size", "taken"
    ):
        assert sampled_size in (0, size, 2 * size)
        by_source[source, target].append((size, sampled_size))
    for (_, target), doc_sizes in by_source.items():
        assert (
            abs(sum(sampled_size for _, sampled_size in doc_sizes) - target)
            <= 0.55 * max(doc_sizes)[0]
        )


def test_large_source_is_balanced_across_buckets_regardless_of_partitioning(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + pmod(hash(id), 200))) AS text",
        "IF(id % 6 = 0, 'cold', 'hot') AS source",
    )
    weights = spark.createDataFrame(
        [("hot", 3), ("cold", 1), ("absent", 9)], "source string, weight int"
    )
    plan, repartitioned_plan = (
        mixing.plan_mix(df, weights, share=0.8, bucket_docs=128)
        for df in (docs, docs.repartition(3))
    )
    assert rows(plan, "doc_id", "copies") == rows(
        repartitioned_plan, "doc_id", "copies"
    )
    totals = plan.groupBy("target", "source_size").agg(
        F.sum("taken"), F.sum("copies"), F.count("*")
    )
    (cold_target, *_), (hot_target, *_) = rows(totals)
    assert hot_target == pytest.approx(3 * cold_target)
    for target, source_size, sampled_size, copies, count in rows(totals):
        assert (
            abs(sampled_size - target) < 30
            and abs(copies - count * target / source_size) < 3
        )


def test_edge_case_rows_are_counted_once_and_columns_are_preserved(spark):
    docs = edge_case_documents(spark)
    weights = mixing.assign_cyclic_weights(docs, [5, 2, 1])
    assert dict(rows(weights)) == {"": 5, "a": 2, "b": 1, "𝄞": 5, None: 2}
    plan = mixing.plan_mix(docs, weights, share=3)
    sizes = {None: 70, -9: 5, 1: 0, 2: 0, 3: 0, 4: 3, 5: 60_000, 6: 80, 7: 80}
    assert rows(plan, "doc_id", "size", "taken") == [
        (doc_id, size, 2 * size) for doc_id, size in sizes.items()
    ]
    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(rows(mixed, "doc_id", "copies")) == {
        (doc_id, "mine"): 2 for doc_id in sizes if doc_id != 3
    }


def test_apply_mix_shuffles_texts_once(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    plan = queries.plan_standard_mix(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        text_and_plan_shuffles = physical_plan(mixing.apply_mix(docs, plan)).count(
            "Exchange"
        )
    assert text_and_plan_shuffles == 2


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert mixing.apply_mix(docs, queries.plan_standard_mix(docs)).isEmpty()
