"""Tests for exact nearest-neighbor search against a brute-force reference. All vectors are synthetic."""

import random
from itertools import zip_longest

import numpy as np
import pytest

from songshelf.llm import neighbors, queries
from songshelf.llm.approximations import (
    EUCLIDEAN,
    INNER_PRODUCT,
    BoundingBoxes,
    TopKSearch,
    quantize_vectors,
)
from songshelf.sources.scratch import materialize
from tests.helpers import sort_nulls_first, rows
from tests.llm.corpus import run_sql, with_conflicting_columns


def brute_force_search(
    corpus, query_rows, k: int, metric: str = INNER_PRODUCT, skip_own_id: bool = True
) -> list[tuple]:
    def distance(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            -a * b if metric == INNER_PRODUCT else (a - b) ** 2 for a, b in pairs
        )

    results = []
    for query_id, query in query_rows:
        ranked = sorted(
            (distance(query, vec), vec_id)
            for vec_id, vec in corpus
            if vec_id != query_id or not skip_own_id
        )
        sign = -1 if metric == INNER_PRODUCT else 1
        results += [
            (query_id, rank, vec_id, sign * dist)
            for rank, (dist, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sort_nulls_first(results)


def vectors(spark, records, kind: str = "long"):
    return spark.createDataFrame(
        records, f"vec_id long, embedding array<{kind}>"
    ).coalesce(3)


def search(
    spark, corpus, query_rows, k: int, kind: str = "long", bits: int = 6, **options
) -> list[tuple]:
    index = materialize(
        neighbors.build_index(
            with_conflicting_columns(vectors(spark, corpus, kind)), bits=bits
        )
    )
    return rows(
        neighbors.search(
            index,
            with_conflicting_columns(vectors(spark, query_rows, kind)),
            k,
            **options,
        )
    )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("bits", [1, 3, 8])
def test_quantization_bounds_contain_exact_scores(metric, bits):
    rng = np.random.default_rng(bits)
    corpus = rng.standard_cauchy((300, 7))
    query_vectors = rng.standard_cauchy((20, 7))
    lower, upper = BoundingBoxes(
        quantize_vectors(np.arange(300), corpus, bits), 1
    ).bounds(query_vectors, metric)
    exact = (
        query_vectors @ corpus.T
        if metric == INNER_PRODUCT
        else -np.square(query_vectors[:, None] - corpus).sum(2)
    )
    assert (lower <= exact).all() and (exact <= upper).all()


@pytest.mark.parametrize("copies", [0, 7_000])
def test_search_reads_few_exact_vectors_even_with_duplicates(copies):
    rng = np.random.default_rng(1)
    corpus = rng.normal(size=(20_000, 64))
    ids = np.arange(20_000)
    corpus[rng.choice(20_000, copies, replace=False)] = corpus[0]
    top_k = TopKSearch(ids[::200], corpus[::200], 5, INNER_PRODUCT, skip_own_id=True)
    for page in np.array_split(ids, 5):
        top_k.scan(BoundingBoxes(quantize_vectors(page, corpus[page], 6), 5))
    exact = np.stack([(corpus * query).sum(1) for query in corpus[::200]])
    exact[np.arange(100), ids[::200]] = -np.inf
    assert (
        top_k.ids.tolist()
        == np.argsort(-exact, axis=1, kind="stable")[:, :5].ravel().tolist()
    )
    assert top_k.vectors_read < 0.005 * exact.size


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_tiled_search_matches_brute_force_with_ties_and_ragged_vectors(spark, metric):
    rng = random.Random(2)
    corpus = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 3, 3, 3, 5]))])
        for vec_id in range(-200, 400)
    ]
    rng.shuffle(corpus)
    actual = search(
        spark,
        corpus,
        corpus[:60],
        7,
        bits=2,
        metric=metric,
        block_bytes=200,
        lane_pages=4,
    )
    assert actual == brute_force_search(corpus, corpus[:60], 7, metric)


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1.0, 0.5]),
        (2, [1.0, 0.5]),
        (2, [1.0, 0.5]),
        (3, []),
        (2**62 + 1, [0.25] * 50_000),
    ]
    invalid = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [float("nan")]),
        (8, [float("inf"), 1.0]),
    ]
    query_rows = [*valid[:2], *valid[3:]]
    assert search(
        spark, valid + invalid, valid + invalid, 9, "double"
    ) == brute_force_search(valid, query_rows, 9)
    assert search(spark, valid, valid[:1], 1, "float", skip_own_id=False) == [
        (1, 1, 1, 1.25)
    ]
    assert (
        search(spark, [], valid, 3, "double")
        == search(spark, valid, [], 3, "double")
        == []
    )


def test_large_integer_scores_keep_full_precision(spark):
    corpus = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [2**40, 0]),
        (5, [-(2**40), 0]),
    ]
    assert search(spark, corpus, corpus[:1], 4) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, 2**62 + 3),
        (1, 3, 2, 2**62 + 2),
        (1, 4, 5, 1 - 2**63),
    ]


def test_query_matches_sql_without_broadcast(spark, data_dir, written_plans):
    result_df = queries.find_nearest_vectors(spark, data_dir)
    assert not any(
        operator in "".join(written_plans) for operator in ("Broadcast", "Cartesian")
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert rows(result_df) == run_sql(queries.NEAREST_VECTORS_SQL, data_dir)
