"""Tests that decoding sketches by peeling recovers the exact set differences of paragraphs."""

from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from songshelf.llm import fingerprints
from songshelf.sources.scratch import materialize
from tests.helpers import physical_plan, rows
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns


def paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, *pairs):
    records = [(n, *pair) for n, pair in enumerate(pairs)]
    return spark.createDataFrame(records, "n int, old string, new string").coalesce(1)


def test_retries_recover_differences_of_any_size(spark):
    cases = [
        (0, 0, 0),
        (5, 0, 0),
        (0, 1, 0),
        (0, 0, 1),
        (3, 2, 4),
        (5_000, 3, 2),
        (10, 40, 40),
        (100, 1_500, 1_200),
    ]
    cases += [(7, size, size + 1) for size in range(8, 24)]
    pairs = [
        (paragraphs(range(-removed, shared)), paragraphs(range(shared + added)))
        for shared, removed, added in cases
    ]
    diff_df = fingerprints.compare_texts(versions(spark, *pairs), "old", "new")
    assert "EvalPython" not in physical_plan(
        diff_df
    ) and "Exchange" not in physical_plan(diff_df)

    old, new = (F.array_remove(F.split(name, "\n"), "") for name in ("old", "new"))
    expected = [
        F.transform(F.array_except(*cols), fingerprints.paragraph_digest)
        for cols in ((old, new), (new, old))
    ]
    results = (
        diff_df.select("*", expected[0].alias("gone"), expected[1].alias("come"))
        .toArrow()
        .to_pylist()
    )
    for (shared, removed, added), row in zip(cases, results, strict=True):
        assert row["complete"]
        assert (sorted(row["removed"]), sorted(row["added"])) == (
            sorted(row["gone"]),
            sorted(row["come"]),
        )
        assert row["likeness"] == pytest.approx(
            2 * shared / (2 * shared + removed + added) if removed + added else 1
        )
    assert [row["cells"] for row in results[5:8]] == [48, 192, 12_288]


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_as_incomplete(
    spark,
):
    pairs = [
        (paragraphs(range(300)), paragraphs(range(2, 302))),
        (paragraphs(range(300)), ""),
        (None, " \n"),
    ]
    stored = versions(spark, *pairs)
    for name in ("old", "new"):
        stored = fingerprints.with_fingerprints(stored, text=name).withColumn(
            name, F.col("fingerprint")
        )
    stored = stored.drop("fingerprint").union(
        spark.createDataFrame([(3, None, None)], "n int, old string, new string")
    )
    diff_df = fingerprints.compare_fingerprints(stored, "old", "new")
    expected = [(0, True, 298 / 300), (1, False, None), (2, True, 1), (3, False, None)]
    assert rows(diff_df, "n", "complete", "likeness") == expected


def reference_peeling(digests: list[int], num_cells: int) -> list[int]:
    """Return the sorted digests recoverable by repeatedly peeling cells that contain exactly one digest."""
    remaining, peeled = set(digests), []
    while True:
        digests_by_cell = defaultdict(list)
        for digest, hash_index in product(remaining, range(3)):
            digests_by_cell[
                ((digest % 2**64 >> 21 * hash_index) % 2**32 * 3 + hash_index)
                % num_cells
            ].append(digest)
        if not (
            singletons := {
                cell[0] for cell in digests_by_cell.values() if len(cell) == 1
            }
        ):
            return sorted(peeled)
        remaining = remaining - singletons
        peeled = [*peeled, *singletons]


def test_peeling_near_capacity_matches_reference(spark):
    texts = versions(
        spark,
        *((paragraphs(range(n * 2_000, n * 2_000 + 1_200)), "") for n in range(8)),
    )
    old, new = (fingerprints.version(F.col(name), 1_500) for name in ("old", "new"))
    stored = texts.select(
        old["digests"],
        fingerprints.encode(old["table"]),
        fingerprints.encode(new["table"]),
    )
    diff_df = fingerprints.compare_fingerprints(
        materialize(stored.toDF("digests", "old", "new")), "old", "new"
    )
    results = rows(diff_df, "digests", F.sort_array("removed"), "complete")
    assert all(
        removed == reference_peeling(digests, 1_500) for digests, removed, _ in results
    )
    assert {(len(removed) == 1_200, complete) for _, removed, complete in results} == {
        (False, False),
        (True, True),
    }


def test_comparison_handles_conflicting_columns_and_empty_input(spark):
    pairs = with_conflicting_columns(versions(spark, (",,", ",,"))).withColumns(
        dict.fromkeys(["added", "_peeled"], F.lit("mine"))
    )
    for compare in (fingerprints.compare_texts, fingerprints.compare_fingerprints):
        diff_df = compare(pairs, "old", "new")
        assert rows(diff_df, "added", "likeness", "_peeled", "_before") == [
            ([], 1.0, "mine", "mine")
        ]
        assert compare(pairs.limit(0), "old", "new").isEmpty()


def test_fingerprint_ignores_paragraph_order_duplicates_and_surrounding_whitespace(
    spark,
):
    fingerprinted = fingerprints.with_fingerprints(
        documents(spark, ["a\nb c", "\n b c\r\n\na\na", "a\nb  c"])
    )
    (_, first), (_, second), (_, third) = rows(fingerprinted, "doc_id", "fingerprint")
    assert first == second != third


def test_handles_edge_case_rows_and_empty_input(spark):
    by_doc_id = dict(
        rows(
            fingerprints.with_fingerprints(edge_case_documents(spark)),
            "doc_id",
            "fingerprint",
        )
    )
    assert (
        by_doc_id[1] == by_doc_id[2] == by_doc_id[3] == "," * 47
        and by_doc_id[6] == by_doc_id[7]
    )
    assert len(set(by_doc_id.values())) == 6 and len(by_doc_id[5]) < 1_500
    assert fingerprints.with_fingerprints(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprints.with_fingerprints(documents(spark, []), cells=10)
