"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

from collections import Counter

import pytest

import corpus_pipeline
from songshelf.llm import frames, language, packing
from songshelf.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (100 + n, random_text(100, seed=100 + n), "en", "bc"[n % 2]) for n in range(20)
    ]
    near_duplicate = (200, clean_rows[0][1] + " again", "en", "b")
    spam = (201, "buy now " * 50, "en", "b")
    docs, stage_counts = (
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, *clean_rows, near_duplicate, spam])
        ),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns and set(rows(docs, "kept", "score", "size")) == {
            ("mine",) * 3
        }
        stage_counts.append(Counter(doc_id for (doc_id,) in rows(docs, "doc_id")))

    valid_ids = [None, 5, 6, *range(100, 120)]
    assert stage_counts[0] == Counter([*valid_ids, 6, 7, 200, -9, 201])
    assert stage_counts[1] == Counter([*valid_ids, 6, 7, 200])
    assert stage_counts[2] == Counter(valid_ids)
    assert stage_counts[3] == Counter(valid_ids * 2) - Counter([5])
    packed_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, "")
    assert (
        Counter(doc_id for (doc_id,) in rows(packed_df.filter("start = 0"), "doc_id"))
        == stage_counts[3]
    )


@pytest.mark.parametrize(
    "name", ["language_id", "quality_rules", "near_dedup", "packing"]
)
def test_long_texts_are_sent_to_python_in_small_batches(spark, monkeypatch, name):
    def slice_with_size_check(texts, slices=frames.slices):
        if texts.nbytes > 1_200_000:
            raise MemoryError(f"A batch holds {texts.nbytes} bytes of text")
        return slices(texts)

    for module in (frames, language, packing):
        monkeypatch.setattr(module, "slices", slice_with_size_check)
    session = spark.newSession()
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    docs = documents(
        session, [random_text(5_000, seed) for seed in range(100)]
    ).coalesce(1)
    assert set(rows(stage(session, docs, ""), "doc_id")) == {
        (doc_id,) for doc_id in range(100)
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
