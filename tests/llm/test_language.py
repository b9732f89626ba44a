"""Tests for Naive Bayes language identification on held-out documents and against unhashed n-gram counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from songshelf.llm import language, queries
from tests.helpers import physical_plan, rows
from tests.llm.corpus import documents, edge_case_documents, random_text, run_sql


def ngrams(text: str) -> Counter:
    padded = " " + re.sub("[^a-z]", " ", text.lower()) + "   "
    grams = (
        padded[start : start + size]
        for start in range(len(text) + 1)
        for size in range(1, 5)
    )
    return Counter(filter(str.strip, grams))


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions = queries.identify_languages(spark, data_dir)
    assert "Exchange" not in physical_plan(predictions)
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", data_dir))
    results = rows(predictions)
    assert [held_out for _, held_out, _, _ in results] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in results
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0.25 <= score <= 1 for *_, score in results)


def test_scores_match_unhashed_reference(spark):
    training = [
        (0, "The cat, the hat", "en", ""),
        (1, "that 7", "en", ""),
        (2, "le chat et la table", "fr", ""),
    ]
    counts = {
        lang: sum((ngrams(row[1]) for row in training if row[2] == lang), Counter())
        for lang in ("en", "fr")
    }
    vocabulary = counts["en"] + counts["fr"]
    text = "a chat? Hats, unknown"

    def unnormalized_posterior(lang: str, prior: float) -> float:
        total = counts[lang].total() + 0.1 * len(vocabulary)
        known_grams = (gram for gram in ngrams(text).elements() if gram in vocabulary)
        return prior * math.exp(
            sum(math.log((counts[lang][gram] + 0.1) / total) for gram in known_grams)
            / 4
        )

    scores = {
        "en": unnormalized_posterior("en", 2 / 3),
        "fr": unnormalized_posterior("fr", 1 / 3),
    }
    predictions = language.predict_language(
        documents(spark, [text]), language.train(documents(spark, training))
    )
    expected = max(scores, key=scores.get), pytest.approx(
        max(scores.values()) / sum(scores.values()), abs=1e-4
    )
    assert rows(predictions, "lang_pred", "score") == [expected]


def test_log_likelihoods_are_independent_of_batch_size(monkeypatch):
    texts = [random_text(300, seed=0).encode(), b"", "é".encode()]
    matrix = np.random.default_rng(0).random((1 << 17, 2))
    matrix[0] = 0
    expected = language.log_likelihoods(texts, matrix)
    monkeypatch.setattr(language, "_BATCH_CHARACTERS", 7)
    assert language.log_likelihoods(texts, matrix) == pytest.approx(expected)


def test_sampling_keeps_rare_language_and_prediction_uses_full_text(spark):
    training = [(n, random_text(40, n, "abcd"), "common", "") for n in range(200)] + [
        (200, random_text(40, 0, "жзий"), "rare", "")
    ]
    model = language.train(documents(spark, training), docs_per_language=10)
    docs = documents(
        spark,
        [
            random_text(9_000, 0, "abcd") + random_text(30_000, 0, "жзий"),
            "dab cab",
            "???",
        ],
    )
    assert rows(language.predict_language(docs, model), "doc_id", "lang_pred") == [
        (0, "rare"),
        (1, "common"),
        (2, "und"),
    ]
    assert rows(
        language.filter_by_language(docs, model, languages=["rare", "und"]), "doc_id"
    ) == [(0,)]


def test_filter_drops_unknown_languages_and_keeps_known_languages(spark, data_dir):
    corpus = queries.read_documents(spark, data_dir).filter(r"text RLIKE '\\p{L}'")
    model = language.train(corpus.filter("doc_id % 2 = 0"))
    held_out = corpus.filter("doc_id % 2 = 1")
    unknown_language_texts = [
        "Вчера вечером мы долго гуляли по набережной и говорили о том, как быстро меняется наш город.",
        "Eilen illalla kävelimme pitkään rannalla ja puhuimme siitä, kuinka nopeasti kaupunkimme muuttuu. "
        * 2,
        "Ieri sera abbiamo passeggiato a lungo sul lungomare e parlato di come cambia la nostra città. "
        * 5,
        random_text(60, 0, "bcdfghjklmnpqrstvwxz"),
    ]
    assert language.filter_by_language(
        documents(spark, unknown_language_texts), model
    ).isEmpty()
    assert (
        language.filter_by_language(held_out, model).count() > 0.99 * held_out.count()
    )
    with pytest.raises(ValueError, match="raise max_languages"):
        language.train(corpus, max_languages=3)


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    docs = documents(spark, [(0, "same", "yy", ""), (1, "same", "xx", "")])
    model = language.train(docs)
    assert set(rows(language.predict_language(docs, model), "lang_pred", "score")) == {
        ("xx", 0.5)
    }
    assert language.filter_by_language(docs, model).isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark)
    empty_df = documents(spark, [])
    ids_with_letters = [(None,), (-9,), (5,), (6,), (6,), (7,)]
    model = language.train(docs)
    empty_model = language.train(empty_df)
    predictions = language.predict_language(docs, model)
    assert rows(predictions.filter("lang_pred = 'und' AND score = 0"), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert set(
        rows(language.predict_language(docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    for classifier in (model, empty_model):
        filtered = language.filter_by_language(docs, classifier)
        assert rows(filtered.filter("score = 'mine'"), "doc_id") == ids_with_letters
    assert language.predict_language(empty_df, model).isEmpty()
