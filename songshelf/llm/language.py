"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language and Spark aggregates the counts. The size-limited log-probability matrix is
broadcast, and each batch of texts is scored against it as a sparse n-gram matrix.

Edge cases:

- Null texts and texts without letters are ``und`` with score 0, as is every text if the model is empty.
- Training skips rows without a label or letters, and does not deduplicate.
- Long texts are scored in full, in chunks.
- Ties go to the first language in code point order.
- Empty input gives empty output, and output columns replace existing columns with the same names.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.llm.frames import (
    limit_arrow_batch_size,
    deterministic_uniform,
    map_text_batches,
    slices,
    utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# One odd hash multiplier per n-gram length, starting at unigrams.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_OVERLAP = len(_MULTIPLIERS) - 1
_BATCH_CHARACTERS = 1 << 15
# Number of foreign n-grams tolerated per text, equivalent to two or three words.
_FOREIGN_NGRAMS = 64
# Map ASCII digits, punctuation and whitespace to 0. All-zero n-grams hash to bucket 0, which has no weight.
_BLANKED = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Trained naive Bayes parameters.

    ``log_probabilities`` has one row per n-gram bucket and one column (0.5 MB) per language.
    ``typical`` is each language's mean leave-one-out log-probability over its own n-grams.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    typical: np.ndarray


def train(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    docs_per_language: int = 20_000,
    smoothing: float = 0.1,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit priors on all labelled rows, and n-gram probabilities on about ``docs_per_language`` rows per language.

    Every task holds the model in memory (0.5 MB per language), so more than ``max_languages`` labels raise ValueError.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_df = docs.filter(quoted(label).isNotNull() & _has_letter(text))
    labelled_df = valid_df.select(
        quoted(label).cast("string").alias("label"), utf8_bytes(text).alias("text")
    )
    doc_counts = dict(
        labelled_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The column {label} has more than {max_languages} different values; raise max_languages"
        )
    if not doc_counts:
        return LanguageModel(
            [], np.zeros(0), np.zeros((_BUCKETS, 0), np.float32), np.zeros(0)
        )

    indexed_df = labelled_df.select(
        (F.array_position(F.lit(list(doc_counts)), F.col("label")) - 1).alias(
            "language"
        ),
        "text",
    )
    sample_rates = F.lit([docs_per_language / count for count in doc_counts.values()])
    sample_df = indexed_df.filter(
        deterministic_uniform("text") < sample_rates[F.col("language")]
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "language int, bucket int, n long"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((_BUCKETS, len(doc_counts)), np.float32)
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(
        list(doc_counts), np.log(priors), *_log_probabilities(counts, smoothing)
    )


def predict_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its probability."""
    return with_struct_fields(docs, _prediction(docs, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.65,
    min_fit: float = 0.85,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: any known), with columns unchanged.

    Scores only compare the model's languages, so text in an unknown language can still score 1. Texts must therefore
    also pass a goodness-of-fit check: their mean n-gram fit must reach ``min_fit``, where 0 means unseen and 1 means
    typical of some language. Texts that mix known languages pass, and a few foreign words are tolerated. An empty
    model rejects only texts without letters.
    """
    if not model.languages:
        return docs.filter(_has_letter(text))
    prediction = _prediction(docs, model, text, min_fit)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def log_likelihoods(texts: list[bytes], log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts by ``log_probabilities``, giving a (texts, languages) matrix."""
    sums = np.zeros((len(texts), log_probabilities.shape[1]))
    for text_indices, starts, buckets in _ngram_batches(texts):
        position_scores = sum(
            log_probabilities.take(bucket_ids, axis=0) for bucket_ids in buckets
        )
        np.add.at(sums, text_indices, np.add.reduceat(position_scores, starts))
    return sums


def _has_letter(text: str) -> Column:
    return quoted(text).rlike(r"\p{L}")


def _log_probabilities(
    counts: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed log-probability matrix and each language's mean leave-one-out log-probability.

    N-grams unseen in every language get zero weight. Otherwise they would favor the language with the least text.
    """
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    matrix = np.zeros_like(counts)
    totals = smoothed.sum(axis=0, dtype=float)
    matrix[seen] = np.log(smoothed / totals)
    leave_one_out = counts[seen] * np.log(np.maximum(smoothed - 1, smoothing) / totals)
    return matrix, leave_one_out.sum(axis=0) / np.maximum(
        counts.sum(axis=0, dtype=float), 1
    )


def _prediction(
    docs: DataFrame, model: LanguageModel, text: str, min_fit: float | None = None
) -> Column:
    """Build a struct column of ``lang_pred`` and ``score``.

    With ``min_fit``, an extra matrix column accumulates the fit margin, and texts that fit poorly are undetermined.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matrix = np.column_stack(
        [
            model.log_probabilities,
            *([] if min_fit is None else [_fit_margins(model, min_fit)]),
        ]
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_priors, matrix)
    )

    def predict(texts: list[bytes]) -> list[tuple[str, float]]:
        languages, log_priors, weights = broadcast_model.value
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        sums = log_likelihoods(texts, weights)
        # Each character is counted once per n-gram length, so scale the log-likelihood down to compensate.
        scores = log_priors + sums[:, : len(languages)] / len(_MULTIPLIERS)
        probs = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        best_indices = scores.argmax(axis=1)
        valid_mask = np.array(
            [any(map(str.isalpha, raw.decode(errors="replace"))) for raw in texts]
        )
        if min_fit is not None:
            valid_mask &= sums[:, -1] >= -min_fit * _FOREIGN_NGRAMS
        return [
            (languages[index], prob) if is_valid else (UNDETERMINED, 0.0)
            for is_valid, index, prob in zip(valid_mask, best_indices, probs)
        ]

    return map_text_batches(predict, text, "lang_pred string, score double")


def _fit_margins(model: LanguageModel, min_fit: float) -> np.ndarray:
    """Return each n-gram's best fit across languages minus ``min_fit``. Fit is 0 if unseen and 1 if typical."""
    floor = model.log_probabilities.min()
    seen = model.log_probabilities.any(axis=1)
    fits = (
        (model.log_probabilities - floor + 1e-3)
        / (np.maximum(model.typical - floor, 0) + 1e-3)
    ).max(axis=1)
    return ((fits * seen - min_fit) * (np.arange(_BUCKETS) > 0)).astype(np.float32)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for row_slice in slices(batch["text"]):
            texts = defaultdict(list)
            for language, raw in zip(
                batch["language"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
            ):
                texts[language].append(raw)
            for language, language_texts in texts.items():
                for _, _, buckets in _ngram_batches(language_texts):
                    counts[language] += np.bincount(buckets.ravel(), minlength=_BUCKETS)
    for language, bucket_counts in counts.items():
        bucket_ids = np.flatnonzero(bucket_counts[1:]).astype(np.int32) + 1
        yield pa.record_batch(
            {
                "language": np.full(len(bucket_ids), language, np.int32),
                "bucket": bucket_ids,
                "n": bucket_counts[bucket_ids],
            }
        )


def _ngram_batches(
    texts: list[bytes],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Chunk the texts and yield size-bounded batches of (text index per chunk, chunk offsets, n-gram buckets)."""
    text_indices, chunks, num_chars = [], [], 0
    for text_index, raw in enumerate(texts):
        padded = (
            "\0"
            + raw.translate(_BLANKED).decode(errors="replace").lower()
            + "\0" * _OVERLAP
        )
        for start in range(0, len(padded) - _OVERLAP, _BATCH_CHARACTERS):
            text_indices.append(text_index)
            chunks.append(padded[start : start + _BATCH_CHARACTERS + _OVERLAP])
            num_chars += len(chunks[-1])
            if num_chars >= _BATCH_CHARACTERS:
                yield text_indices, *_hash_ngrams(chunks)
                text_indices, chunks, num_chars = [], [], 0
    if text_indices:
        yield text_indices, *_hash_ngrams(chunks)


def _hash_ngrams(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk offsets and the hash bucket for each n-gram length and position.

    N-grams that start in a chunk's trailing overlap go to bucket 0, so they are not counted.
    """
    code_points = np.frombuffer(
        ("".join(chunks) + "\0" * _OVERLAP).encode("utf-32-le"), np.uint32
    )
    offsets = np.cumsum([0, *map(len, chunks)])
    buckets = np.empty((len(_MULTIPLIERS), offsets[-1]), np.intp)
    rolling_hash = np.zeros(offsets[-1], np.uint32)
    for index, multiplier in enumerate(_MULTIPLIERS):
        rolling_hash = (
            rolling_hash + code_points[index : index + offsets[-1]]
        ) * multiplier
        buckets[index] = rolling_hash >> (32 - _BUCKET_BITS)
    buckets[:, offsets[1:, None] - np.arange(1, _OVERLAP + 1)] = 0
    return offsets[:-1], buckets
