"""Detect and collapse periodic runs in text: consecutive repeats of a word sequence, with any period.

Degenerate model output, and menus or tables duplicated by a scraper, teach a model to repeat itself. Each text is
streamed through a ``catchers.RunDetector`` in the task that reads it, so there is no shuffle.

Edge cases: a null or empty text has no words or runs and is left unchanged. Texts are searched in full, regardless of
length. Runs may overlap or nest, and all are reported. Duplicate rows get the same result, empty input gives an empty
result, and existing columns with the same names as the output columns are overwritten.
"""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.llm.catchers import Run, RunDetector
from songshelf.llm.frames import map_text_batches, unused_column_name

MIN_LENGTH = 24
MIN_REPEATS = 3

_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: binary>"
_WHITESPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 20


def find_text_runs(
    text: bytes, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> list[Run]:
    """Split the text into words on ASCII whitespace and return its runs, sorted by start and then period."""
    detector = RunDetector(min_length, min_repeats)
    completed_runs = [
        run for chunk in _pieces(text) for run in detector.extend(chunk.split())
    ]
    return sorted(
        completed_runs + detector.finish(), key=lambda run: (run.start, run.period)
    )


def collapse_repeats(text: bytes, runs: list[Run]) -> bytes:
    """Remove each run's words after its first period, along with the whitespace preceding them."""
    characters = np.frombuffer(text + b" ", np.uint8)
    is_space = (characters == ord(" ")) | (
        (characters >= ord("\t")) & (characters <= ord("\r"))
    )
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    parts, offset = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        parts.append(text[offset : word_ends[start - 1]])
        offset = max(offset, word_ends[end - 1])
    return b"".join([*parts, text[offset:]])


def find_runs(
    docs: DataFrame,
    *,
    text: str = "text",
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text in which every run is reduced to its first period.

    A run has a ``start`` and ``length`` in words, and its smallest ``period``. It is at least ``min_length`` words
    and ``min_repeats`` periods long. Line breaks and spacing in the rest of the text are preserved.
    """
    RunDetector(min_length, min_repeats)

    def find_and_collapse(texts: list[bytes]) -> list[tuple]:
        runs_per_text = (find_text_runs(raw, min_length, min_repeats) for raw in texts)
        return [
            (runs, collapse_repeats(raw, runs) if runs else None)
            for raw, runs in zip(texts, runs_per_text)
        ]

    temp_col = unused_column_name(docs, "findings")
    result = F.col(temp_col)
    outputs = {
        "runs": result["runs"],
        "collapsed": F.coalesce(result["collapsed"].cast("string"), quoted(text)),
    }
    return (
        docs.withColumn(
            temp_col, map_text_batches(find_and_collapse, text, _RESULT_SCHEMA)
        )
        .withColumns(outputs)
        .drop(temp_col)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions, or null if there are no runs. Ratios are exact; ties keep the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _pieces(text: bytes) -> Iterator[bytes]:
    """Yield chunks split at word boundaries, to avoid holding all the words of a very long text in memory."""
    start = 0
    while space := _WHITESPACE.search(text, start + _CHUNK_BYTES):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]
