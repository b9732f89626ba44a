"""Quality rules as a short-circuit cascade.

A document goes as soon as one rule rejects it, so the order of the rules decides the cost but never the verdict.
``order_rules`` times the rules on a sample and puts those first that reject the most per unit of time. The default
rules and limits follow Rae et al. (2021), without those that hold only for English.

Odd rows: a null or empty text has no words, so all its counts are 0 and it has too few words. Long texts are read
whole. Every row is assessed by itself, repeated or not. No rows give no rows, and leave the rules in their given order.
Of rules that reject equally much per cost the cheaper goes first, and then the one given first. Columns named like the
added ones are replaced.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import filterfalse
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.llm.frames import (
    limit_arrow_batch_size,
    bounded_sample,
    map_text_batches,
    with_struct_fields,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
# ASCII white space, and the bytes that continue a UTF-8 character.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_LETTER = re.compile(r"[^\W\d_]")


class Text:
    """A text's measures. Beyond its words, each is worked out only when a rule first asks for it."""

    def __init__(self, raw: bytes):
        self.raw = raw
        self.words = raw.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.raw.translate(None, _NOT_WORD_CHARACTERS))

    @cached_property
    def n_symbols(self) -> int:
        """Characters that are typical of markup, tables and masked words."""
        return len(self.raw) - len(self.raw.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that have a word."""
        return list(filter(bytes.strip, self.raw.split(b"\n")))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that have a word and equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in any three-word window that the text has more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        starts = [start for start, window in enumerate(windows) if counts[window] > 1]
        return len({start + step for start in starts for step in range(3)})

    @cached_property
    def decoded_words(self) -> list[str]:
        """The words as strings, for rules about letters and case in any script."""
        return (
            b" ".join(self.words).decode(errors="replace").split(" ")
            if self.words
            else []
        )


Rule = Callable[[Text], bool]


def too_few_words(text: Text) -> bool:
    """Too short to be running text."""
    return text.n_words < MIN_WORDS


def repeated_phrases(text: Text) -> bool:
    """Most words belong to phrases that come again."""
    return 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words


def repeated_lines(text: Text) -> bool:
    """Over 30% of the lines are repeats, and they make up over 20% of the text."""
    if text.n_dup_lines <= 0.3 * len(text.lines):
        return False
    return sum(map(len, set(text.lines))) < 0.8 * sum(map(len, text.lines))


def many_symbols(text: Text) -> bool:
    """More than one symbol in ten words."""
    return text.n_symbols > 0.1 * text.n_words


def odd_word_length(text: Text) -> bool:
    """The mean word has under 3 or over 10 characters."""
    return not 3 * text.n_words <= text.word_chars <= 10 * text.n_words


def few_real_words(text: Text) -> bool:
    """Over 20% of the words have no letter."""
    letterless = filterfalse(
        _LETTER.search, filterfalse(str.isalpha, text.decoded_words)
    )
    return sum(1 for _ in letterless) > 0.2 * text.n_words


def shouting(text: Text) -> bool:
    """Most words are in capitals."""
    return sum(map(str.isupper, text.decoded_words)) > 0.5 * text.n_words


RULES = (
    too_few_words,
    repeated_phrases,
    repeated_lines,
    many_symbols,
    odd_word_length,
    few_real_words,
    shouting,
)


class Profile(NamedTuple):
    """What rules did on a sample: each one's total time, and how many documents each set of rules rejected."""

    costs: dict[Rule, float]
    outcomes: dict[frozenset[Rule], int]

    def best_order(self) -> list[Rule]:
        """Greedily the rule that rejects most per cost, counting only documents that no earlier rule rejects."""
        order, waiting, passing = (
            [],
            sorted(self.costs, key=self.costs.get),
            self.outcomes,
        )
        while waiting:
            rejected = {
                rule: sum(count for by, count in passing.items() if rule in by)
                for rule in waiting
            }
            best = max(
                waiting, key=lambda rule: rejected[rule] / max(self.costs[rule], 1)
            )
            order.append(best)
            waiting.remove(best)
            passing = {by: count for by, count in passing.items() if best not in by}
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text: str = "text",
    sample_docs: int = 2_000,
) -> Profile:
    """Run every rule on at most ``sample_docs`` documents, in tasks, timing it in nanoseconds."""

    def try_all(raw: bytes) -> dict:
        verdicts, costs = zip(*(_time_rule(rule, Text(raw)) for rule in rules))
        return {"verdicts": verdicts, "costs": costs}

    limit_arrow_batch_size(docs.sparkSession)
    trial = map_text_batches(
        lambda texts: list(map(try_all, texts)),
        text,
        "verdicts array<boolean>, costs array<long>",
    )
    trials = with_struct_fields(
        bounded_sample(docs.select(quoted(text)), sample_docs), trial
    )
    costs = F.array(*(F.sum(F.col("costs")[index]) for index in range(len(rules))))
    groups = (
        trials.groupBy("verdicts")
        .agg(F.count("*").alias("documents"), costs.alias("costs"))
        .collect()
    )
    return Profile(
        {
            rule: sum(group.costs[index] for group in groups)
            for index, rule in enumerate(rules)
        },
        {
            frozenset(
                rule for rule, hit in zip(rules, group.verdicts) if hit
            ): group.documents
            for group in groups
        },
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    sample_docs: int = 2_000,
) -> list[Rule]:
    """The rules in the order that is cheapest on a sample of at most ``sample_docs`` of these documents."""
    return profile_rules(docs, rules, text=text, sample_docs=sample_docs).best_order()


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[Rule],
    *,
    text: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule that rejects. Later rules do not run.

    ``measures`` names counts of ``Text`` to add as columns. Those are worked out for every row, rejected or not.
    """

    def assess(raw: bytes) -> tuple:
        measured = Text(raw)
        rejected_by = next((rule.__name__ for rule in cascade if rule(measured)), None)
        return (
            *(getattr(measured, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    limit_arrow_batch_size(docs.sparkSession)
    fields = ", ".join(
        [*(f"{name} long" for name in measures), "kept boolean", "rejected_by string"]
    )
    return with_struct_fields(
        docs, map_text_batches(lambda texts: list(map(assess, texts)), text, fields)
    )


def filter_by_rules(
    docs: DataFrame, cascade: Sequence[Rule], *, text: str = "text"
) -> DataFrame:
    """The rows that no rule rejects, with their columns as they are."""

    def passing(texts: list[bytes]) -> list[bool]:
        return [
            not any(rule(measured) for rule in cascade) for measured in map(Text, texts)
        ]

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(map_text_batches(passing, text, "boolean"))


def _time_rule(rule: Rule, text: Text) -> tuple[bool, int]:
    started = time.thread_time_ns()
    return bool(rule(text)), time.thread_time_ns() - started
