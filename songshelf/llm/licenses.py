"""Detect licenses by aligning each text against known license templates using patience alignment.

Each template has a few anchor words, and any match must contain at least one. The text is aligned with the template
around each anchor occurrence, and coverage is the fraction of template words that match. Case, punctuation, line breaks
and comment markers are ignored. Rows are scanned within their partition, so no shuffle is needed.

The scan errs towards the stricter license: a license name does not match if other words are inserted into it, and
negated grants, such as "not released under", are discarded.

Edge cases: null or empty text yields no matches, a null license and coverage 0. Long texts are not truncated, and each
occurrence of a notice is reported. Overlaps resolve to the highest-scoring match, with ties broken by template order.
Rows are scanned independently and are not deduplicated. Empty input yields empty output, and existing columns with the
same names as the output columns are overwritten.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, filterfalse
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.llm.frames import map_text_batches
from songshelf.llm.license_texts import CATEGORIES, TEMPLATES, LicenseTemplate
from songshelf.llm.patience import IndexPair, align

_MATCHES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: int, end: int>>"
# License terms with multiple spellings. Each variant is normalized to a single canonical word.
_SPELLING_VARIANTS = {
    "noncommercial": r"non\W{0,3}commercial",
    "noderivatives": r"no\W{0,3}deriv(?:s|ative\W{1,3}works|atives?)",
    "sharealike": r"share\W{0,3}alike",
}
_WORD = re.compile(
    "".join(f"(?P<{word}>{regex})|" for word, regex in _SPELLING_VARIANTS.items())
    + r"[^\W\d_]+|\d+",
    re.IGNORECASE,
)
_OPEN_CATEGORIES = CATEGORIES[: CATEGORIES.index("no_derivatives")]
_NEGATION = re.compile(
    r"(?:\bnot|\bnever|\bnor|\bno\s+longer|n['’]t)(?:\s+\w+){0,3}\s+under\b",
    re.IGNORECASE,
)
_NEGATION_WINDOW_WORDS = 5
_ASCII_LETTERS_ONLY = bytes(
    byte if bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()


class _Pattern(NamedTuple):
    """A compiled template: its words, minimum matched word count, required spans and anchor positions (``keys``)."""

    template: LicenseTemplate
    words: list[str]
    needed: int
    required: list[range]
    keys: list[int]


class _Match(NamedTuple):
    """A pattern match spanning word positions ``first`` to ``last`` inclusive, with ``paired`` matched words."""

    pattern: _Pattern
    paired: int
    first: int
    last: int

    def closeness(self) -> int:
        """Return the match score: matched words minus unmatched words in both the template and the text span."""
        return 3 * self.paired - len(self.pattern.words) - (self.last - self.first + 1)


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    text: str = "text",
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add all ``matches`` in text order, and the ``license``, ``category`` and ``coverage`` of the strictest one.

    Each match includes ``start`` and ``end`` as zero-based code point offsets. Categories not in ``CATEGORIES`` rank
    as the most permissive.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    patterns = [_compile_template(template, min_coverage) for template in templates]
    anchor_words = {
        pattern.words[anchor].encode()
        for pattern in patterns
        for anchor in pattern.keys
    }
    can_prefilter = all(map(bytes.isalpha, anchor_words))

    def find_matches(raw_text: bytes) -> list[tuple]:
        can_skip = can_prefilter and anchor_words.isdisjoint(
            raw_text.translate(_ASCII_LETTERS_ONLY).split()
        )
        return (
            []
            if can_skip
            else _find_license_matches(raw_text.decode(errors="replace"), patterns)
        )

    def strictness_key(match: Column) -> Column:
        rank = F.array_position(F.lit(list(CATEGORIES)), match["category"])
        return record(
            rank=rank, coverage=match["coverage"], earlier=-match["start"], match=match
        )

    strictest = F.array_max(F.transform("matches", strictness_key))["match"]
    scanned = docs.withColumn(
        "matches",
        map_text_batches(
            lambda texts: list(map(find_matches, texts)), text, _MATCHES_SCHEMA
        ),
    )
    return scanned.withColumns(
        {
            "license": strictest["license"],
            "category": strictest["category"],
            "coverage": F.coalesce(strictest["coverage"], F.lit(0.0)),
        }
    )


def _compile_template(template: LicenseTemplate, min_coverage: float) -> _Pattern:
    words, required_spans = [], []
    for index, part in enumerate(re.split("[{}]", template.text)):
        part_words = list(map(_normalize_word, _WORD.finditer(part)))
        if index % 2 and part_words:
            required_spans.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    min_matched = math.ceil(min_coverage * len(words))
    counts = Counter(words)
    anchor_candidates = chain(*required_spans or [range(len(words))])
    rarest_first = sorted(
        anchor_candidates, key=lambda pos: (counts[words[pos]], -len(words[pos]))
    )
    return _Pattern(
        template,
        words,
        min_matched,
        required_spans,
        rarest_first[: 1 if required_spans else len(words) - min_matched + 1],
    )


def _normalize_word(word: re.Match) -> str:
    return word.lastgroup or word[0].lower()


def _find_license_matches(text: str, patterns: list[_Pattern]) -> list[tuple]:
    tokens = list(_WORD.finditer(text))
    words = list(map(_normalize_word, tokens))
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    candidates = [
        match
        for pattern in patterns
        for match in _alignments(words, word_positions, pattern)
    ]

    selected, covered_positions = [], set()
    for match in sorted(candidates, key=_Match.closeness, reverse=True):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            covered_positions.update(span)
            selected.append(match)

    def is_negated(match: _Match) -> bool:
        negation = _NEGATION.search(
            text,
            tokens[max(match.first - _NEGATION_WINDOW_WORDS, 0)].start(),
            tokens[match.last].end(),
        )
        return (
            match.pattern.template.category in _OPEN_CATEGORIES
            and bool(negation)
            and negation.end() > tokens[match.first].start()
        )

    return [
        (
            pattern.template.license,
            pattern.template.category,
            n_matched / len(pattern.words),
            tokens[i].start(),
            tokens[j].end(),
        )
        for pattern, n_matched, i, j in sorted(
            filterfalse(is_negated, selected), key=lambda match: match.first
        )
    ]


def _alignments(
    words: list[str], word_positions: dict[str, list[int]], pattern: _Pattern
) -> Iterator[_Match]:
    """Yield matches by aligning both sides of each anchor, using a text window about 1.5 times the template length."""
    template_len = len(pattern.words)
    if sum(word in word_positions for word in pattern.words) < pattern.needed:
        return
    for anchor in pattern.keys:
        for pos in word_positions.get(pattern.words[anchor], ()):
            start = max(0, pos - 3 * anchor // 2 - 3)
            stop = min(len(words), pos + 3 * (template_len - anchor) // 2 + 3)
            pairs = [
                *align(words, pattern.words, range(start, pos), range(anchor)),
                (pos, anchor),
                *align(
                    words,
                    pattern.words,
                    range(pos + 1, stop),
                    range(anchor + 1, template_len),
                ),
            ]
            if len(pairs) >= pattern.needed and all(
                _is_contiguous_match(span, pairs) for span in pattern.required
            ):
                yield _Match(pattern, len(pairs), pairs[0][0], pairs[-1][0])


def _is_contiguous_match(span: range, pairs: list[IndexPair]) -> bool:
    """Return whether the entire template span is aligned to consecutive words in the text."""
    positions = [text_pos for text_pos, template_pos in pairs if template_pos in span]
    return len(positions) == len(span) and positions[-1] - positions[0] == len(span) - 1
