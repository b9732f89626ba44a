"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

IndexPair = tuple[int, int]


def align(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> list[IndexPair]:
    """Return the index pairs of matching words within the two spans, increasing in both sequences.

    The common prefix and suffix are matched directly. In between, words that occur exactly once on each side are
    candidates, and their longest increasing subsequence gives the anchors. Gaps between anchors are aligned
    recursively, because a word that is frequent overall is often unique within a gap.
    """
    head_len = _common_prefix_length(text, template, text_span, template_span)
    prefix, text_span, template_span = (
        list(zip(text_span[:head_len], template_span)),
        text_span[head_len:],
        template_span[head_len:],
    )
    tail_len = _common_prefix_length(
        text, template, text_span[::-1], template_span[::-1]
    )
    suffix = list(
        zip(
            text_span[len(text_span) - tail_len :],
            template_span[len(template_span) - tail_len :],
        )
    )
    text_span, template_span = (
        text_span[: len(text_span) - tail_len],
        template_span[: len(template_span) - tail_len],
    )

    positions = _unique_word_positions(template, template_span)
    candidates = [
        (i, positions[word])
        for word, i in _unique_word_positions(text, text_span).items()
        if word in positions
    ]
    anchors = longest_increasing_subsequence(candidates)
    gap_matches = []
    if anchors:
        boundaries = [
            (text_span.start - 1, template_span.start - 1),
            *anchors,
            (text_span.stop, template_span.stop),
        ]
        for left, right in pairwise(boundaries):
            gap_matches += align(
                text,
                template,
                range(left[0] + 1, right[0]),
                range(left[1] + 1, right[1]),
            )
    return prefix + sorted(anchors + gap_matches) + suffix


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _common_prefix_length(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> int:
    mismatches = (
        offset
        for offset, (i, j) in enumerate(zip(text_span, template_span))
        if text[i] != template[j]
    )
    return next(mismatches, min(len(text_span), len(template_span)))


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[i] for i in span)
    return {words[i]: i for i in span if counts[words[i]] == 1}
