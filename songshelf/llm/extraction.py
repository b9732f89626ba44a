"""Main content extraction from web pages with a recurrent block classifier (after Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks. Each block is represented by its hashed tag path, hashed words and dense text and
layout features. A bidirectional LSTM runs over the whole page and labels each block as content or boilerplate. The
fixed-size weights are broadcast, so extraction needs no shuffle.

Edge cases: pages that are null, empty or have no visible text produce an empty string. Malformed markup is parsed
leniently, and long pages are not truncated. Rows are processed independently, including duplicates. With no training
pages, the model is trained on synthetic layouts only. Empty input gives empty output, and existing columns with the
same names as the output columns are overwritten.
"""

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress, islice, takewhile
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.llm import lstm
from songshelf.llm.frames import (
    bounded_sample,
    map_text_batches,
    utf8_bytes,
    with_struct_fields,
)
from songshelf.llm.html_blocks import Block, Element, labels_from_markup, parse_blocks
from songshelf.llm.html_layouts import generate_random_page

_EMBEDDING_DIMS = (12, 2)
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
# Matches a comment section heading in English, German, French or Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"\W*(?:\d+ |readers?\W* |leave a )?"
    r"(?:comments?|repl(?:y|ies)|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_PLACEHOLDER_TEXTS = [
    " ".join(["word"] * length) + "." for length in (3, 8, 15, 30, 50, 80, 120)
]


def train(
    pages: DataFrame,
    *,
    html: str = "html",
    main_text: str | None = None,
    sample_pages: int = 256,
    sample_page_bytes: int = 1 << 17,
    layouts: int = 2_048,
    seed: int = 0,
) -> lstm.Weights:
    """Train the block classifier on up to ``sample_pages`` pages of at most ``sample_page_bytes`` each.

    Labels come from the ``main_text`` column (one line per article block) where available, and otherwise from the
    page's markup if it identifies an article. The sampled text is also used to generate ``layouts`` synthetic pages,
    so that the model learns not to depend on that markup.
    """
    ground_truth = (
        F.lit(None).cast("string") if main_text is None else quoted(main_text)
    )
    eligible_df = pages.select(
        utf8_bytes(html).alias("html"), ground_truth.alias("known")
    ).filter(F.length("html") <= sample_page_bytes)
    labelled_pages, unlabelled_texts = [], []
    for page in bounded_sample(eligible_df, sample_pages).collect():
        blocks = parse_blocks(page.html.decode(errors="replace"))
        labels = (
            labels_from_markup(blocks)
            if page.known is None
            else _labels_from_text(blocks, page.known)
        )
        if labels:
            labelled_pages.append((blocks, labels))
        else:
            unlabelled_texts += [
                block.text for block in blocks if block.link_share < 0.5
            ]

    article_texts = [
        block.text
        for blocks, labels in labelled_pages
        for block in compress(blocks, labels)
    ]
    rng = random.Random(seed)
    labelled_pages += [
        generate_random_page(
            (article_texts or unlabelled_texts) + _PLACEHOLDER_TEXTS, rng
        )
        for _ in range(max(layouts, 1))
    ]
    examples = [
        (featurize_blocks(blocks), np.array(labels, np.float32))
        for blocks, labels in labelled_pages
    ]
    return lstm.fit(examples, _EMBEDDING_DIMS, seed=seed)


def extract_articles(
    pages: DataFrame, weights: lstm.Weights, *, html: str = "html"
) -> DataFrame:
    """Add ``text`` (the article blocks in page order, one per line) and the counts ``n_blocks`` and ``n_kept``."""
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(batch: list[bytes]) -> list[tuple[str, int, int]]:
        parsed_pages = [parse_blocks(raw.decode(errors="replace")) for raw in batch]
        article_texts = extract_main_blocks(parsed_pages, broadcast_weights.value)
        return [
            ("\n".join(texts), len(blocks), len(texts))
            for blocks, texts in zip(parsed_pages, article_texts)
        ]

    return with_struct_fields(
        pages,
        map_text_batches(extract_batch, html, "text string, n_blocks int, n_kept int"),
    )


def extract_main_blocks(
    pages: list[list[Block]], weights: lstm.Weights
) -> list[list[str]]:
    """For each page, return the text of the blocks classified as main content."""
    features = [featurize_blocks(blocks) for blocks in pages if blocks]
    predictions = iter(
        (lstm.scores(weights, lstm.concatenate(features)) > 0).tolist()
        if features
        else ()
    )
    return [[block.text for block in blocks if next(predictions)] for blocks in pages]


def featurize_blocks(blocks: list[Block]) -> lstm.Batch:
    """Convert a page's blocks to model input. Requires at least one block."""
    paths = _build_token_bag(list(_path_tokens(blocks)))
    words = _build_token_bag(
        [list(map(crc32, block.text.encode().lower().split())) for block in blocks]
    )
    mean_words = words._replace(scale=1 / words.counts.astype(np.float32))
    return lstm.Batch(
        np.array([len(blocks)]), _dense_features(blocks), (paths, mean_words)
    )


def _labels_from_text(blocks: list[Block], main_text: str) -> list[bool]:
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return [block.text in lines for block in blocks]


def _build_token_bag(hashes: list[list[int]]) -> lstm.TokenBag:
    tokens = (
        np.array([value for block_hashes in hashes for value in block_hashes])
        % lstm.TOKEN_BUCKETS
    )
    return lstm.TokenBag(
        tokens.astype(np.int32),
        np.array(list(map(len, hashes))),
        np.ones(len(hashes), np.float32),
    )


def _path_tokens(blocks: list[Block]) -> Iterator[list[int]]:
    """Yield hashed tokens per block: its two innermost tags, all enclosing tags and names, and a comment section flag.

    Each element inherits its parent's cached tokens, so the full path is covered in one traversal at any depth.
    """

    def hash_tokens(*tokens: str) -> set[int]:
        return {crc32(token.encode()) % lstm.TOKEN_BUCKETS for token in tokens}

    token_cache: dict[Element | None, set[int]] = {None: set()}
    for text, _, element in blocks:
        for ancestor in reversed(
            list(takewhile(lambda node: node not in token_cache, element.lineage()))
        ):
            parent_tokens = token_cache[ancestor.parent]
            node_tokens = hash_tokens(
                ancestor.tag, *(f".{name}" for name in ancestor.names)
            )
            token_cache[ancestor] = (
                parent_tokens
                if node_tokens <= parent_tokens
                else parent_tokens | node_tokens
            )
        if element.tag in _SUBHEADINGS and _COMMENTS_HEADING.fullmatch(text):
            token_cache |= {
                node: token_cache[node] | hash_tokens("#comments")
                for node in (element, element.parent)
            }
        nearest_tags = (
            f"{prefix}{ancestor.tag}"
            for prefix, ancestor in zip("=^", element.lineage())
        )
        yield sorted(token_cache[element] | hash_tokens(*nearest_tags))


def _dense_features(blocks: list[Block]) -> np.ndarray:
    """Compute per-block features: length, link density, DOM distance from the previous block and surrounding text."""
    lineages = [
        [*islice(block.element.lineage(), 3), None, None][:3] for block in blocks
    ]
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    length_by_node = Counter()
    total_length = sum(non_link_lengths) + 1
    for lineage, length in zip(lineages, non_link_lengths):
        for node in set(lineage):
            length_by_node[node] += length
    h1_parents = {lineage[1] for lineage in lineages if lineage[0].tag == "h1"}

    rows, prev_element = [], blocks[0].element
    for (text, link_density, element), lineage in zip(blocks, lineages):
        closed, opened = _tree_distance(prev_element, element)
        text_features = (
            math.log1p(len(text)) / 2 - 2,
            math.log1p(text.count(" ")) / 2 - 1,
            2 * link_density,
            text[-1] in ".!?。",
        )
        dom_features = (
            closed / 2,
            opened / 2,
            closed + opened <= 2,
            *(node in h1_parents for node in lineage),
        )
        rows.append(
            (
                *text_features,
                *dom_features,
                *(2 * length_by_node[node] / total_length - 1 for node in lineage),
            )
        )
        prev_element = element
    return np.array(rows, np.float32)


def _tree_distance(
    source: Element, target: Element, max_distance: int = 4
) -> tuple[int, int]:
    """Count the elements closed and opened between two blocks, capping each count at ``max_distance``."""
    closed = opened = 0
    while source is not target:
        if source.depth >= target.depth:
            source, closed = source.parent, closed + 1
        else:
            target, opened = target.parent, opened + 1
    return min(closed, max_distance), min(opened, max_distance)
