"""Tests that packed chunks reproduce the tokenizer's IDs and respect the token, segment and loss-token limits."""

import os
import random
import sys
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from songshelf.llm import packing, queries, tokens
from tests.helpers import sort_nulls_first, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    run_sql,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\v",
    "\xa0",
    "\u2003",
    "\x1c",
    "\x85",
    "'s",
    "'",
    ",",
    ".",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    " Word",
    "é",
    "ß",
    "×",
    "漢",
    "𝄞",
    "12",
    "\u0301",
    "\xad",
    "\x00",
]


def tokenizer_file(name: str = packing.DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = tokens.load_encoder(tokenizer_json)

    @settings(database=None, derandomize=True, deadline=None, max_examples=1_000)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=12,
        ).map("".join)
    )
    def check(text):
        assert encode(text) == tokens.pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    check()


def test_packs_each_token_once_with_minimal_padding(spark, data_dir, ids_of):
    ids = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in run_sql("SELECT doc_id, text FROM documents", data_dir)
    }
    packed_counts = defaultdict(int)
    sequences = defaultdict(list)
    for doc_id, start, length, checksum, total, sequence_id, offset in rows(
        queries.pack_documents(spark, data_dir)
    ):
        assert (start, total) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    for offsets, lengths in (zip(*sorted(segments)) for segments in sequences.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 1_024
    assert sum(packed_counts.values()) > 0.985 * 1_024 * len(sequences)


def test_dot_product_heuristic_pairs_complementary_items():
    high_loss_item = (50, 1, 50)
    low_loss_item = (50, 1, 10)
    demands = np.array([low_loss_item, low_loss_item, high_loss_item, high_loss_item]).T
    bins, offsets = packing.fill_bins(demands, np.array([100, 4, 60]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [50, 50, 0, 0])
    with pytest.raises(ValueError, match="larger than the limits"):
        packing.fill_bins(demands, np.array([100, 4, 40]))


def test_instruction_packing_respects_limits_and_ignores_row_order(spark, ids_of):
    rng = random.Random(0)
    limits = packing.SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    # Synthetic prompts and responses.
    examples = [
        (
            n,
            random_text(rng.choice([0, 2, 9, 50]), n),
            random_text(rng.choice([1, 4, 30]), -n),
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(
        examples, "doc_id int, prompt string, text string"
    ).coalesce(2)
    input_dfs = df, df.sortWithinPartitions("text")
    packed_df, repacked_df = (
        packing.pack_examples(
            input_df, limits, prompt="prompt", end_id=7, pool_pieces=100
        )
        for input_df in input_dfs
    )
    assert rows(packed_df) == rows(repacked_df.coalesce(1))

    restored = defaultdict(dict)
    sequences = packing.build_sequences(packed_df, limits, pad_id=9).collect()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            ids[sequence.length :] == [9] * (128 - sequence.length)
            and len(sequence.segments) <= 4
        )
        assert sum(segment.loss_tokens for segment in sequence.segments) <= 64
        for offset, length, loss_tokens, doc_id, start in sequence.segments:
            restored[doc_id] |= {
                start + n: (ids[offset + n], n >= length - loss_tokens)
                for n in range(length)
            }
    for doc_id, prompt, text in examples:
        expected = [(token, False) for token in ids_of(prompt)] + [
            (token, True) for token in (*ids_of(text), 7)
        ]
        assert restored[doc_id] == dict(enumerate(expected))
    assert sum(sequence.length for sequence in sequences) > 0.75 * 128 * len(sequences)


def test_handles_edge_cases_and_empty_input(spark, ids_of):
    packed_df = packing.pack_examples(edge_case_documents(spark).coalesce(1))
    tokenized = [(doc_id, [*ids_of(text), 0]) for doc_id, text, *_ in EDGE_CASE_ROWS]
    chunks = [
        (i, start, tokens.pack_ids(ids[start : start + 1_024]))
        for i, ids in tokenized
        for start in range(0, len(ids), 1_024)
    ]
    assert rows(packed_df, "doc_id", "start", "ids") == sort_nulls_first(chunks)
    assert len(set(rows(packed_df.filter("doc_id = 6"), "sequence_id"))) == 2
    assert packing.pack_examples(documents(spark, [])).isEmpty()


def test_large_pool_is_emitted_in_small_arrow_batches(spark, ids_of, monkeypatch):
    text = random_text(3_000, seed=1)
    docs = documents(spark, [text] * 200).coalesce(1)
    map_in_arrow = type(docs).mapInArrow
    ids = [*ids_of(text), 0]

    def map_in_arrow_spy(df, func, schema):
        def add_batch_size(batches):
            return (
                batch.append_column("bytes", [batch.nbytes] * len(batch))
                for batch in func(batches)
            )

        return map_in_arrow(df, add_batch_size, f"{schema.toDDL()}, bytes long")

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    packed_rows = rows(packing.pack_examples(docs), "doc_id", "start", "ids", "bytes")
    chunks = [
        (start, tokens.pack_ids(ids[start : start + 1_024]))
        for start in range(0, len(ids), 1_024)
    ]
    assert [row[:3] for row in packed_rows] == sort_nulls_first(
        [(doc_id, *chunk) for doc_id in range(200) for chunk in chunks]
    )
    assert max(row[3] for row in packed_rows) < 1_200_000


def test_fill_bins_matches_reference_implementation():
    rng, capacity = random.Random(1), (64, 4, 32)
    demands = [
        (length, 1, rng.randint(0, min(length, 32)))
        for length in rng.choices(range(1, 64), k=200)
    ]
    pending = list(range(len(demands)))
    placements = {}
    bin_id = 0
    while pending:
        remaining = capacity
        while candidates := [
            item
            for item in pending
            if all(demand <= free for demand, free in zip(demands[item], remaining))
        ]:
            best = max(
                candidates,
                key=lambda item: sum(
                    a * b / c**2 for a, b, c in zip(demands[item], remaining, capacity)
                ),
            )
            placements[best] = bin_id, capacity[0] - remaining[0]
            remaining = [
                free - demand for free, demand in zip(remaining, demands[best])
            ]
            pending.remove(best)
        bin_id += 1
    assert (
        dict(
            enumerate(zip(*packing.fill_bins(np.array(demands).T, np.array(capacity))))
        )
        == placements
    )


def test_encoder_matches_tokenizer_without_tiktoken(ids_of, monkeypatch):
    monkeypatch.setitem(sys.modules, "tiktoken", None)
    encode = tokens.load_encoder(tokenizer_file().read_text(encoding="utf-8"))
    assert encode(random_text(40, seed=1)) == tokens.pack_ids(
        ids_of(random_text(40, seed=1))
    )
