"""Pack examples into training sequences using vector bin packing (Panigrahy et al., 2011).

Each sequence has three limits: tokens, segments, and loss tokens (tokens that contribute to the loss). For instruction
data, where prompts are masked from the loss, the last limit keeps sequences evenly weighted. ``pack_examples`` splits
examples into segments and assigns each to a sequence, and ``build_sequences`` concatenates their token ids.

Edge cases: a null text or prompt is treated as empty, and an empty example consists of just its end token. Long texts
are split, never truncated. Every row is packed, even with a null or duplicate id, and two copies of a row go into
different sequences. Ties between segments are broken by hash. Other columns are ignored. Empty input gives an empty
result.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, cycle
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from songshelf.llm.frames import (
    limit_arrow_batch_size,
    slices,
    slices_by_length,
    utf8_bytes,
)
from songshelf.llm.tokens import ID_BYTES, load_encoder, pack_ids

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_PIECE = "start long, length long, loss_tokens long, doc_tokens long, ids binary, sequence_id long, offset long"
_TURNS = ("prompt", "text")
_OPEN_POOLS = 2
_SEQUENCE_BITS = 33


class SequenceLimits(NamedTuple):
    """Capacity limits for one sequence. By default all of its tokens may contribute to the loss."""

    tokens: int = 1_024
    segments: int = 64
    loss_tokens: int | None = None

    def capacity(self) -> tuple[int, int, int]:
        """Validate and return the token, segment and loss token limits."""
        loss_tokens = (
            self.tokens
            if self.loss_tokens is None
            else min(self.tokens, self.loss_tokens)
        )
        if min(self.segments, loss_tokens) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")
        return self.tokens, self.segments, loss_tokens


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    tokenizer_file: str | None = None,
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 0,
    pool_pieces: int = 4_096,
) -> DataFrame:
    """Tokenize each example as prompt, text and ``end_id``, split it only where it would exceed a limit, and pack it.

    Returns one row per segment: ``doc_id``, ``start``, ``length``, ``loss_tokens`` (counted from its end), the
    example's ``doc_tokens``, ``ids`` as little-endian uint32, ``sequence_id`` and the ``offset`` in that sequence. The
    tokenizer file, by default located in ``TOKENIZER_DIR``, is read once and broadcast.

    There is no shuffle, so a large source or group of duplicates cannot introduce skew. Each task sorts its rows in a
    deterministic pseudo-random order and packs them in pools of about ``pool_pieces`` segments. To mix documents from
    different files within a sequence, repartition them first.
    """
    limit_arrow_batch_size(examples.sparkSession)
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = examples.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    schema = StructType(
        [*examples.select("doc_id").schema, *StructType.fromDDL(_PIECE)]
    )
    arrow_schema = to_arrow_schema(schema)
    capacity = limits.capacity()

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        encode = load_encoder(tokenizer_json.value)
        eos = pack_ids([end_id])
        for row in (
            row
            for batch in batches
            for chunk in slices(batch["text"])
            for row in batch[chunk].to_pylist()
        ):
            prompt_ids, text_ids = (
                encode(row[name].decode(errors="replace")) if row[name] else b""
                for name in _TURNS
            )
            yield [
                (row["doc_id"], *segment)
                for segment in _pieces(
                    prompt_ids + text_ids + eos, len(prompt_ids) // ID_BYTES, capacity
                )
            ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        next_sequence_id = first_batch["partition"][0].as_py() << _SEQUENCE_BITS
        for pool in _iter_pools(
            tokenize_and_split(chain([first_batch], batches)), pool_pieces
        ):
            columns = dict(zip(schema.names, zip(*pool)))
            demands = np.array(
                [columns["length"], [1] * len(pool), columns["loss_tokens"]]
            )
            bins, offsets = fill_bins(demands, np.array(capacity))
            columns |= {"sequence_id": next_sequence_id + bins, "offset": offsets}
            for chunk in slices_by_length(demands[0] * ID_BYTES):
                yield pa.record_batch(
                    [column[chunk] for column in columns.values()], schema=arrow_schema
                )
            next_sequence_id += bins.max() + 1
            # Release this pool so it does not stay in memory while the next ones fill.
            del pool, columns

    prompt_col = F.lit(b"") if prompt is None else utf8_bytes(prompt)
    inputs = examples.select(
        "doc_id", prompt_col.alias("prompt"), utf8_bytes(text).alias("text")
    )
    ordered = inputs.sortWithinPartitions(F.xxhash64(*inputs.columns))
    return ordered.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def build_sequences(
    segments: DataFrame, limits: SequenceLimits = SequenceLimits(), *, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``length``, padded ``ids`` and ordered ``segments``.

    Each segment records its position and number of trailing loss tokens, for building attention and loss masks.
    """
    fields = ["offset", "length", "loss_tokens", "doc_id", "start"]
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        F.col("pieces.ids"),
        F.lit(b""),
        lambda acc, segment_ids: F.concat(acc, segment_ids),
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.rpad(ids, limits.tokens * ID_BYTES, F.lit(pack_ids([pad_id]))).alias("ids"),
        F.transform("pieces", _without_ids).alias("segments"),
    )


def fill_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each item (a column of ``demands``) and its offset along the bin's first dimension.

    Bins are filled one at a time. Among the items that still fit, each step picks the one whose demands have the
    largest dot product with the remaining capacity, both normalized by the total capacity.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            f"A piece is larger than the limits {capacity.tolist()}; cut and place with the same ones"
        )
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    needs_packing = demands[0] < capacity[0]
    current_bin = int((~needs_packing).sum())
    bins[~needs_packing] = np.arange(current_bin)

    items = np.flatnonzero(needs_packing)
    item_demands = demands[:, items].copy()
    scaled_demands = demands[:, items] / capacity[:, None] ** 2
    remaining, num_unassigned = capacity, len(items)
    while num_unassigned:
        scores = np.where(
            (item_demands <= remaining[:, None]).all(axis=0),
            remaining @ scaled_demands,
            -1,
        )
        best = scores.argmax()
        if scores[best] < 0:
            current_bin, remaining = current_bin + 1, capacity
            continue
        bins[items[best]], offsets[items[best]] = (
            current_bin,
            capacity[0] - remaining[0],
        )
        remaining = remaining - item_demands[:, best]
        num_unassigned = num_unassigned - 1
        item_demands[:, best] = capacity + 1
    return bins, offsets


def _iter_pools(examples: Iterable[list[tuple]], size: int) -> Iterator[list[tuple]]:
    """Yield pools of at most ``size`` segments. Examples are assigned round-robin to separate adjacent duplicates."""
    pools = [[] for _ in range(_OPEN_POOLS)]
    for pool_index, segments in zip(cycle(range(_OPEN_POOLS)), examples):
        for segment in segments:
            pools[pool_index].append(segment)
            if len(pools[pool_index]) == size:
                yield pools[pool_index]
                pools[pool_index] = []
    yield from filter(None, pools)


def _pieces(
    ids: bytes, prompt_tokens: int, capacity: tuple[int, int, int]
) -> Iterator[tuple]:
    max_tokens, _, max_loss_tokens = capacity
    start, total_tokens = 0, len(ids) // ID_BYTES
    while start < total_tokens:
        loss_start = max(start, prompt_tokens)
        end = min(total_tokens, start + max_tokens, loss_start + max_loss_tokens)
        yield start, end - start, max(0, end - loss_start), total_tokens, ids[
            start * ID_BYTES : end * ID_BYTES
        ]
        start = end


def _without_ids(piece: Column) -> Column:
    return piece.dropFields("ids")
