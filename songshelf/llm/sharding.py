"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table. Going from n shards
to n + 1 moves about 1 / (n + 1) of the rows, all into the new shard.

Edge cases: a null key is treated like any other key. Rows with the same key share a shard and get distinct slots.
Document text does not affect the shard. Empty input produces empty output, and existing columns with the same names
as the output columns are overwritten.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.llm.frames import number_rows, unused_column_name
from songshelf.sources.scratch import materialize

# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = 2862933555777941757
_LANE_BITS = 14


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Vectorized over all keys, in about log(shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    rng_states = keys
    while len(active_indices):
        rng_states = rng_states * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shard_ids = np.floor(
            (shard_ids[active_indices] + 1.0)
            * (2.0**31 / ((rng_states >> np.uint64(33)) + 1.0))
        )
        in_range = next_shard_ids < shards
        active_indices = active_indices[in_range]
        rng_states = rng_states[in_range]
        shard_ids[active_indices] = next_shard_ids[in_range]
    return shard_ids


def shard_for_key(key: Column, shards: int) -> Column:
    """Return the key's zero-based shard. Keys are hashed as strings, so widening an integer column moves no rows."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"There must be at least one shard and fewer than 2^31, not {shards}"
        )

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    lane_rows: int = 1_000_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudo-random order.

    Rows are ordered by a hash of the key and ``tie_breakers``, then by a hash of the whole row, so the order depends
    only on the values. Slots are numbered in 16,384 sub-partitions (lanes) per shard, so no task sorts a whole shard.
    A lane with more than ``lane_rows`` rows, for example due to a hot key, is split further. Splitting affects
    performance but never the slot assignment.
    """
    temp_cols = [
        unused_column_name(df, base_name)
        for base_name in ("lane", "key_hash", "row_hash", "origin")
    ]
    lane_col, key_hash_col, row_hash_col, partition_id_col = temp_cols
    hashes = {
        key_hash_col: F.xxhash64(F.lit("lane"), *map(quoted, [key, *tie_breakers])),
        row_hash_col: _row_hash(df),
    }
    sharded_df = df.withColumns(hashes).withColumn(
        "shard", shard_for_key(quoted(key), shards)
    )
    sharded_df = sharded_df.withColumns(
        {
            lane_col: F.array(_leading_bits(key_hash_col)),
            partition_id_col: F.spark_partition_id(),
        }
    )
    split_exprs = [
        F.array(key_hash_col, _leading_bits(row_hash_col)),
        F.array(key_hash_col, row_hash_col, partition_id_col),
    ]
    split_df = _split_skewed_partitions(sharded_df, lane_col, split_exprs, lane_rows)
    return number_rows(
        split_df, "slot", ["shard"], lane_col, [key_hash_col, row_hash_col]
    ).drop(*temp_cols)


def rows_to_move(
    df: DataFrame, shards: int, new_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_shards``, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(quoted(key), shards),
            "new_shard": shard_for_key(quoted(key), new_shards),
        }
    )
    return sharded_df.filter(F.col("shard") != F.col("new_shard"))


def write_shards(sharded_df: DataFrame, path: str, *, file_rows: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Files hold sorted ranges of ``file_rows`` slots."""
    sorted_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / file_rows)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").option("maxRecordsPerFile", file_rows).parquet(
        path
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row.

    Spark cannot hash maps or variants, so they are cast to strings. It also skips nulls, so a null mask is included.
    """
    unhashable_cols = {
        name
        for name, data_type in df.dtypes
        if "map<" in data_type or "variant" in data_type
    }
    values = (
        quoted(name).cast("string") if name in unhashable_cols else quoted(name)
        for name in df.columns
    )
    return F.xxhash64(*values, F.array(*(quoted(name).isNull() for name in df.columns)))


def _leading_bits(name: str) -> Column:
    return F.col(name).bitwiseAND(-1 << 64 - _LANE_BITS)


def _split_skewed_partitions(
    df: DataFrame, lane_col: str, split_exprs: Sequence[Column], lane_rows: int
) -> DataFrame:
    """Recursively split lanes larger than ``lane_rows`` by successively finer ``split_exprs``, preserving sort order.

    The last expression separates identical rows by partition ID. Split rows are materialized so that task retries
    produce the same result.
    """
    join_keys = ["shard", lane_col]
    new_lane_col = unused_column_name(df, "part")
    columns = list(map(quoted, df.columns))
    if not split_exprs:
        return df
    skewed_lanes_df = materialize(
        df.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > lane_rows)
        .select(*join_keys)
    )
    if skewed_lanes_df.isEmpty():
        return df
    skewed_rows_df = (
        df.withColumn(new_lane_col, split_exprs[0])
        .join(skewed_lanes_df, join_keys, "left_semi")
        .withColumn(lane_col, F.col(new_lane_col))
    )
    split_df = _split_skewed_partitions(
        materialize(skewed_rows_df.select(*columns)),
        lane_col,
        split_exprs[1:],
        lane_rows,
    )
    return (
        df.join(skewed_lanes_df, join_keys, "left_anti")
        .select(*columns)
        .union(split_df)
    )
