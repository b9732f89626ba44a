"""Tests jump consistent hashing against the published algorithm, plus slot assignment and shard file output."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from songshelf.llm import queries, sharding
from tests.helpers import physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    run_sql,
    with_conflicting_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 16, 1_000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64),
        np.uint64([0, 2**64 - 1]),
    )
    assert sharding.jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    moves = rows(
        sharding.rows_to_move(spark.range(40_000), 16, 20, key="id")
        .groupBy("new_shard")
        .count()
    )
    assert [shard for shard, _ in moves] == [16, 17, 18, 19]
    assert [count for _, count in moves] == pytest.approx([2_000] * 4, rel=0.08)


def test_each_document_has_unique_slot_and_correct_checksum(spark, data_dir):
    sharded_df = queries.shard_documents(spark, data_dir)
    assert "SinglePartition" not in physical_plan(sharded_df)
    texts = run_sql("SELECT doc_id, encode(text) FROM documents", data_dir)
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (i, len(raw) + 1, zlib.crc32(raw)) for i, raw in texts
    ]
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert {
        new_shard
        for shard, new_shard in rows(sharded_df, "shard", "grown_shard")
        if new_shard != shard
    } == {16}


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    hosts = spark.range(300).selectExpr("id", "IF(id % 3 = 0, 0, id) AS host")
    sharded_df = sharding.assign_shards(hosts, 3, key="host", tie_breakers=["id"])
    assert rows(sharded_df) == rows(
        sharding.assign_shards(hosts.repartition(5), 3, key="host", tie_breakers=["id"])
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), file_rows=40)
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == rows(sharded_df)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots[0] % 40 == 0 and slots == list(
            range(slots[0], slots[0] + len(slots))
        )


def test_row_numbering_splits_duplicate_rows_across_buckets(spark, monkeypatch):
    bucket_sizes = []
    number_rows = sharding.number_rows

    def number_rows_spy(df, name, group_cols, bucket_col, order_by):
        bucket_sizes.extend(rows(df.groupBy(*group_cols, bucket_col).count(), "count"))
        return number_rows(df, name, group_cols, bucket_col, order_by)

    monkeypatch.setattr(sharding, "number_rows", number_rows_spy)
    docs = with_conflicting_columns(
        spark.range(3_000, numPartitions=10).selectExpr(
            "IF(id % 3 = 0, NULL, id) AS doc_id"
        )
    )
    sharded_df = sharding.assign_shards(docs, 4, lane_rows=200)
    assert max(bucket_sizes) < (110,) and sharded_df.columns == docs.columns
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert rows(sharded_df, "doc_id", "shard") == rows(
        sharding.assign_shards(docs, 4), "doc_id", "shard"
    )


def test_skewed_key_slots_are_independent_of_partitioning(spark):
    docs = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "map('page', id % 2 * id) AS about"
    )
    expected = rows(sharding.assign_shards(docs, 4))
    for input_df in (docs, docs.repartition(7)):
        assert rows(sharding.assign_shards(input_df, 4, lane_rows=200)) == expected


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    sharded_df = sharding.assign_shards(docs, 4)
    assert sharded_df.columns == docs.columns and rows(sharded_df, "_lane") == [
        ("mine",)
    ] * len(EDGE_CASE_ROWS)
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert len(set(rows(sharded_df, "doc_id", "shard"))) == len(EDGE_CASE_ROWS) - 1
    assert sharding.assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        sharding.assign_shards(docs, 0)
