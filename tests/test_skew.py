"""Tests that the skew helpers match standard Spark operations and distribute hot keys across partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from songshelf.operators import skew
from songshelf.operators.export.documents import get_rejected_documents
from songshelf.operators.sheet import indexing
from songshelf.plans.registry import QUERIES
from songshelf.sources.tables import read_table
from tests.helpers import (
    sort_nulls_first,
    physical_plan,
    rows,
    settings,
    count_downstream_shuffles,
)

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame of 30,000 rows: a third have the key "hot", and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 100 > 1, (F.col("id") % 500).cast("string")
    )
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), F.md5(F.col("id").cast("string")).alias("value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_join_enables_aqe_skew_join_on_aggregated_table(spark, uneven):
    counts_df = uneven.groupBy("key").count()
    with settings(spark, LARGE_TABLE_CONF):
        plain_join_df = uneven.join(counts_df, "key", "left")
        lookup_join_df = skew.lookup_join(uneven, counts_df, "key")
        assert rows(lookup_join_df) == rows(plain_join_df)
    assert "skew=true" not in physical_plan(plain_join_df)
    assert "skew=true" in physical_plan(lookup_join_df)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("part_rows", [1, 500])
def test_match_all_equals_plain_join_and_balances_partitions(
    spark, uneven, how, part_rows
):
    keys_df = spark.createDataFrame(
        enumerate(["hot", "hot", "7", "absent", None]), "line int, key string"
    )
    with settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = skew.match_all(
            keys_df, uneven, "key", how, spread_by="value", part_rows=part_rows
        )
        assert rows(joined_df, "line", "value") == rows(
            keys_df.join(uneven, "key", how), "line", "value"
        )
        assert largest_partition_fraction(joined_df) < 0.3


def test_hot_key_is_detected_with_few_false_positives(spark, uneven):
    with settings(spark, LARGE_TABLE_CONF):
        is_hot = skew.is_hot_key(uneven, "key")
        is_hot_by_key = dict(
            rows(uneven.select("key", is_hot.alias("common")).distinct())
        )
        assert (
            largest_partition_fraction(uneven.filter(~is_hot).repartition("key")) < 0.1
        )
    assert (
        is_hot_by_key["hot"]
        and None not in is_hot_by_key.values()
        and sum(is_hot_by_key.values()) < 10
    )


def test_top_n_and_first_per_key_match_row_number_window(uneven):
    ranked_df = uneven.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert rows(skew.top_n_per_key(uneven, "key", ["value"], 7)) == rows(
        ranked_df.filter("place <= 7")
    )
    assert rows(skew.first_per_key(uneven, "key", "value")) == rows(
        ranked_df.filter("place = 1"), "key", "value"
    )


def test_hot_term_aggregates_to_one_row_with_all_distinct_items(uneven):
    mentions_df = uneven.union(uneven).select(
        "key", F.concat(F.lit("item-0"), "value").alias("file_identifier")
    )
    items_by_key = defaultdict(set)
    for key, item in rows(mentions_df):
        items_by_key[key].add(item)
    expected = sort_nulls_first(
        (key, "|".join(sorted(items)), len(items))
        for key, items in items_by_key.items()
    )
    assert rows(indexing.aggregate_item_lists(mentions_df, ["key"])) == expected


@pytest.mark.parametrize(
    "prefix", ["", "archive/special-collections/song-sheets/box-001/é"]
)
def test_hot_term_range_buckets_are_ordered_and_balanced_for_any_prefix(
    spark, uneven, prefix
):
    mentions_df = uneven.select("key", F.concat(F.lit(prefix), "value").alias("item"))
    with settings(spark, LARGE_TABLE_CONF):
        bucketed_rows = rows(skew.with_range_buckets(mentions_df, "key", "item"))
    hot_buckets = [bucket for key, _, bucket in bucketed_rows if key == "hot"]
    assert (
        hot_buckets == sorted(hot_buckets)
        and max(Counter(hot_buckets).values()) < len(hot_buckets) / 10
    )
    assert len({(key, bucket) for key, _, bucket in bucketed_rows}) < 600


def test_next_event_is_found_across_bucket_boundaries(spark):
    rng = random.Random(1)
    samples = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-9, 99) << 13)
        for _ in range(460)
    ]
    probes, events = samples[:400], samples[400:]
    dfs = (
        spark.createDataFrame(records, "key string, at long")
        for records in (probes, events)
    )
    assert rows(
        skew.with_next_event_position(*dfs, "key", "at", "next")
    ) == sort_nulls_first(
        (
            key,
            pos,
            min(
                (
                    event_pos
                    for event_key, event_pos in events
                    if key and event_key == key and event_pos > pos
                ),
                default=None,
            ),
        )
        for key, pos in probes
    )


@pytest.mark.parametrize(
    ("name", "most"), [("create_item_requests", 8), ("sheet_add_asset_ids", 4)]
)
def test_joining_ids_to_sheet_stays_within_shuffle_limit(spark, data_dir, name, most):
    with settings(spark, LARGE_TABLE_CONF):
        assert physical_plan(QUERIES[name](spark, data_dir)).count("Exchange") <= most


def test_reply_text_is_shuffled_once(spark, data_dir):
    with settings(spark, LARGE_TABLE_CONF | FULL_PATHS_CONF):
        assert count_downstream_shuffles(
            QUERIES["log_sender_replies"](spark, data_dir), "reply:string"
        ) == [1]


def test_oversized_cell_raises_clear_error(uneven, monkeypatch):
    monkeypatch.setattr(indexing, "_MAX_CELL_BYTES", 100_000)
    with pytest.raises(PySparkException, match="cannot hold the items of hot"):
        indexing.aggregate_item_lists(
            uneven.withColumnRenamed("value", "file_identifier"), ["key"]
        ).collect()


@pytest.mark.parametrize(
    "name", ["invert_sheet_indexes", "reconcile_terms", "reconcile_people"]
)
def test_index_queries_scan_sheet_once(spark, data_dir, name):
    with settings(spark, FULL_PATHS_CONF):
        assert (
            physical_plan(QUERIES[name](spark, data_dir)).count("load_sheet.parquet")
            == 1
        )


@pytest.mark.parametrize(
    "name",
    [
        "clean_catalog_sheet",
        "extract_credits",
        "find_items_by_year",
        "drop_dangling_links",
        "item_link_counts",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, data_dir, name):
    assert "Exchange" not in physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "export_items",
        "read_api_resources",
        "validate_api_documents",
        "relationship_edges",
        "load_outcome_log",
    ],
)
def test_json_body_is_parsed_once(spark, data_dir, name):
    assert physical_plan(QUERIES[name](spark, data_dir)).count("parseJson") == 1


def test_get_rejected_documents_parses_json_body_once(spark, data_dir):
    assert (
        physical_plan(
            get_rejected_documents(read_table(spark, data_dir, "api_documents"))
        ).count("parseJson")
        == 1
    )


def test_prefilter_by_small_key_set_avoids_shuffle(spark, uneven, monkeypatch):
    keys_df = spark.createDataFrame([("7",), ("7",)], "key string")
    with settings(spark, LARGE_TABLE_CONF):
        filtered_df = skew.prefilter_by_keys(uneven, keys_df, "key")
        assert rows(filtered_df) == rows(
            uneven.filter("key = '7'")
        ) and "SortMergeJoin" not in physical_plan(filtered_df)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert rows(skew.prefilter_by_keys(uneven, keys_df, "key")) == rows(
        skew.bloom_filter_by_keys(uneven, keys_df, "key")
    )
    monkeypatch.setattr(skew, "_SIEVE_WORDS", 0)
    assert skew.prefilter_by_keys(uneven, keys_df, "key") is uneven


@pytest.mark.parametrize(("words", "most_others"), [(1 << 20, 0.015), (100, 0.35)])
def test_bloom_filter_has_no_false_negatives_and_does_not_shuffle_table(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    df = spark.range(40_000).selectExpr(
        "nullif('k' || id, 'k0') AS key", "id % 20 = 0 AS wanted"
    )
    keys_df = spark.range(2_000).selectExpr("nullif('k' || 20 * id, 'k0') AS key")
    with settings(spark, LARGE_TABLE_CONF):
        filtered_df = skew.bloom_filter_by_keys(df, keys_df, "key")
        assert "SortMergeJoin" not in physical_plan(filtered_df)
        counts = Counter(is_match for (is_match,) in rows(filtered_df, "wanted"))
    assert counts[True] == 2_000 and counts[False] < most_others * 38_000


@pytest.mark.parametrize(
    ("name", "log_scans", "people_scans"),
    [
        ("create_credit_requests", 2, 2),
        ("resume_batch_load", 1, 3),
        ("next_load_requests", 1, 3),
    ],
)
def test_load_queries_have_expected_scan_counts(
    spark, data_dir, written_plans, name, log_scans, people_scans
):
    with settings(spark, FULL_PATHS_CONF):
        plans = physical_plan(QUERIES[name](spark, data_dir)) + "".join(written_plans)
    assert (plans.count("load_log.parquet"), plans.count("site_people.parquet")) == (
        log_scans,
        people_scans,
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    with settings(spark, FULL_PATHS_CONF):
        plan = physical_plan(QUERIES["find_files_by_name"](spark, data_dir))
    assert "EqualTo(kind,file_search)" in plan
    assert "struct<id:string,filename:string,uri:struct<url:string>>" in plan
