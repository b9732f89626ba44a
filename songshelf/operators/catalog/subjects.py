"""Subject hierarchy rollups and co-occurrence statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.operators.catalog.links import (
    get_item_subjects,
    listed,
    select_subject_terms,
)
from songshelf.operators.graphs import shortest_paths
from songshelf.operators.overlaps import find_frequent_pairs, build_weighted_groups
from songshelf.operators.skew import lookup_join
from songshelf.site import SUBJECT_VOCABULARY


def roll_up_subject_tree(terms: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each subject's descendant count, subtree depth, direct item count and distinct subtree item count."""
    subjects = select_subject_terms(terms).withColumnRenamed("subject_id", "term_id")
    parent_links = terms.filter(F.col("taxonomy") == SUBJECT_VOCABULARY).select(
        F.explode("parent").alias("src"), F.col("id").alias("dst")
    )
    edges = lookup_join(
        parent_links, subjects.select(F.col("term_id").alias("src")), "src", "left_semi"
    )
    descendants = shortest_paths(edges).withColumnsRenamed(
        {"src": "term_id", "dst": "subject_id"}
    )
    subtree_stats = descendants.groupBy("term_id").agg(
        F.count("*").alias("descendant_count"), F.max("steps").alias("depth_below")
    )

    self_paths = subjects.select(
        "term_id", F.col("term_id").alias("subject_id"), F.lit(0).alias("steps")
    )
    item_counts = (
        lookup_join(
            listed(items, "field_subjects", "subject_id"),
            descendants.unionByName(self_paths),
            "subject_id",
            "inner",
        )
        .groupBy("term_id")
        .agg(
            F.count_if(F.col("steps") == 0).alias("direct_items"),
            F.count_distinct("item_id").alias("total_items"),
        )
    )
    return (
        subjects.join(subtree_stats, "term_id", "left")
        .join(item_counts, "term_id", "left")
        .fillna(0)
    )


def compute_cooccurrence(
    items: DataFrame, terms: DataFrame, min_items: int = 3
) -> DataFrame:
    """Compute confidence and lift, in both directions, for subject pairs shared by at least ``min_items`` items."""
    subject_sets = build_weighted_groups(
        get_item_subjects(items, terms), "item_id", "subject_id"
    )
    item_counts = (
        subject_sets.rows.select(F.explode("members").alias("id"), "weight")
        .groupBy("id")
        .agg(F.sum("weight"))
    )
    left_id = F.col("member")
    right_id = F.col("partner")
    directed_pairs = F.array(
        record(subject_id=left_id, other_id=right_id),
        record(subject_id=right_id, other_id=left_id),
    )
    rules = find_frequent_pairs(subject_sets, min_items).select(
        F.inline(directed_pairs), F.col("weight").alias("pair_count")
    )
    rules = lookup_join(
        rules, item_counts.toDF("subject_id", "subject_items"), "subject_id", "inner"
    )
    rules = lookup_join(
        rules, item_counts.toDF("other_id", "other_items"), "other_id", "inner"
    )
    confidence = F.col("pair_count") / F.col("subject_items")
    lift = confidence * subject_sets.total_weight / F.col("other_items")
    return rules.select(
        "subject_id",
        "other_id",
        "pair_count",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
