"""Exact co-occurrence of members in weighted groups, such as the subjects or the people of items.

Only small groups are exploded into member pairs, which bounds the number of rows per member. Large groups never are.
Members of the same set of large groups form a membership class (the ``circle`` column). A class's largest group is
counted by its size alone, and two classes are compared only where that can change the result.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songshelf.operators.skew import lookup_join, match_all
from songshelf.sources.scratch import materialize

SMALL_GROUP = 64
_PAIR = ["member", "partner"]
_CIRCLE_PAIR = ["circle", "partner_circle"]


class WeightedGroups(NamedTuple):
    """Materialized ``rows`` of ``group`` ID, ``members`` and ``weight``, with the total weight and largest group size."""

    rows: DataFrame
    total_weight: int
    largest: int


def build_weighted_groups(
    df: DataFrame, owner_col: str, member_col: str
) -> WeightedGroups:
    """Build one group per distinct member set, weighted by the number of owners that have that set."""
    member_sets = df.groupBy(owner_col).agg(
        F.sort_array(F.collect_set(member_col)).alias("members")
    )
    groups = member_sets.groupBy("members").agg(F.count("*").alias("weight"))
    materialized = materialize(
        groups.withColumn("group", F.monotonically_increasing_id())
    )
    total_weight, max_size = materialized.agg(
        F.sum("weight"), F.max(F.size("members"))
    ).first()
    return WeightedGroups(materialized, total_weight or 0, max_size or 0)


def count_partners(
    groups: WeightedGroups, size_threshold: int = SMALL_GROUP
) -> DataFrame:
    """Count the distinct ``partners`` each ``member`` shares a group with. Members with none are omitted."""
    partners = (
        _get_small_group_pairs(groups, size_threshold)
        .select(*_PAIR)
        .distinct()
        .withColumn("partners", F.lit(1))
    )
    if groups.largest > size_threshold:
        classes, class_groups = _build_membership_classes(groups, size_threshold)
        classified = _with_membership_classes(partners, classes)
        small_only = lookup_join(
            classified,
            _sum_shared_weights(classified, class_groups),
            _CIRCLE_PAIR,
            "left_anti",
        )
        large_counts = lookup_join(
            classes, _count_class_partners(class_groups), "circle"
        ).drop("circle")
        partners = small_only.select(large_counts.columns).union(large_counts)
    return partners.groupBy("member").agg(F.sum("partners").alias("partners"))


def find_frequent_pairs(
    groups: WeightedGroups, min_weight: int, size_threshold: int = SMALL_GROUP
) -> DataFrame:
    """Return pairs (``member`` < ``partner``) whose shared groups have a total ``weight`` of at least ``min_weight``."""
    is_ordered = F.col("member") < F.col("partner")
    is_frequent = F.col("weight") >= min_weight
    pairs = _get_small_group_pairs(groups, size_threshold).filter(is_ordered)
    pairs = pairs.groupBy(*_PAIR).agg(F.sum("weight").alias("weight"))
    if groups.largest <= size_threshold:
        return pairs.filter(is_frequent)

    classes, class_groups = _build_membership_classes(groups, size_threshold)
    classified = _with_membership_classes(pairs, classes)
    candidates = classified.select(*_CIRCLE_PAIR).union(
        _find_candidate_class_pairs(class_groups, min_weight)
    )
    shared_weights = materialize(_sum_shared_weights(candidates, class_groups))
    joined = lookup_join(
        classified, shared_weights.withColumnRenamed("weight", "more"), _CIRCLE_PAIR
    )
    small_pairs = joined.select(
        *_PAIR, (F.col("weight") + F.coalesce("more", F.lit(0))).alias("weight")
    )
    # Expand a class pair into member pairs only if it reaches min_weight, in which case all of them qualify.
    left_members = lookup_join(
        classes, shared_weights.filter(is_frequent), "circle", "inner"
    )
    large_pairs = match_all(
        left_members,
        classes.toDF("partner", "partner_circle"),
        "partner_circle",
        spread_by="partner",
    )
    frequent_pairs = small_pairs.filter(is_frequent).union(
        large_pairs.filter(is_ordered).select(small_pairs.columns)
    )
    return frequent_pairs.groupBy(*_PAIR).agg(F.max("weight").alias("weight"))


def _get_small_group_pairs(groups: WeightedGroups, size_threshold: int) -> DataFrame:
    members = groups.rows.filter(F.size("members") <= size_threshold).withColumn(
        "member", F.explode("members")
    )
    pairs = members.select("member", F.explode("members").alias("partner"), "weight")
    return pairs.filter(F.col("member") != F.col("partner"))


def _build_membership_classes(
    groups: WeightedGroups, size_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return two mappings for the large groups: ``member`` to class (``circle``), and class to its groups.

    A class is identified by two sums of group hashes, which avoids collecting a list for a member of very many groups.
    """
    large = groups.rows.filter(F.size("members") > size_threshold)
    members = large.select(
        "group",
        "weight",
        F.size("members").alias("group_size"),
        F.explode("members").alias("member"),
    )
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "group").cast("decimal(38, 0)"))
        for seed in range(2)
    )
    # Prefix the ID with the group count so that the class with fewer groups sorts first.
    class_id = F.concat_ws(" ", F.format_string("%019d", F.count("*")), *hash_sums)
    classes = materialize(members.groupBy("member").agg(class_id.alias("circle")))
    representatives = classes.groupBy("circle").agg(
        F.min("member").alias("member"), F.count("*").alias("circle_size")
    )
    return classes, materialize(
        lookup_join(members, representatives, "member", "inner").drop("member")
    )


def _count_class_partners(class_groups: DataFrame) -> DataFrame:
    """Count ``partners`` per member of each class: the rest of its largest group (``home``), plus those outside it.

    The set difference between a group and a home group is computed once for all classes with that home group. A subset
    of the home group adds no partners.
    """
    largest = F.max(F.struct("group_size", "group"))
    homes = class_groups.groupBy("circle").agg(
        largest["group"].alias("home"), (largest["group_size"] - 1).alias("partners")
    )
    non_home = (
        lookup_join(class_groups, homes, "circle")
        .filter(F.col("group") != F.col("home"))
        .select("circle", "home", "group")
    )
    other_classes = class_groups.select(
        "group", F.col("circle").alias("other"), F.col("circle_size").alias("partners")
    )
    candidates = match_all(
        non_home.select("home", "group").distinct(),
        other_classes,
        "group",
        spread_by="other",
    )
    in_home = other_classes.select(F.col("group").alias("home"), "other")
    not_in_home = materialize(
        lookup_join(candidates, in_home, in_home.columns, "left_anti")
    )
    additional = match_all(
        non_home, not_in_home, ["home", "group"], spread_by="other"
    ).select("circle", "other", "partners")
    partial_counts = additional.distinct().drop("other").union(homes.drop("home"))
    return partial_counts.groupBy("circle").agg(F.sum("partners").alias("partners"))


def _find_candidate_class_pairs(class_groups: DataFrame, min_weight: int) -> DataFrame:
    """Return a superset of the class pairs whose shared large groups weigh at least ``min_weight`` in total.

    Uses prefix filtering: each class drops its largest groups while their cumulative weight is below ``min_weight``.
    A qualifying pair must still share a remaining group, and a class with too little total weight is dropped entirely.
    """
    running_weight = F.sum("weight").over(
        Window.partitionBy("circle").orderBy(F.desc("group_size"), "group")
    )
    prefixes = (
        class_groups.withColumn("total", running_weight)
        .filter(F.col("total") >= min_weight)
        .select("group", "circle")
    )
    candidates = match_all(
        prefixes,
        prefixes.toDF("group", "partner_circle"),
        "group",
        spread_by="partner_circle",
    )
    return candidates.select(*_CIRCLE_PAIR)


def _sum_shared_weights(pairs: DataFrame, class_groups: DataFrame) -> DataFrame:
    """Sum the ``weight`` of the large groups shared by each class pair. Pairs that share none are omitted."""
    class_pairs = pairs.select(*_CIRCLE_PAIR).dropna().distinct()
    class_pairs = class_pairs.withColumns(
        {"fewer": F.least(*_CIRCLE_PAIR), "more": F.greatest(*_CIRCLE_PAIR)}
    )
    left = class_groups.select(F.col("circle").alias("fewer"), "group", "weight")
    right = class_groups.select(F.col("circle").alias("more"), "group")
    shared_groups = lookup_join(
        lookup_join(class_pairs, left, "fewer", "inner"),
        right,
        right.columns,
        "left_semi",
    )
    return shared_groups.groupBy(*_CIRCLE_PAIR).agg(F.sum("weight").alias("weight"))


def _with_membership_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    return lookup_join(
        lookup_join(pairs, classes, "member"),
        classes.toDF("partner", "partner_circle"),
        "partner",
    )
