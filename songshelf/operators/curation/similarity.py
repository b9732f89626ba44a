"""Find near-duplicate items with an exact Jaccard similarity join that uses prefix filtering.

Words are sorted by ascending frequency. If two sets share at least ``s`` words, their ``k`` rarest shared words lie
within the first ``size - s + k`` words of each (Xiao et al., 2008; Wang, Li and Feng, 2012). Each set emits the
``k``-word combinations of that prefix as signatures, and only sets with a common signature are compared in full.
There are no false negatives, and frequent words such as "the" do not generate candidate pairs.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.text import words
from songshelf.operators.skew import lookup_join, match_all
from songshelf.sources.scratch import materialize

# k depends on the size of a pair's smaller set: 3 up to the first limit, 2 up to the second, then 1. Longer
# combinations are more selective, but a large set would generate too many of them.
_SIZE_LIMITS = (32, 256)


def find_similar_items(
    items: DataFrame, threshold: float = 0.8, min_words: int = 6
) -> DataFrame:
    """Return item pairs, lower id first, whose title and first line have a ``similarity`` of at least ``threshold``.

    Identical word sets are deduplicated before comparison and expanded to item pairs only in the result.
    """
    if not 0 < threshold <= 1 or min_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and min_words at least 1"
        )
    word_set = F.sort_array(
        F.array_distinct(words("field_full_title", "field_first_line"))
    )
    set_id = F.unhex(F.md5(F.array_join("words", " ")))
    tokenized = items.select("id", word_set.alias("words")).withColumn("set_id", set_id)
    tokenized = materialize(tokenized).filter(F.size("words") >= min_words)

    sets = tokenized.groupBy("set_id", "words").agg(F.count("*").alias("copies"))
    sets = materialize(_sort_words_by_frequency(sets))
    exact_matches = sets.filter(F.col("copies") > 1).select(
        "set_id", F.col("set_id").alias("other_set"), F.lit(1.0).alias("similarity")
    )
    set_pairs = _find_similar_sets(
        sets, Fraction(threshold).limit_denominator(10_000), min_words
    ).unionByName(exact_matches)

    members = tokenized.select("set_id", "id")
    left_items = lookup_join(members, set_pairs, "set_id", "inner")
    pairs = match_all(
        left_items, members.toDF("other_set", "other"), "other_set", spread_by="other"
    )
    return pairs.filter(
        (F.col("set_id") != F.col("other_set")) | (F.col("id") < F.col("other"))
    ).select(
        F.least("id", "other").alias("item_id"),
        F.greatest("id", "other").alias("other_id"),
        "similarity",
    )


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    occurrences = sets.select("set_id", "copies", F.explode("words").alias("word"))
    return (
        lookup_join(occurrences, occurrences.groupBy("word").count(), "word", "inner")
        .groupBy("set_id", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )


def _find_similar_sets(
    sets: DataFrame, threshold: Fraction, min_words: int
) -> DataFrame:
    size = F.size("words").cast("bigint")
    max_length = min(len(_SIZE_LIMITS) + 1, ceil(threshold * min_words))
    # Minimum overlap with a similar set that is at least as large, and with one that is at most as large.
    min_overlap_larger = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    min_overlap_smaller = _ceil_fraction(size, threshold)
    smaller_signatures = _hash_combinations(sets, min_overlap_larger, size, max_length)
    larger_signatures = _hash_combinations(
        sets, min_overlap_smaller, min_overlap_smaller, max_length
    ).toDF("other_set", "other_size", "combination")

    is_ordered_pair = F.struct("size", "set_id") < F.struct("other_size", "other_set")
    candidates = (
        match_all(
            larger_signatures, smaller_signatures, "combination", spread_by="set_id"
        )
        .filter(
            is_ordered_pair
            & (F.col("size") >= _ceil_fraction(F.col("other_size"), threshold))
        )
        .select("set_id", "other_set")
        .distinct()
    )
    set_words = sets.select("set_id", "words")
    pairs = lookup_join(
        lookup_join(candidates, set_words, "set_id"),
        set_words.toDF("other_set", "other_words"),
        "other_set",
    )
    intersection_size = F.size(F.array_intersect("words", "other_words"))
    union_size = size + F.size("other_words") - intersection_size
    return pairs.filter(
        intersection_size >= _ceil_fraction(union_size, threshold)
    ).select(
        "set_id", "other_set", (intersection_size / union_size).alias("similarity")
    )


def _hash_combinations(
    sets: DataFrame, min_overlap: Column, min_size: Column, max_length: int
) -> DataFrame:
    """Hash each set's prefix combinations, for pairs whose smaller set ranges from ``min_size`` to this set's size."""

    def get_signature_length(size: Column) -> Column:
        return F.least(
            F.lit(max_length),
            1 + sum((size <= limit).cast("int") for limit in _SIZE_LIMITS),
        )

    size = F.size("words")
    signatures = sets.select(
        "set_id",
        size.cast("bigint").alias("size"),
        "words",
        (size - min_overlap).cast("int").alias("unshared"),
        F.explode(
            F.sequence(get_signature_length(size), get_signature_length(min_size))
        ).alias("length"),
        F.lit(-1).alias("place"),
        F.lit(0).cast("bigint").alias("combination"),
    )
    for depth in range(max_length):
        positions = F.when(
            F.col("length") > depth,
            F.sequence(F.col("place") + 1, F.col("unshared") + depth),
        )
        signatures = signatures.withColumn("place", F.explode_outer(positions))
        signatures = signatures.withColumn(
            "combination", F.xxhash64("combination", F.get("words", "place"))
        )
    return signatures.select("set_id", "size", "combination")


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using integer arithmetic only."""
    return F.call_function(
        "div",
        count * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )
