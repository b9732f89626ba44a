"""Find spelling variants of names that likely refer to the same person."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.text import words
from songshelf.operators.load.authorities import find_new_people
from songshelf.operators.load.reconciling import select_person_ids
from songshelf.operators.skew import lookup_join, match_all
from songshelf.sources.scratch import materialize


def name_key(title: Column) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its words, so ``Fenn, Adé`` matches ``ade fenn``."""

    # Spark has no Unicode normalization. The UDF is defined locally so it is serialized by value for the executors.
    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        from pyarrow import compute

        return compute.utf8_normalize(texts, form="NFD")

    return F.array_join(
        F.sort_array(words(F.regexp_replace(decompose(title), r"\p{M}", ""))), " "
    )


def group_name_variants(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Return people who share a ``name_key``. ``preferred_id`` is the most credited record, or the oldest on a tie."""
    credit_counts = credits.groupBy(F.col("field_name").alias("person_id")).agg(
        F.count("*").alias("credit_count")
    )
    keyed_people = people.select(
        F.col("id").alias("person_id"),
        "nid",
        "title",
        name_key(F.col("title")).alias("name_key"),
    )
    people_with_counts = materialize(
        keyed_people.join(credit_counts, "person_id", "left").fillna(0, "credit_count")
    ).filter("name_key != ''")
    groups = people_with_counts.groupBy("name_key").agg(
        F.count("*").alias("group_size"),
        F.min_by(
            "person_id", F.struct(-F.col("credit_count"), "nid", "person_id")
        ).alias("preferred_id"),
    )
    members = lookup_join(
        people_with_counts, groups.filter(F.col("group_size") > 1), "name_key", "inner"
    )
    return members.select(
        "person_id", "title", "name_key", "group_size", "credit_count", "preferred_id"
    )


def find_fuzzy_matches(sheet: DataFrame, people: DataFrame) -> DataFrame:
    """Match each sheet name missing from the authority table to all people within edit distance 1, ignoring case.

    Two such names are equal after deleting at most one character from each. Joining on these deletion variants
    finds every matching pair without a cross join.
    """
    new_names = find_new_people(sheet, people).select(
        F.col("title").alias("new_title"), F.lower("title").alias("typed")
    )
    existing_people = select_person_ids(people).withColumn("spelling", F.lower("title"))
    new_names = materialize(new_names)
    spellings = materialize(existing_people.select("spelling").distinct())
    variants = _hash_deletion_variants(new_names, "typed"), _hash_deletion_variants(
        spellings, "spelling"
    )
    pairs = (
        match_all(*variants, "deletion", spread_by="spelling_key")
        .drop("deletion")
        .distinct()
    )
    for names, column in ((new_names, "typed"), (spellings, "spelling")):
        pairs = lookup_join(
            pairs,
            names.withColumn(f"{column}_key", F.xxhash64(column)),
            f"{column}_key",
            "inner",
        )
    verified_pairs = (
        pairs.select(
            "new_title",
            "spelling",
            F.levenshtein("typed", "spelling", 1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )
    matches = match_all(
        verified_pairs, existing_people, "spelling", spread_by="person_id"
    )
    return matches.select(
        "new_title", "person_id", F.col("title").alias("existing_title"), "distance"
    )


def _hash_deletion_variants(names: DataFrame, column: str) -> DataFrame:
    """Pair each name's hash with every distinct ``deletion``: the name's hash with at most one character removed."""
    positions = F.sequence(F.lit(1), F.length(column) + 1)
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(column, F.lit(""), pos, F.lit(1)))
    )
    return names.select(
        F.xxhash64(column).alias(f"{column}_key"),
        F.explode(F.array_distinct(hashes)).alias("deletion"),
    )
