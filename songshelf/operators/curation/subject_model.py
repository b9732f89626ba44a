"""Suggest subjects from the words in an item's title and first lines.

The model is a table of ``word``, ``subject_id`` and ``weight``, where the weight is how much the word increases the
subject's probability. An item's score for a subject is the sum of its words' weights. Rows with a null word hold the
most common subjects, used as fallbacks when the words yield too few suggestions. Weights are integers, so their sums
do not depend on partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.lists import collect_in_order, join_cell
from songshelf.functions.text import words
from songshelf.operators.catalog.links import get_item_subjects, select_subject_terms
from songshelf.operators.curation.holdout import TEST, TRAIN, held_out, assign_split
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import flag_matches, lookup_join
from songshelf.sources.scratch import materialize

PLACES = 3
TEXT_FIELDS = ("field_full_title", "field_first_line", "field_first_line_of_chorus")
UNTAGGED = "untagged"
_WEIGHT_UNIT = 1_000_000


def train(
    items: DataFrame, terms: DataFrame, min_gain: float = 0.03, smoothing: float = 3.0
) -> DataFrame:
    """Train the model on tagged items outside the holdout set.

    ``smoothing`` is a pseudocount of items with the word but not the subject, which down-weights rare words. Gains
    below ``min_gain`` are dropped as noise, which also stops a common word from contributing to every subject.
    """
    item_subjects = get_item_subjects(items.filter(~held_out("id")), terms)
    labels = item_subjects.groupBy("item_id").agg(
        F.collect_list("subject_id").alias("subjects")
    )
    tokenized = items.select(F.col("id").alias("item_id"), _words().alias("words"))
    examples = materialize(tokenized.join(labels, "item_id").drop("item_id"))

    word_labels = examples.select(F.explode("words").alias("word"), "subjects")
    word_counts = word_labels.groupBy("word").agg(F.count("*").alias("word_items"))
    subject_counts = (
        examples.select(F.explode("subjects").alias("subject_id"))
        .groupBy("subject_id")
        .agg(F.count("*").alias("subject_items"))
    )
    cooccurrences = (
        word_labels.select("word", F.explode("subjects").alias("subject_id"))
        .groupBy("word", "subject_id")
        .count()
    )
    expected_count = F.col("word_items") * (
        F.col("subject_items") / max(examples.count(), 1)
    )
    gain = (F.col("count") - expected_count) / (F.col("word_items") + smoothing)
    word_weights = (
        lookup_join(
            lookup_join(cooccurrences, word_counts, "word"),
            subject_counts,
            "subject_id",
        )
        .filter(gain >= min_gain)
        .select(
            "word", "subject_id", (gain * _WEIGHT_UNIT).cast("bigint").alias("weight")
        )
    )
    top_subjects = subject_counts.orderBy(F.desc("subject_items"), "subject_id").limit(
        PLACES
    )
    return union_by_name(
        [word_weights, top_subjects.withColumnRenamed("subject_items", "weight")]
    )


def suggest(items: DataFrame, model: DataFrame, *keep: str) -> DataFrame:
    """Return the top three subjects per item as ``item_id``, ``place``, the ``keep`` columns and ``subject_id``."""
    item_columns = [F.col("id").alias("item_id"), *keep]
    word_weights = lookup_join(
        items.select(*item_columns, F.explode(_words()).alias("word")),
        model,
        "word",
        "inner",
    )
    top_subjects = [
        record(subject_id=row.subject_id, uses=row.weight)
        for row in _get_most_common_subjects(model).take(PLACES)
    ]
    fallbacks = F.array(*top_subjects).cast(
        "array<struct<subject_id: string, uses: bigint>>"
    )
    scores = (
        union_by_name([word_weights, items.select(*item_columns, F.inline(fallbacks))])
        .groupBy("item_id", *keep, "subject_id")
        .agg(F.sum("weight").alias("weight"), F.max("uses").alias("uses"))
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("weight"), F.desc("uses"), "subject_id"
    )
    ranked = scores.select(
        "item_id", F.row_number().over(rank_window).alias("place"), *keep, "subject_id"
    )
    return ranked.filter(F.col("place") <= PLACES)


def suggest_for_catalog(
    items: DataFrame, terms: DataFrame, model: DataFrame | None = None
) -> DataFrame:
    """Suggest subjects for held-out and untagged items, with their ``split``. Train a model if none is given."""
    if model is None:
        model = materialize(train(items, terms))
    tagged = (
        get_item_subjects(items, terms)
        .select("item_id", F.lit(True).alias("tagged"))
        .distinct()
    )
    splits = (
        items.withColumn("item_id", F.col("id"))
        .join(tagged, "item_id", "left")
        .select("id", *TEXT_FIELDS, assign_split(F.col("tagged").isNotNull(), UNTAGGED))
    )
    return suggest(splits.filter(F.col("split") != TRAIN), model, "split")


def to_tagging_list(suggestions: DataFrame, terms: DataFrame) -> DataFrame:
    """Convert suggestions to a bulk tagging list of ``item_id`` and ``subjects``, with names in rank order."""
    named_suggestions = lookup_join(
        suggestions, select_subject_terms(terms), "subject_id", "inner"
    )
    return named_suggestions.groupBy("item_id").agg(
        join_cell(collect_in_order(F.col("name"), "place")).alias("subjects")
    )


def evaluate(
    suggestions: DataFrame, items: DataFrame, terms: DataFrame, model: DataFrame
) -> DataFrame:
    """Compute the test-set hit rate of the model and of a baseline that always suggests the most common subjects."""
    predictions = suggestions.filter(F.col("split") == TEST).select(
        "item_id", "subject_id"
    )
    labels = flag_matches(
        get_item_subjects(items.filter(held_out("id")), terms), predictions, "hit"
    )
    per_item = (
        flag_matches(
            labels,
            _get_most_common_subjects(model).select("subject_id"),
            "baseline_hit",
        )
        .groupBy("item_id")
        .agg(
            F.bool_or("hit").alias("hit"),
            F.bool_or("baseline_hit").alias("baseline_hit"),
        )
    )
    rates = (
        F.avg(F.col(name).cast("int")).alias(f"{name}_rate")
        for name in ("hit", "baseline_hit")
    )
    return per_item.agg(F.count("*").alias("test_items"), *rates)


def _words() -> Column:
    return F.array_distinct(words(*TEXT_FIELDS))


def _get_most_common_subjects(model: DataFrame) -> DataFrame:
    return model.filter(F.col("word").isNull())
