"""Estimate the year of undated items from the features they share with dated items.

Each feature, such as a publisher or a credited person, has a mean year and a variance in the training set. An
estimate is the weighted mean over an item's features. The lower a feature's variance relative to the whole
catalog's, the higher its weight: a composer active for ten years dominates, while the word "the" has no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.links import non_deleted_ids, valid_year_or_null
from songshelf.functions.text import trim, words
from songshelf.operators.catalog.links import get_item_credits
from songshelf.operators.curation.holdout import TEST, TRAIN, assign_split
from songshelf.operators.skew import lookup_join
from songshelf.site import MISSING
from songshelf.sources.scratch import materialize

UNDATED = "undated"

# Prior strength, as a pseudo-count of items, for shrinking a feature's variance toward the mean for its feature type.
_PRIOR_ITEMS = 2
# Sum weights as exact decimals so that estimates do not depend on partitioning.
_DECIMAL_TYPE = "decimal(28, 6)"


def with_split(items: DataFrame) -> DataFrame:
    """Add ``item_id``, ``year`` (null if implausible) and ``split`` (train, test or undated)."""
    items_with_year = items.withColumns(
        {"item_id": F.col("id"), "year": valid_year_or_null()}
    )
    return items_with_year.select("*", assign_split(F.col("year").isNotNull(), UNDATED))


def estimate_years(items: DataFrame, credits: DataFrame) -> DataFrame:
    """Predict ``estimated_year`` for test and undated items. Items with no known features get the training mean."""
    items = with_split(items)
    is_train = F.col("split") == TRAIN
    overall_stats = items.filter(is_train).agg(*_moments()).first()
    if not overall_stats.items and not items.isEmpty():
        raise ValueError(
            "No dated item is left to learn from, so no year can be estimated."
        )
    overall_variance = (overall_stats.squares or 0) / max(overall_stats.items, 1)

    features = materialize(_extract_features(items, credits))
    model = _compute_feature_weights(
        materialize(features.filter(is_train).groupBy("clue", "sort").agg(*_moments())),
        overall_variance,
    )
    weighted_offset = F.col("weight") * (F.col("mean") - F.lit(overall_stats.mean))
    item_offsets = (
        lookup_join(
            features.filter(~is_train).drop("year"), model, ["clue", "sort"], "inner"
        )
        .groupBy("item_id")
        .agg(
            (
                F.sum(weighted_offset.cast(_DECIMAL_TYPE))
                / (F.sum(F.col("weight").cast(_DECIMAL_TYPE)) + 1)
            ).alias("shift")
        )
    )
    year = F.round(
        F.lit(overall_stats.mean)
        + F.coalesce(F.col("shift").cast("double"), F.lit(0.0))
    ).cast("int")
    items_to_score = (
        items.filter(~is_train)
        .select("item_id", "split")
        .join(item_offsets, "item_id", "left")
    )
    return items_to_score.select("item_id", "split", year.alias("estimated_year"))


def evaluate(estimates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a baseline that predicts the training median."""
    items = with_split(items)
    median = items.filter(F.col("split") == TRAIN).agg(F.median("year")).first()[0]
    test_estimates = estimates.filter(F.col("split") == TEST).join(
        items.select("item_id", "year"), "item_id"
    )
    return test_estimates.agg(
        F.count("*").alias("test_items"),
        F.avg(F.abs(F.col("year") - F.col("estimated_year"))).alias("model_error"),
        F.avg(F.abs(F.col("year") - F.lit(median))).alias("median_error"),
    )


def _extract_features(items: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per item, feature type (``sort``) and distinct feature value (``clue``)."""
    features_by_type = {
        "publisher": non_deleted_ids(F.array("field_publisher")),
        "subject": non_deleted_ids(F.col("field_subjects")),
        "instrument": non_deleted_ids(F.col("field_instrumentation_metadata")),
        "place": F.array_compact(F.array(F.lower(trim("field_publish_location")))),
        "word": F.array_distinct(words("field_full_title")),
    }
    item_columns = ["item_id", "split", "year"]
    item_features = items.select(
        *item_columns,
        F.inline(
            F.array(
                *(
                    record(sort=feature_type, clues=values)
                    for feature_type, values in features_by_type.items()
                )
            )
        )
    )
    people = get_item_credits(items, credits, "split", "year").filter(
        F.col("person_id") != MISSING
    )
    return item_features.select(
        *item_columns, "sort", F.explode("clues").alias("clue")
    ).unionByName(
        people.select(
            *item_columns,
            F.lit("person").alias("sort"),
            F.col("person_id").alias("clue")
        ).distinct()
    )


def _moments() -> list[Column]:
    """Aggregate the count (``items``), ``mean`` year and sum of squared deviations (``squares``) via exact integer sums."""
    year = F.col("year").cast("bigint")
    count, total = F.count("*"), F.sum(year)
    mean = F.try_divide(total, count)
    return [
        count.alias("items"),
        mean.alias("mean"),
        F.abs(F.sum(year * year) - total * mean).alias("squares"),
    ]


def _compute_feature_weights(moments: DataFrame, overall_variance: float) -> DataFrame:
    count = F.col("items")
    sum_of_squares = F.col("squares")
    priors_by_type = (
        moments.filter(count > 1)
        .groupBy("sort")
        .agg(
            (
                (
                    F.sum((sum_of_squares / (count - 1)).cast(_DECIMAL_TYPE))
                    + overall_variance
                )
                / (F.count("*") + 1)
            ).alias("usual")
        )
    )
    prior = F.coalesce("usual", F.lit(overall_variance))
    variance = (
        (sum_of_squares + _PRIOR_ITEMS * prior)
        / (count - 1 + _PRIOR_ITEMS)
        * (1 + 1 / count)
    )
    precision_gain = overall_variance / (variance + 1) - 1
    informative_features = lookup_join(moments, priors_by_type, "sort").filter(
        precision_gain > 0
    )
    return informative_features.select(
        "clue", "sort", "mean", (precision_gain * precision_gain).alias("weight")
    )
