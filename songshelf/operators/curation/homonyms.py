"""Disambiguate credits whose name is shared by several people.

Each person's profile is built from the features of the cataloged items that credit them: periods, publishers and
collaborators. A candidate's score is the log-likelihood ratio of the new item's features under their profile versus
the whole catalog, plus a log prior based on how many items they have published.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.links import valid_year_or_null
from songshelf.functions.lists import split_non_empty, join_cell, null_to_empty_array
from songshelf.functions.text import trim
from songshelf.operators.catalog.links import get_item_credits
from songshelf.operators.curation.holdout import held_out
from songshelf.operators.load.reconciling import select_person_ids
from songshelf.operators.reshape import union_by_name
from songshelf.operators.sheet.indexing import build_person_postings
from songshelf.operators.skew import lookup_join, match_all, top_n_per_key
from songshelf.sources.scratch import materialize

DECIDED, UNSURE = "decided", "unsure"

# A credit is decided if matching features make its best candidate at least five times as likely as the runner-up.
DECIDING_MARGIN = log(5)
_PERIOD_YEARS = 5
# Items with more features than this are probed for the required ones, instead of joining all of them to every credit.
_FEW_TRAITS = 64
_CREDITS_PER_TASK = 100
# Mixture weight of a person's profile; the remainder follows the catalog-wide distribution.
_PROFILE_SHARE = 0.8
# An item's features are highly correlated, so each is down-weighted.
_TRAIT_WEIGHT = 1 / 3
_MENTION = ["item_id", "title"]
_TRAIT = ["trait", "sort"]
_EXACT = "decimal(18, 9)"


def split_credits(
    sheet: DataFrame,
    people: DataFrame,
    credits: DataFrame,
    items: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Return the most likely ``person_id`` for each item, role and ambiguous name in the sheet.

    ``evidence`` lists the feature types that support the match, and ``margin`` is its log odds against the
    runner-up. ``status`` is decided, or unsure if a cataloger should review it.
    """
    parsed_sheet = sheet.withColumn(
        "year", trim("field_publish_date_year").try_cast("double")
    ).withColumns(
        {
            "year": valid_year_or_null("year").cast("int"),
            "publishers": split_non_empty("field_publisher"),
        }
    )
    mentions = build_person_postings(
        parsed_sheet, keep=["year", "publishers"]
    ).withColumnRenamed("file_identifier", "item_id")
    choices = select_best_candidates(
        mentions, get_cataloged_credits(items, credits, people, terms), people
    )
    matched_credits = lookup_join(
        mentions.select(*_MENTION, "role").distinct(), choices, _MENTION, "inner"
    )
    return matched_credits.select(
        F.col("item_id").alias("file_identifier"),
        "role",
        "title",
        "person_id",
        "candidate_count",
        "evidence",
        "margin",
        "status",
    )


def filter_disambiguated_credits(
    credit_rows: DataFrame, choices: DataFrame
) -> DataFrame:
    """Drop a load's credits for candidates that ``split_credits`` rejected. Unsure names keep all candidates."""
    join_keys = ["file_identifier", "role", "title"]
    decided = choices.filter(F.col("status") == DECIDED).select(
        *join_keys, F.col("person_id").alias("chosen")
    )
    filtered = lookup_join(credit_rows, decided, join_keys).filter(
        F.col("chosen").isNull() | (F.col("chosen") == F.col("person_id"))
    )
    return filtered.select(credit_rows.columns)


def evaluate(
    people: DataFrame, credits: DataFrame, items: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute ``accuracy`` per status on held-out credits with person ids removed, and a random-guess baseline."""
    known_credits = get_cataloged_credits(items, credits, people, terms)
    test_credits = known_credits.filter(held_out())
    choices = select_best_candidates(
        test_credits.drop("person_id"), known_credits.filter(~held_out()), people
    )
    labeled_choices = test_credits.select(
        *_MENTION, F.col("person_id").alias("meant")
    ).join(choices, _MENTION)
    return labeled_choices.groupBy("status").agg(
        F.count("*").alias("credit_count"),
        F.avg((F.col("person_id") == F.col("meant")).cast("int")).alias("accuracy"),
        F.avg(1 / F.col("candidate_count")).alias("guessing_accuracy"),
    )


def get_cataloged_credits(
    items: DataFrame, credits: DataFrame, people: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return one row per item and credited person, with their ``title`` and the item's ``year`` and ``publishers``."""
    item_credits = get_item_credits(
        items, credits, valid_year_or_null().alias("year"), "field_publisher"
    )
    publishers = terms.select(
        F.col("id").alias("field_publisher"), F.array("name").alias("publishers")
    )
    enriched = lookup_join(
        lookup_join(item_credits, select_person_ids(people), "person_id", "inner"),
        publishers,
        "field_publisher",
    )
    return materialize(
        enriched.select(*_MENTION, "person_id", "year", "publishers").distinct()
    )


def select_best_candidates(
    mentions: DataFrame, known_credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Select the most likely person per ambiguous mention (``item_id``, ``title``), based on ``known_credits``."""
    candidates = materialize(_candidates(mentions, known_credits, people))
    person = F.struct("items", "person_id")
    names = candidates.groupBy("title").agg(
        F.count("*").alias("candidate_count"),
        F.array(F.min(person), F.max(person)).alias("least_and_most_credited"),
    )
    new_features = _extract_item_features(mentions)
    known_features = materialize(_extract_item_features(known_credits))
    ambiguous_mentions = lookup_join(
        mentions.select(*_MENTION).distinct(),
        names.select("title"),
        "title",
        "left_semi",
    )
    ambiguous_mentions = materialize(
        _with_feature_count(ambiguous_mentions, new_features)
    )
    seen_features = lookup_join(
        new_features, known_features.select(*_TRAIT).distinct(), _TRAIT, "left_semi"
    )
    features = match_all(
        seen_features,
        ambiguous_mentions,
        "item_id",
        spread_by="title",
        part_rows=_CREDITS_PER_TASK,
    )
    features = materialize(
        features.filter(
            (F.col("sort") != "partner") | (F.col("trait") != F.col("title"))
        )
    )
    profiles = _build_candidate_profiles(
        known_credits,
        known_features,
        candidates,
        features.select("title", *_TRAIT).distinct(),
    )
    scores = _score_candidates(
        ambiguous_mentions, features, materialize(profiles), names
    )
    best = (
        top_n_per_key(scores, _MENTION, [F.desc("score"), "person_id"], 2)
        .groupBy(*_MENTION)
        .agg(
            F.min_by(F.struct("person_id", "evidence"), "place").alias("best"),
            (F.max("score") - F.min("score")).alias("margin"),
        )
    )
    status = F.when(
        (F.col("best.evidence") != "") & (F.col("margin") >= DECIDING_MARGIN), DECIDED
    ).otherwise(UNSURE)
    return lookup_join(best, names, "title").select(
        *_MENTION, "best.*", "candidate_count", "margin", status.alias("status")
    )


def _candidates(
    mentions: DataFrame, known_credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the people who share a mentioned name, with their item count in ``items``."""
    person_names = select_person_ids(people)
    ambiguous_names = (
        person_names.groupBy("title")
        .count()
        .filter(F.col("count") > 1)
        .join(mentions.select("title").distinct(), "title")
    )
    item_counts = known_credits.groupBy("person_id").agg(F.count("*").alias("items"))
    return (
        lookup_join(person_names, ambiguous_names, "title", "left_semi")
        .join(item_counts, "person_id", "left")
        .fillna(0, "items")
    )


def _score_candidates(
    mentions: DataFrame, features: DataFrame, profiles: DataFrame, names: DataFrame
) -> DataFrame:
    """Compute ``score`` and ``evidence`` for every candidate who could rank first for a mention.

    These are the candidates with a matching feature, the most credited one and the least credited one. If the least
    credited has no profile, features that match no other profile count in their favor.
    """
    feature_matches = match_all(
        features, profiles, ["title", *_TRAIT], spread_by="person_id"
    )
    cold_start_weight = (
        (F.col("trait_count") - 1) * _TRAIT_WEIGHT * -log(1 - _PROFILE_SHARE)
    )
    fallback_candidates = (
        lookup_join(mentions.withColumn("surprise", cold_start_weight), names, "title")
        .select(*_MENTION, "surprise", F.inline("least_and_most_credited"))
        .withColumn(
            "weight", F.when(F.col("items") == 0, F.col("surprise")).otherwise(0)
        )
    )
    per_candidate = union_by_name([feature_matches, fallback_candidates]).groupBy(
        *_MENTION, "person_id", "items"
    )
    return per_candidate.agg(
        (F.sum(F.col("weight").cast(_EXACT)) + F.log1p("items")).alias("score"),
        join_cell(F.sort_array(F.collect_set("sort"))).alias("evidence"),
    )


def _extract_item_features(credits: DataFrame) -> DataFrame:
    """Extract each item's distinct features as strings: the periods around its year, publishers and credited names."""

    def build_publisher_feature(name: Column) -> Column:
        return record(sort="publisher", trait=F.lower(trim(name)))

    period = F.floor(F.col("year") / _PERIOD_YEARS)
    base_features = F.array(
        *(
            record(sort="period", trait=(period + offset).cast("string"))
            for offset in (-1, 0, 1)
        ),
        record(sort="partner", trait=F.col("title")),
    )
    features = F.concat(
        base_features,
        null_to_empty_array(F.transform("publishers", build_publisher_feature)),
    )
    return (
        credits.select("item_id", F.inline(features))
        .filter(F.col("trait") != "")
        .distinct()
    )


def _with_feature_count(credits: DataFrame, item_features: DataFrame) -> DataFrame:
    return lookup_join(
        credits,
        item_features.groupBy("item_id").agg(F.count("*").alias("trait_count")),
        "item_id",
    )


def _build_candidate_profiles(
    known_credits: DataFrame,
    item_features: DataFrame,
    candidates: DataFrame,
    wanted: DataFrame,
) -> DataFrame:
    """Compute the ``weight`` per candidate and feature, limited to the (name, feature) pairs in ``wanted``."""
    catalog_size = known_credits.select("item_id").distinct().count()
    base_rates = item_features.groupBy(*_TRAIT).agg(
        (F.count("*") / max(catalog_size, 1)).alias("commonness")
    )
    credits = lookup_join(
        known_credits.select("item_id", "person_id"), candidates, "person_id", "inner"
    )
    credits = materialize(_with_feature_count(credits, item_features))
    is_small_item = F.col("trait_count") <= _FEW_TRAITS
    small_item_matches = lookup_join(
        lookup_join(credits.filter(is_small_item), item_features, "item_id", "inner"),
        wanted,
        wanted.columns,
        "left_semi",
    )
    probes = match_all(
        wanted, credits.filter(~is_small_item), "title", spread_by="item_id"
    )
    large_item_matches = lookup_join(
        probes, item_features, item_features.columns, "left_semi"
    )
    feature_counts = (
        small_item_matches.unionByName(large_item_matches)
        .groupBy("person_id", "title", "items", *_TRAIT)
        .count()
    )
    odds = (
        _PROFILE_SHARE
        * F.col("count")
        / F.col("items")
        / ((1 - _PROFILE_SHARE) * F.col("commonness"))
    )
    weight = (_TRAIT_WEIGHT * F.log1p(odds)).alias("weight")
    return lookup_join(feature_counts, base_rates, _TRAIT, "inner").select(
        "title", *_TRAIT, "person_id", "items", weight
    )
