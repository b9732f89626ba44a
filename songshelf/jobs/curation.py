"""Jobs that clean up the vocabularies and suggest values for catalogers to review."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from songshelf.operators.catalog import tagging
from songshelf.operators.curation import homonyms, subject_model, year_model
from songshelf.operators.curation import terms as merging
from songshelf.site import ROLE_FIELDS
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import open_site, read_input, read_site, read_terms


def merge_duplicate_terms(
    spark: SparkSession, terms: str, items: str, output: str
) -> None:
    """Merge terms that differ only by case or surrounding whitespace. Writes ``merges.csv`` and both updated tables.

    For tables written by ``store_catalog``, only buckets containing changed records are rewritten.
    """
    term_table, item_table = open_site(spark, terms=terms, items=items)
    merges = materialize(merging.plan_merges(term_table.rows, item_table.rows))
    item_ids = merging.get_changed_item_ids(item_table.rows, merges)
    term_ids = merging.get_changed_term_ids(term_table.rows, merges)
    with publishing(spark, output) as out:
        out.sheet("merges.csv", merges)
        out.edited(
            "site_items.parquet",
            item_table,
            item_ids,
            partial(merging.repoint_items, merges=merges),
        )
        out.edited(
            "site_terms.parquet",
            term_table,
            term_ids,
            partial(merging.remove_merged_terms, merges=merges),
        )


def suggest_subjects(
    spark: SparkSession, items: str, terms: str, output: str, model: str | None = None
) -> None:
    """Suggest subjects for untagged items as ``additions.csv``, a list that ``add_subjects`` can read.

    Also writes ``evaluation.csv``, from held-out items, and ``model.parquet``. Given that as ``model``, a later run
    scores its items without training.
    """
    items_df, terms_df = read_site(spark, items=items, terms=terms)
    if model:
        weights = read_input(spark, model, "subject_model")
    else:
        weights = materialize(subject_model.train(items_df, terms_df))
    suggestions_df = materialize(
        subject_model.suggest_for_catalog(items_df, terms_df, weights)
    )
    untagged_df = suggestions_df.filter(F.col("split") == subject_model.UNTAGGED)
    with publishing(spark, output) as out:
        out.table("model.parquet", weights)
        out.sheet("additions.csv", subject_model.to_tagging_list(untagged_df, terms_df))
        out.sheet(
            "evaluation.csv",
            subject_model.evaluate(suggestions_df, items_df, terms_df, weights),
        )


def tag_subject_mentions(
    spark: SparkSession,
    items: str,
    terms: str,
    output: str,
    columns: Sequence[str] = tagging.SEARCH_COLUMNS,
) -> None:
    """Search the items' ``columns`` for every subject of ``terms``, a table of any size. Writes ``mentions.parquet``.

    Those that are not tagged yet are also in ``additions.csv``, a list that ``add_subjects`` can read.
    """
    items_df = read_input(
        spark, items, "site_items", ["id", "field_subjects", *columns]
    )
    mentions_df = materialize(
        tagging.find_subject_mentions(items_df, read_terms(spark, terms), columns)
    )
    with publishing(spark, output) as out:
        out.table("mentions.parquet", mentions_df)
        out.sheet_file(
            "additions.csv",
            tagging.get_untagged_mentions(mentions_df).orderBy("item_id", "subjects"),
        )


def estimate_missing_years(
    spark: SparkSession, items: str, credits: str, output: str
) -> None:
    """Estimate the years of undated items as ``estimates.csv``. The cataloged years are left alone.

    ``evaluation.csv`` has the error on held-out items, beside that of always guessing the median.
    """
    items_df, credits_df = read_site(spark, items=items, credits=credits)
    estimates_df = materialize(year_model.estimate_years(items_df, credits_df))
    with publishing(spark, output) as out:
        out.sheet(
            "estimates.csv",
            estimates_df.filter(F.col("split") == year_model.UNDATED).drop("split"),
        )
        out.sheet("evaluation.csv", year_model.evaluate(estimates_df, items_df))


def disambiguate_credits(
    spark: SparkSession,
    sheet: str,
    people: str,
    credits: str,
    items: str,
    terms: str,
    output: str,
) -> None:
    """Disambiguate credited names that match multiple people. Writes ``choices.csv`` for ``create_credit_requests``.

    A cataloger resolves an ambiguous row by filling in its ``person_id`` and setting its status to ``decided``.
    ``evaluation.csv`` reports the accuracy on held-out catalog items.
    """
    optional_columns = [*ROLE_FIELDS, "field_publish_date_year", "field_publisher"]
    sheet_df = read_input(
        spark, sheet, "load_sheet", ["file_identifier"], optional_columns
    )
    site_dfs = read_site(
        spark, people=people, credits=credits, items=items, terms=terms
    )
    with publishing(spark, output) as out:
        out.sheet("choices.csv", homonyms.split_credits(sheet_df, *site_dfs))
        out.sheet("evaluation.csv", homonyms.evaluate(*site_dfs))
