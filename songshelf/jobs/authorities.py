"""Jobs that reconcile a batch against the term and name authorities and upsert into stored copies of them."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from songshelf.operators.load import authorities, ingesting, reconciling
from songshelf.operators.reshape import union_by_name
from songshelf.operators.sheet import cleaning, notes
from songshelf.site import ROLE_FIELDS, TERM_FIELDS
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import read_input, read_log, read_people, read_terms

TERMS = "site_terms.parquet"
PEOPLE = "site_people.parquet"
ITEMS = "items.parquet"
LINKS = "item_links.parquet"


def reconcile_terms(spark: SparkSession, sheet: str, terms: str, output: str) -> None:
    """Match a sheet's terms against the term authority.

    Writes ``matched_<field>.csv`` for each term field, and splits the same rows into ``done.csv`` and ``to_create.csv``.
    """
    sheet_df = read_input(spark, sheet, "load_sheet", ["file_identifier", *TERM_FIELDS])
    reconciled_df = materialize(
        reconciling.reconcile_terms(sheet_df, read_terms(spark, terms))
    )
    matched_df, unmatched_df = reconciling.split_by_match_status(reconciled_df)
    with publishing(spark, output) as out:
        for field in TERM_FIELDS:
            out.sheet(
                f"matched_{field}.csv",
                reconciled_df.filter(F.col("field") == field).orderBy(
                    "name", "term_id"
                ),
            )
        out.sheet("done.csv", matched_df)
        out.sheet("to_create.csv", unmatched_df.drop("term_id"))


def reconcile_people(
    spark: SparkSession, sheet: str, people: str, terms: str, output: str
) -> None:
    """Match a sheet's composers, lyricists and arrangers against the name authority.

    Role columns may be empty or missing. Writes all results to ``matched.csv``, existing people to ``done.csv``, and
    the distinct new titles to ``to_create.csv``.
    """
    sheet_df = read_input(
        spark, sheet, "load_sheet", ["file_identifier"], optional=ROLE_FIELDS
    )
    people_df = read_people(spark, people)
    reconciled_df = materialize(
        reconciling.reconcile_people(sheet_df, people_df, read_terms(spark, terms))
    )
    matched_df, _ = reconciling.split_by_match_status(reconciled_df)
    with publishing(spark, output) as out:
        out.sheet("matched.csv", reconciled_df)
        out.sheet("done.csv", matched_df)
        out.sheet(
            "to_create.csv",
            authorities.find_new_people(sheet_df, people_df).select("title"),
        )


def upsert_term_authority(
    spark: SparkSession, sheet: str, terms: str, output: str
) -> None:
    """Add a sheet's new terms to the stored authority ``site_terms.parquet``, which starts as a copy of ``terms``."""
    sheet_df = read_input(spark, sheet, "load_sheet", ["file_identifier", *TERM_FIELDS])
    with publishing(spark, output) as out:
        stored_terms = out.earlier(TERMS, read_terms(spark, terms))
        out.table(
            TERMS,
            union_by_name(
                [stored_terms, authorities.find_new_terms(sheet_df, stored_terms)]
            ),
        )


def upsert_person_authority(
    spark: SparkSession, people: str, log: str, output: str
) -> None:
    """Add the people that a load made to the stored ``site_people.parquet``, which starts as a copy of ``people``."""
    with publishing(spark, output) as out:
        stored_people = out.earlier(PEOPLE, read_people(spark, people))
        created_df = authorities.upsert_people(
            stored_people, read_log(spark, log)
        ).filter(F.col("source") == "log")
        out.table(
            PEOPLE, union_by_name([stored_people, created_df.select("id", "title")])
        )


def ingest_raw_sheet(
    spark: SparkSession,
    sheet: str,
    terms: str,
    people: str,
    output: str,
    collection_name: str = notes.COLLECTION_NAME,
) -> None:
    """Ingest a raw sheet into the catalog tables: clean it, match or create its terms and people, and link its items.

    Writes ``site_terms.parquet`` and ``site_people.parquet`` (both initialized from the authorities),
    ``items.parquet`` and ``item_links.parquet``. Items are upserted by key and their links are replaced. Rows with a
    null key go to ``quarantine.csv``. All tables are committed atomically, so the job is safe to rerun after a failure
    at any point.
    """
    required_columns = [
        "row_id",
        *cleaning.NEEDED_COLUMNS,
        "field_publisher",
        "field_subjects",
    ]
    raw_df = read_input(spark, sheet, "raw_sheet", required_columns)
    has_key = F.col("file_identifier").isNotNull()
    cleaned_df = materialize(
        cleaning.clean_sheet(
            raw_df.filter(has_key), rules=notes.note_rules(collection_name)
        )
    )
    with publishing(spark, output) as out:
        stored_terms = out.earlier(TERMS, read_terms(spark, terms))
        stored_people = out.earlier(PEOPLE, read_people(spark, people))
        links_df = ingesting.item_links(cleaned_df, stored_terms, stored_people).drop(
            "existing_id"
        )
        out.sheet("quarantine.csv", raw_df.filter(~has_key))
        out.table(
            TERMS,
            union_by_name(
                [stored_terms, authorities.find_new_terms(cleaned_df, stored_terms)]
            ),
        )
        out.table(
            PEOPLE,
            union_by_name(
                [stored_people, authorities.find_new_people(cleaned_df, stored_people)]
            ),
        )
        out.table(
            ITEMS,
            ingesting.upsert_items(out.earlier(ITEMS, cleaned_df.limit(0)), cleaned_df),
        )
        out.table(
            LINKS,
            ingesting.replace_items(
                out.earlier(LINKS, links_df.limit(0)), links_df, cleaned_df
            ),
        )
