"""Jobs that clean, index, split and validate sheets."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from songshelf.functions.lists import join_cell
from songshelf.operators.sheet import cleaning, deliveries, indexing, notes, validation
from songshelf.sources import indexes
from songshelf.sources.outputs import publishing
from songshelf.sources.scratch import materialize
from songshelf.sources.sheets import write_and_verify
from songshelf.sources.tables import read_input


def clean_catalog_sheet(
    spark: SparkSession,
    sheet: str,
    output: str,
    roles: Sequence[str] = (),
    collection_name: str = notes.COLLECTION_NAME,
    not_instruments: Sequence[str] = notes.INSTRUMENT_STOPWORDS,
) -> None:
    """Clean a raw sheet of free-text records and write ``cleaned.csv``, fully quoted, keeping all input columns.

    A column is created for each of ``roles``, which defaults to every role found in the sheet.
    """
    raw_df = read_input(spark, sheet, "raw_sheet", cleaning.NEEDED_COLUMNS)
    rules = notes.note_rules(collection_name)
    cleaned_df = cleaning.clean_sheet(
        raw_df, roles or cleaning.get_role_columns(raw_df), rules, not_instruments
    )
    with publishing(spark, output) as out:
        out.sheet("cleaned.csv", cleaned_df, quote_all=True)


def sheet_to_csv(
    spark: SparkSession, sheet: str, output: str, quote_all: bool = False
) -> None:
    """Write a sheet to ``sheet.csv``, and publish it only if every cell round-trips unchanged."""
    with publishing(spark, output) as out:
        write_and_verify(
            read_input(spark, sheet, "raw_sheet", needed=()),
            out.path("sheet.csv"),
            quote_all,
        )


def invert_sheet_indexes(
    spark: SparkSession, sheet: str, output: str, trim_pieces: bool = False
) -> None:
    """Write inverted indexes by person and term to ``roles`` and ``taxonomies``, one CSV per non-empty column."""
    sheet_df = read_input(
        spark, sheet, "load_sheet", ["file_identifier", *indexing.INDEXED_FIELDS]
    )
    with publishing(spark, output) as out:
        index_df = indexing.build_inverted_indexes(sheet_df, trim_pieces=trim_pieces)
        indexes.write_indexes(index_df, out.path("roles"), out.path("taxonomies"))


def read_index_folder(spark: SparkSession, folder: str, output: str) -> None:
    """Stack a folder of CSV indexes into one table, ``indexes.parquet``, with each row's field."""
    with publishing(spark, output) as out:
        out.table("indexes.parquet", indexes.read_index_folder(spark, folder))


def drop_empty_sheet_columns(spark: SparkSession, sheet: str, output: str) -> None:
    """Split a sheet by delivery date into ``<day>.csv`` files, dropping the columns that are empty in each."""
    sheet_df = read_input(spark, sheet, "load_sheet", ["received_at"])
    with publishing(spark, output) as out:
        out.sheet_per_value(
            deliveries.with_delivery_day(sheet_df),
            "received_on",
            deliveries.text_columns(sheet_df),
        )


def validate_load_sheet(
    spark: SparkSession, sheet: str, items: str, output: str
) -> None:
    """Split a sheet into ``to_load.csv`` and ``quarantine.csv``, which gives the problems of each row held back."""
    sheet_df = read_input(spark, sheet, "load_sheet", validation.REQUIRED_COLUMNS)
    items_df = read_input(spark, items, "site_items", ["field_box", "field_item_id"])
    validated_df = materialize(
        validation.with_validation_errors(sheet_df.drop("problems"), items_df)
    )
    is_valid = F.size("problems") == 0
    with publishing(spark, output) as out:
        out.lines("to_load.csv", validated_df.filter(is_valid).drop("problems"))
        out.lines(
            "quarantine.csv",
            validated_df.filter(~is_valid).withColumn(
                "problems", join_cell("problems")
            ),
        )
