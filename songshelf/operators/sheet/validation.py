"""Validation checks that a sheet should pass before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.functions.lists import matching_condition_names, split_cell
from songshelf.functions.text import is_blank, null_to_empty, trim, zero_pad
from songshelf.operators.load.assets import FREE_OF_COPYRIGHT
from songshelf.operators.skew import flag_matches, lookup_join

KEY_PATTERN = r"\Aitem-[0-9a-z]{3}-[0-9]{3}\z"
REQUIRED_COLUMNS = (
    "row_id",
    "file_identifier",
    "title",
    "field_box",
    "field_item_id",
    "field_publisher",
    "image",
    "copyright",
    "pdf",
)


def with_validation_errors(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``problems``: the reasons why a row would fail to load or would duplicate an item. Empty for a valid row."""
    first_rows = sheet.groupBy("file_identifier").agg(
        F.min("row_id").alias("_first_row")
    )
    shelf_marks = items.select(
        F.col("field_box").alias("_box"), F.col("field_item_id").alias("_number")
    ).distinct()
    padded = sheet.withColumns(
        {
            "_box": zero_pad(trim("field_box")),
            "_number": zero_pad(trim("field_item_id")),
        }
    )
    flagged = flag_matches(
        lookup_join(padded, first_rows, "file_identifier"), shelf_marks, "_cataloged"
    )

    missing_shelf_mark = is_blank("field_box") | is_blank("field_item_id")
    publishers = F.array_except(
        F.transform(split_cell("field_publisher"), trim), F.array(F.lit(""))
    )
    errors = matching_condition_names(
        bad_key=~null_to_empty("file_identifier").rlike(KEY_PATTERN),
        repeated_key=F.col("row_id") > F.col("_first_row"),
        no_title=is_blank("title"),
        no_images=is_blank(F.concat_ws("", split_cell("image"))),
        no_pdf=(F.col("copyright") == FREE_OF_COPYRIGHT) & is_blank("pdf"),
        no_shelf_mark=missing_shelf_mark,
        already_cataloged=~missing_shelf_mark & F.col("_cataloged"),
        several_publishers=F.array_size(publishers) > 1,
    )
    return flagged.select(*map(quoted, sheet.columns), errors.alias("problems"))


def get_validation_errors(sheet: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per sheet row and validation error."""
    return with_validation_errors(sheet, items).select(
        "row_id", F.explode("problems").alias("problem"), "file_identifier"
    )
