"""Parse free-text catalog records into structured fields. Every step works row by row, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.lists import SEPARATOR, last_element, split_cell
from songshelf.functions.text import null_to_empty, remove_all, trim, zero_pad
from songshelf.operators.reshape import coalesce_columns
from songshelf.operators.sheet import credits, notes

NEEDED_COLUMNS = (
    "file_identifier",
    "dc_title",
    "field_item_author",
    "dc_description",
    "field_dedicatee",
    "dc_title_alternative",
    "field_publish_date_text",
)

# How catalogers mark the two kinds of alternative title.
FIRST_LINE_MARKER = "[first line]"
CHORUS_MARKER = "[first line of chorus]"


def clean_sheet(
    sheet: DataFrame,
    roles: Sequence[str] = credits.DEFAULT_ROLES,
    rules: Sequence[notes.NoteRule] = notes.DEFAULT_RULES,
    not_instruments: Sequence[str] = notes.INSTRUMENT_STOPWORDS,
) -> DataFrame:
    """Add all derived fields to the raw sheet, keeping its rows and columns."""
    return (
        sheet.transform(derive_shelf_mark)
        .transform(compose_full_title)
        .transform(credits.pivot_roles, roles)
        .transform(notes.classify_notes, rules)
        .drop("other_notes")
        .transform(notes.describe_instrumentation, rules)
        .transform(notes.extract_keywords, not_instruments)
        .transform(collapse_dedicatees)
        .transform(route_first_lines)
        .transform(parse_year)
    )


def get_role_columns(sheet: DataFrame) -> list[str]:
    """Return the default and discovered roles that can be pivoted into columns when the sheet is cleaned.

    Roles are free text, so some collide with other column names. Only those stay in ``other_roles``.
    """
    derived_cols = clean_sheet(sheet.select(*NEEDED_COLUMNS), roles=()).columns
    reserved = {name.lower() for name in derived_cols} | {
        name.lower() for name, dtype in sheet.dtypes if dtype != "string"
    }
    discovered = [
        role for role in credits.discover_roles(sheet) if role.lower() not in reserved
    ]
    return credits.filter_usable_roles(
        [*credits.DEFAULT_ROLES, *discovered], sheet.columns
    )


def derive_shelf_mark(sheet: DataFrame) -> DataFrame:
    """Add ``field_box`` and ``field_item_id``, zero-padded, from a key such as ``item-012-034``."""
    box, number = _key_parts()
    return sheet.withColumns(
        {"field_box": zero_pad(box), "field_item_id": zero_pad(number)}
    )


def compose_full_title(sheet: DataFrame) -> DataFrame:
    """Add ``field_full_title``, the title prefixed with its shelf mark: ``012.034 - River Song``."""
    box, number = _key_parts()
    return sheet.withColumn(
        "field_full_title",
        F.concat(box, F.lit("."), number, F.lit(" - "), null_to_empty("dc_title")),
    )


def collapse_dedicatees(sheet: DataFrame) -> DataFrame:
    """Join the values of ``field_dedicatee`` with spaces, since the site stores one dedication per item."""
    return sheet.withColumn(
        "field_dedicatee",
        F.replace(null_to_empty("field_dedicatee"), F.lit(SEPARATOR), F.lit(" ")),
    )


def route_first_lines(sheet: DataFrame) -> DataFrame:
    """Set the first line to the last alternative title with that marker, and the chorus line to the last without it."""
    lines = split_cell(null_to_empty("dc_title_alternative"))
    verse = last_element(F.filter(lines, lambda line: line.contains(FIRST_LINE_MARKER)))
    chorus = last_element(
        F.filter(lines, lambda line: ~line.contains(FIRST_LINE_MARKER))
    )
    return coalesce_columns(
        sheet,
        {
            "field_first_line": trim(remove_all(verse, [FIRST_LINE_MARKER])),
            "field_first_line_of_chorus": trim(remove_all(chorus, [CHORUS_MARKER])),
        },
    )


def parse_year(sheet: DataFrame) -> DataFrame:
    """Add ``field_publish_date_year`` where the whole date text is an integer. ``c1897`` is left for manual review."""
    digits = F.regexp_extract(trim("field_publish_date_text"), r"\A[+-]?[0-9]+\z", 0)
    return coalesce_columns(
        sheet, {"field_publish_date_year": F.when(digits != "", digits.try_cast("int"))}
    )


def _key_parts() -> tuple[Column, Column]:
    key = null_to_empty("file_identifier")
    return F.substring(key, 6, 3), F.right(key, F.lit(3))
