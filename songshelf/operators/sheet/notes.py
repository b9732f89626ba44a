"""Classify a record's description notes into dedicated fields, treating unmatched notes as instrumentation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.lists import join_cell, last_element, split_cell
from songshelf.functions.text import (
    WHITESPACE,
    capitalize,
    contains_any,
    empty_to_null,
    null_to_empty,
    remove_all,
    trim,
)
from songshelf.operators.reshape import coalesce_columns

COLLECTION_NAME = "Orvane Library, Song Sheet Collection"

# Substrings that are not instrument names. They are removed in this order, even inside words, before keyword extraction.
INSTRUMENT_STOPWORDS = (
    " and",
    "Symbols",
    "Names",
    " for",
    " of",
    "chords",
    "Chords",
    "solfege",
    "Solfege",
    "Dance",
    "dance",
    "figures",
    "concert",
    "Concert",
    "band",
)


@dataclass(frozen=True)
class NoteRule:
    """Routes notes containing any of ``markers`` to ``column``. ``strip_markers`` removes the markers and trims the note."""

    column: str
    markers: tuple[str, ...]
    strip_markers: bool = False


def note_rules(collection_name: str = COLLECTION_NAME) -> tuple[NoteRule, ...]:
    """Return the catalog's rules in priority order. Shelf notes are identified by the collection name."""
    return (
        NoteRule("field_plate_number", ("Plate identifier: ",), strip_markers=True),
        NoteRule("field_advertisement", ("ad on", "ads on", "back cover")),
        NoteRule("boxitem", (collection_name,)),
    )


DEFAULT_RULES = note_rules()


def classify_notes(
    sheet: DataFrame, rules: Sequence[NoteRule] = DEFAULT_RULES
) -> DataFrame:
    """Add each rule's column, and ``other_notes`` with the number of unmatched notes.

    A note goes to the first rule that matches, and each column takes its last matching note. If none matches, the
    column keeps any existing value.
    """

    def extract_note(index: int, rule: NoteRule) -> Column:
        note = last_element(
            F.filter(
                _unmatched_notes(rules[:index]),
                lambda note: contains_any(note, rule.markers),
            )
        )
        return trim(remove_all(note, rule.markers)) if rule.strip_markers else note

    columns = {
        rule.column: extract_note(index, rule) for index, rule in enumerate(rules)
    }
    if len(columns) < len(rules):
        raise ValueError(
            "Each note rule needs a column of its own. Give one rule several markers instead."
        )
    return coalesce_columns(sheet, columns).withColumn(
        "other_notes", F.size(_unmatched_notes(rules)).cast("bigint")
    )


def describe_instrumentation(
    sheet: DataFrame, rules: Sequence[NoteRule] = DEFAULT_RULES
) -> DataFrame:
    """Set ``field_instrumentation`` to any existing text followed by the unmatched notes, formatted as sentences."""

    def format_sentences(note: Column) -> Column:
        parts = F.split(F.rtrim(trim(note), F.lit(".")), r"\.")
        return F.transform(
            parts, lambda part: F.concat(capitalize(trim(part)), F.lit("."))
        )

    existing = (
        [empty_to_null("field_instrumentation")]
        if "field_instrumentation" in sheet.columns
        else []
    )
    text = F.concat_ws(
        " ",
        *existing,
        F.flatten(F.transform(_unmatched_notes(rules), format_sentences)),
    )
    return sheet.withColumn("field_instrumentation", empty_to_null(text))


def extract_keywords(
    sheet: DataFrame, deleted: Sequence[str] = INSTRUMENT_STOPWORDS
) -> DataFrame:
    """Set ``field_instrumentation_metadata`` to the sorted distinct words of ``field_instrumentation``, minus stopwords."""
    text = F.translate(
        F.lower(remove_all(F.col("field_instrumentation"), deleted)), ".,", ""
    )
    keywords = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0)
    return coalesce_columns(
        sheet,
        {
            "field_instrumentation_metadata": join_cell(
                F.sort_array(F.array_distinct(keywords))
            )
        },
    )


def _unmatched_notes(rules: Sequence[NoteRule]) -> Column:
    markers = [marker for rule in rules for marker in rule.markers]
    return F.filter(
        split_cell(null_to_empty("dc_description")),
        lambda note: ~contains_any(note, markers),
    )
