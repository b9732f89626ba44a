"""Tests for the cleaning rules against hand-computed expected values."""

import pytest

from songshelf.operators.sheet import cleaning, credits, notes
from tests.helpers import with_row_numbers, rows, table


def cleaned(spark, column, values, *output_cols, **options):
    sheet_df = table(
        spark,
        "raw_sheet",
        *with_row_numbers("row_id", *({column: value} for value in values))
    )
    return [
        row[1:]
        for row in rows(
            cleaning.clean_sheet(sheet_df, **options), "row_id", *output_cols
        )
    ]


def test_derives_shelf_mark_and_full_title_from_file_identifier(spark):
    keys = ["item-012-034", "item-012-034a", "ab", None]
    assert cleaned(
        spark, "file_identifier", keys, "field_box", "field_item_id", "field_full_title"
    ) == [
        ("012", "034", "012.034 - "),
        ("012", "34a", "012.34a - "),
        ("000", "0ab", ".ab - "),
        ("000", "000", ". - "),
    ]


def test_pivots_credits_into_role_columns(spark):
    cases = {
        "Ada Fenn (composer & lyricist)|Bo Hale (composer)": (
            "Ada Fenn|Bo Hale",
            "Ada Fenn",
            None,
            None,
        ),
        "Cy Moor (editor and composer)": ("Cy Moor", None, None, "editor=Cy Moor"),
        "Di Ames (bandleader)|Di Ames (Composer)": (
            None,
            None,
            None,
            "Composer=Di Ames;bandleader=Di Ames",
        ),
        "Ed Roe (a & b and c)": (None, None, None, "a=Ed Roe;b and c=Ed Roe"),
        "Flo Kay| Gus Lee": (None, None, "Flo Kay| Gus Lee", None),
        "Hal Orr (composer": (None, None, None, "compose=Hal Orr (composer"),
        "(composer)|Ida (composer)|(composer)": ("Ida|", None, None, None),
        "": (None, None, "", None),
    }
    output_cols = ("composer", "lyricist", "no_role", "other_roles")
    assert cleaned(spark, "field_item_author", cases, *output_cols) == list(
        cases.values()
    )


def test_notes_use_first_matching_rule_and_default_to_instrumentation(spark):
    cases = {
        "Plate identifier: 77 |ads on inside|ad on back cover|voice AND piano. ukulele chords.": (
            "77",
            "ad on back cover",
            "Voice and piano. Ukulele chords.",
            "piano|ukulele|voice",
        ),
        "Plate identifier: 5 on back cover": ("5 on back cover", None, None, None),
        "concertina": (None, None, "Concertina.", "ina"),
        "Ballad on a theme": (None, "Ballad on a theme", None, None),
        "": (None, None, ".", ""),
    }
    output_cols = (
        "field_plate_number",
        "field_advertisement",
        "field_instrumentation",
        "field_instrumentation_metadata",
    )
    assert cleaned(spark, "dc_description", cases, *output_cols) == list(cases.values())


def test_note_rules_and_stop_words_are_configurable(spark):
    rules = (
        *notes.note_rules("Harbor Archive"),
        notes.NoteRule("engraver", ("Engr.",), strip_markers=True),
    )
    description = ["Harbor Archive, Box 3|Engr. Lu Park|dance for harp"]
    output_cols = ("boxitem", "engraver", "field_instrumentation_metadata")
    assert cleaned(
        spark,
        "dc_description",
        description,
        *output_cols,
        rules=rules,
        not_instruments=[" for"]
    ) == [("Harbor Archive, Box 3", "Lu Park", "dance|harp")]


def test_unmarked_alternative_titles_default_to_chorus(spark):
    titles = [
        "Down the lane [first line]|Sing on [first line of chorus]",
        "Sing on [first line of chorus]|Other",
    ]
    assert cleaned(
        spark,
        "dc_title_alternative",
        titles,
        "field_first_line",
        "field_first_line_of_chorus",
    ) == [
        ("Down the lane", "Sing on"),
        (None, "Other"),
    ]


def test_parses_year_only_from_valid_integer_strings(spark):
    dates = ["1901", "\t1901\xa0", "c1901", "1901.0", "[n.d.]", "", "3000000000"]
    assert (
        cleaned(spark, "field_publish_date_text", dates, "field_publish_date_year")
        == [(1901,)] * 2 + [(None,)] * 5
    )


def test_preserves_existing_column_values(spark):
    columns = [
        *cleaning.NEEDED_COLUMNS,
        "composer",
        "field_plate_number",
        "field_instrumentation",
        "shelf.note",
    ]
    sheet_df = spark.createDataFrame(
        [("k", "", "Bo (composer)", "harp", "", "", "", "Ada", "9", "Lute.", "x")],
        columns,
    )
    output_cols = (
        "composer",
        "field_plate_number",
        "field_instrumentation",
        "field_instrumentation_metadata",
    )
    [row] = rows(cleaning.clean_sheet(sheet_df), *output_cols, "`shelf.note`")
    assert row == ("Ada|Bo", "9", "Lute. Harp.", "harp|lute", "x")


@pytest.mark.parametrize(
    "roles",
    [["composer", "Composer"], ["editor", "editor"], ["row_id"], ["DC_TITLE"], [""]],
)
def test_rejects_conflicting_role_column_names(spark, roles):
    with pytest.raises(ValueError, match="clash"):
        credits.pivot_roles(table(spark, "raw_sheet"), roles)
