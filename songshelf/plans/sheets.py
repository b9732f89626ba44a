"""Queries that clean, index and validate sheets."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.sheet import (
    cleaning,
    credits,
    deliveries,
    indexing,
    notes,
    validation,
)
from songshelf.plans.sql_parts import SHEET_PIECE_CTES, trim, zero_pad
from songshelf.sources import files
from songshelf.sources.scratch import create_scratch_folder
from songshelf.sources.sheets import write_and_verify
from songshelf.sources.tables import read_table, read_tables

_CLEANED_COLUMNS = (
    "row_id",
    "file_identifier",
    "field_box",
    "field_item_id",
    "field_full_title",
    "field_dedicatee",
    "field_first_line",
    "field_first_line_of_chorus",
    "field_publish_date_year",
    *credits.DEFAULT_ROLES,
    "field_plate_number",
    "field_advertisement",
    "boxitem",
    "field_instrumentation",
    "field_instrumentation_metadata",
)


def extract_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sheet's author statements into one row per person and role."""
    return credits.extract_credits(read_table(spark, data_dir, "raw_sheet"))


EXTRACT_CREDITS_SQL = f"""
    WITH statements AS (
        SELECT row_id, file_identifier, string_split(coalesce(field_item_author, ''), '|') AS parts FROM raw_sheet),
    bracketed AS (
        SELECT *, strpos(piece, '(') AS opening, strpos(piece, ')') AS closing,
            CASE WHEN opening = 0 THEN NULL
                 WHEN closing = 0 THEN piece[opening + 1:length(piece) - 1]
                 WHEN closing < opening THEN ''
                 ELSE piece[opening + 1:closing - 1] END AS role_text,
            CASE WHEN opening = 0 THEN ['no_role']
                 WHEN contains(role_text, '&') THEN string_split(role_text, ' & ')
                 ELSE string_split(role_text, ' and ') END AS roles
        FROM (SELECT row_id, file_identifier, unnest(parts) AS piece, generate_subscripts(parts, 1) - 1 AS credit_pos
              FROM statements))
    SELECT row_id, credit_pos::INT AS credit_pos, (generate_subscripts(roles, 1) - 1)::INT AS role_pos,
        file_identifier, unnest(roles) AS role,
        CASE WHEN opening = 0 THEN piece ELSE {trim("replace(piece, '(' || role_text || ')', '')")} END AS name
    FROM bracketed"""


def pivot_credit_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each raw record's credited names into one column per main role, with the rest in ``other_roles``."""
    pivoted = credits.pivot_roles(read_table(spark, data_dir, "raw_sheet"))
    return pivoted.select(
        "row_id", "file_identifier", *credits.DEFAULT_ROLES, credits.OTHER_ROLES
    )


PIVOT_CREDIT_ROLES_SQL = f"""
    SELECT row_id, file_identifier,
        max(names) FILTER (role = 'composer') AS composer, max(names) FILTER (role = 'lyricist') AS lyricist,
        max(names) FILTER (role = 'arranger') AS arranger, max(names) FILTER (role = 'no_role') AS no_role,
        string_agg(role || '=' || names, ';' ORDER BY role)
            FILTER (role NOT IN ('composer', 'lyricist', 'arranger', 'no_role')) AS other_roles
    FROM (SELECT row_id, file_identifier, role, ltrim(string_agg(name, '|' ORDER BY credit_pos, role_pos), '|') AS names
          FROM ({EXTRACT_CREDITS_SQL}) GROUP BY ALL)
    GROUP BY ALL"""


def classify_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw record's plate number, advertisement and shelf note, and count its other notes."""
    classified = notes.classify_notes(read_table(spark, data_dir, "raw_sheet"))
    return classified.select(
        "row_id", *(rule.column for rule in notes.DEFAULT_RULES), "other_notes"
    )


_ROUTED_NOTES = """
    SELECT *,
        CASE WHEN contains(note, 'Plate identifier: ') THEN 'plate'
             WHEN regexp_matches(note, 'ad on|ads on|back cover') THEN 'advertisement'
             WHEN contains(note, 'Orvane Library, Song Sheet Collection') THEN 'shelf' ELSE 'other' END AS route
    FROM (SELECT row_id, unnest(notes) AS note, generate_subscripts(notes, 1) AS pos
          FROM (SELECT row_id, string_split(coalesce(dc_description, ''), '|') AS notes FROM raw_sheet))"""

CLASSIFY_NOTES_SQL = f"""
    SELECT row_id,
        arg_max({trim("replace(note, 'Plate identifier: ', '')")}, pos) FILTER (route = 'plate') AS field_plate_number,
        arg_max(note, pos) FILTER (route = 'advertisement') AS field_advertisement,
        arg_max(note, pos) FILTER (route = 'shelf') AS boxitem,
        count(*) FILTER (route = 'other') AS other_notes
    FROM ({_ROUTED_NOTES}) GROUP BY row_id"""


def extract_instrumentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw record's unclassified notes as sentences and extract their instrument keywords."""
    with_keywords = notes.extract_keywords(
        notes.describe_instrumentation(read_table(spark, data_dir, "raw_sheet"))
    )
    return with_keywords.select(
        "row_id", "field_instrumentation", "field_instrumentation_metadata"
    )


EXTRACT_INSTRUMENTATION_SQL = rf"""
    WITH sentences AS (
        SELECT row_id, pos, generate_subscripts(parts, 1) AS part, {trim("unnest(parts)")} AS sentence
        FROM (SELECT *, string_split(rtrim({trim("note")}, '.'), '.') AS parts
              FROM ({_ROUTED_NOTES}) WHERE route = 'other')),
    texts AS (
        SELECT row_id, string_agg(upper(sentence[1]) || lower(sentence[2:]) || '.', ' ' ORDER BY pos, part) AS tidy
        FROM sentences GROUP BY row_id),
    reduced AS (
        SELECT *, list_reduce(
            [tidy, ' and', 'Symbols', 'Names', ' for', ' of', 'chords', 'Chords', 'solfege', 'Solfege', 'Dance',
             'dance', 'figures', 'concert', 'Concert', 'band'], lambda rest, word: replace(rest, word, '')) AS rest
        FROM texts)
    SELECT row_id, tidy AS field_instrumentation,
        array_to_string(list_sort(list_distinct(
            regexp_extract_all(regexp_replace(lower(rest), '[.,]', '', 'g'), '[^\s\v\x85\pZ]+'))), '|'
        ) AS field_instrumentation_metadata
    FROM raw_sheet LEFT JOIN reduced USING (row_id)"""


def clean_catalog_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw sheet's free-text records into structured fields, one row per record."""
    return cleaning.clean_sheet(read_table(spark, data_dir, "raw_sheet")).select(
        *_CLEANED_COLUMNS
    )


CLEAN_CATALOG_SHEET_SQL = f"""
    WITH parts AS (
        SELECT *, coalesce(file_identifier[6:8], '') AS box, coalesce(right(file_identifier, 3), '') AS number,
            string_split(coalesce(dc_title_alternative, ''), '|') AS lines,
            list_filter(lines, lambda line: contains(line, '[first line]'))[-1] AS verse,
            list_filter(lines, lambda line: NOT contains(line, '[first line]'))[-1] AS chorus,
            {trim("field_publish_date_text")} AS date_text
        FROM raw_sheet)
    SELECT row_id, parts.file_identifier, {zero_pad("box")} AS field_box, {zero_pad("number")} AS field_item_id,
        concat(box, '.', number, ' - ', dc_title) AS field_full_title,
        replace(coalesce(field_dedicatee, ''), '|', ' ') AS field_dedicatee,
        {trim("replace(verse, '[first line]', '')")} AS field_first_line,
        {trim("replace(chorus, '[first line of chorus]', '')")} AS field_first_line_of_chorus,
        CASE WHEN date_text SIMILAR TO '[+-]?[0-9]+' THEN try_cast(date_text AS INT) END AS field_publish_date_year,
        composer, lyricist, arranger, no_role, field_plate_number, field_advertisement, boxitem,
        field_instrumentation, field_instrumentation_metadata
    FROM parts JOIN ({PIVOT_CREDIT_ROLES_SQL}) USING (row_id) JOIN ({CLASSIFY_NOTES_SQL}) USING (row_id)
        JOIN ({EXTRACT_INSTRUMENTATION_SQL}) USING (row_id)"""


def sheet_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw sheet through CSV, verifying that both minimal and full quoting preserve every cell."""
    sheet = read_table(spark, data_dir, "raw_sheet").drop("received_at")
    folder = create_scratch_folder(spark)
    write_and_verify(sheet, files.child(folder, "quoted.csv"), quote_all=True)
    return write_and_verify(sheet, files.child(folder, "minimal.csv"))


SHEET_CSV_ROUND_TRIP_SQL = r"""
    SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id, received_at)), '') AS "\0" FROM raw_sheet"""


def invert_sheet_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inverted indexes from each person or term to its items for the load sheet's six multi-valued columns."""
    return indexing.build_inverted_indexes(read_table(spark, data_dir, "load_sheet"))


INVERT_SHEET_INDEXES_SQL = f"""
    WITH {SHEET_PIECE_CTES}
    SELECT field, piece AS term, string_agg(DISTINCT file_identifier, '|' ORDER BY file_identifier) AS file_identifiers,
        count(DISTINCT file_identifier) AS item_count
    FROM pieces GROUP BY ALL"""


def list_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one index row per person or term and item, for batches whose item lists would not fit in a cell."""
    return indexing.index_entries(read_table(spark, data_dir, "load_sheet"))


LIST_INDEX_ENTRIES_SQL = f"WITH {SHEET_PIECE_CTES} SELECT DISTINCT field, piece AS term, file_identifier FROM pieces"


def count_sheet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items for each distinct person, term, form and copyright status in the load sheet."""
    fields = [*indexing.INDEXED_FIELDS, "field_form_of_composition", "copyright"]
    return indexing.value_counts(read_table(spark, data_dir, "load_sheet"), fields)


COUNT_SHEET_VALUES_SQL = f"""
    SELECT field, term, count(DISTINCT file_identifier) AS item_count
    FROM (SELECT field, file_identifier, unnest(string_split({trim("cell")}, '|')) AS term
          FROM load_sheet UNPIVOT (cell FOR field IN (composer, lyricist, arranger, field_publisher, field_subjects,
              field_instrumentation_metadata, field_form_of_composition, copyright))
          WHERE cell <> '' AND file_identifier IS NOT NULL)
    GROUP BY ALL"""


def explode_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the load sheet's people, terms and scans into one row per unmodified value, for proofreading."""
    sheet = read_table(spark, data_dir, "load_sheet")
    return indexing.explode_cells(
        sheet, [*indexing.INDEXED_FIELDS, "image"], ["row_id", "file_identifier"]
    )


EXPLODE_SHEET_CELLS_SQL = """
    SELECT row_id, file_identifier, field,
        CASE WHEN cell IS NOT NULL THEN place - 1 END::INT AS pos, piece
    FROM (SELECT *, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece
          FROM (SELECT *, coalesce(string_split(cell, '|'), [NULL]) AS parts
                FROM load_sheet UNPIVOT INCLUDE NULLS (cell FOR field IN (
                    composer, lyricist, arranger, field_publisher, field_subjects, field_instrumentation_metadata, image
                ))))"""


def distinct_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw sheet's rows and count the occurrences of each."""
    return deliveries.deduplicate_lines(read_table(spark, data_dir, "raw_sheet"))


DISTINCT_SHEET_LINES_SQL = """
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id, received_at), count(*) AS copies FROM raw_sheet GROUP BY ALL"""


def drop_empty_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are non-empty, and therefore retained, in each daily delivery of the load sheet."""
    return deliveries.delivery_column_usage(read_table(spark, data_dir, "load_sheet"))


DROP_EMPTY_SHEET_COLUMNS_SQL = """
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, column_name, count(*) AS row_count,
        count(nullif(cell, '')) AS filled_count, filled_count > 0 AS kept
    FROM load_sheet UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
    GROUP BY received_on, column_name"""


def validate_load_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for load sheet rows that would fail to load or create a duplicate item."""
    return validation.get_validation_errors(
        *read_tables(spark, data_dir, "load_sheet", "site_items")
    )


VALIDATE_LOAD_SHEET_SQL = f"""
    WITH checked AS (
        SELECT *, coalesce({trim("field_box")}, '') AS box, coalesce({trim("field_item_id")}, '') AS number
        FROM load_sheet),
    problems AS (
        SELECT row_id, file_identifier, unnest([
            CASE WHEN coalesce(file_identifier, '') NOT SIMILAR TO 'item-[0-9a-z]{{3}}-[0-9]{{3}}' THEN 'bad_key' END,
            CASE WHEN EXISTS (FROM load_sheet o WHERE o.file_identifier = s.file_identifier AND o.row_id < s.row_id)
                 THEN 'repeated_key' END,
            CASE WHEN coalesce({trim("title")}, '') = '' THEN 'no_title' END,
            CASE WHEN image IS NULL OR list_filter(string_split(image, '|'), lambda p: {trim("p")} <> '') = []
                 THEN 'no_images' END,
            CASE WHEN copyright = 'noCopyright' AND coalesce({trim("pdf")}, '') = '' THEN 'no_pdf' END,
            CASE WHEN box = '' OR number = '' THEN 'no_shelf_mark'
                 WHEN EXISTS (FROM site_items i
                              WHERE i.field_box = {zero_pad("box")} AND i.field_item_id = {zero_pad("number")})
                 THEN 'already_cataloged' END,
            CASE WHEN list_unique(list_transform(string_split(field_publisher, '|'),
                                                 lambda p: nullif({trim("p")}, ''))) > 1
                 THEN 'several_publishers' END]) AS problem
        FROM checked s)
    SELECT row_id, problem, file_identifier FROM problems WHERE problem IS NOT NULL"""
