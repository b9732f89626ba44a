"""Queries that reconcile a batch against the term and name authorities and upsert new records."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.load import authorities, ingesting, reconciling
from songshelf.operators.sheet.cleaning import clean_sheet
from songshelf.plans.sheets import CLEAN_CATALOG_SHEET_SQL
from songshelf.plans.sql_parts import (
    LOG_ENTRY_CTES,
    SHEET_PIECE_CTES,
    derived_id,
    sheet_piece_ctes,
    trim,
)
from songshelf.sources.tables import read_tables

_ITEM_LIST = """
    string_agg(DISTINCT file_identifier, '|' ORDER BY file_identifier) AS file_identifiers,
    count(DISTINCT file_identifier) AS item_count"""


def reconcile_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term in the load sheet, the items that use it, and whether it exists or must be created."""
    return reconciling.reconcile_terms(
        *read_tables(spark, data_dir, "load_sheet", "site_terms")
    )


RECONCILE_TERMS_SQL = f"""
    WITH {SHEET_PIECE_CTES}
    SELECT taxonomy, name, id AS term_id, field, CASE WHEN id IS NULL THEN 'to_create' ELSE 'done' END AS status,
        {_ITEM_LIST}
    FROM term_uses LEFT JOIN site_terms USING (taxonomy, name) GROUP BY ALL"""


def reconcile_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load sheet's credited people by role, with their items and whether they exist or must be created."""
    return reconciling.reconcile_people(
        *read_tables(spark, data_dir, "load_sheet", "site_people", "site_terms")
    )


RECONCILE_PEOPLE_SQL = f"""
    WITH {SHEET_PIECE_CTES},
    spellings AS (
        SELECT field AS role, {trim("piece")} AS title, {_ITEM_LIST}
        FROM pieces WHERE taxonomy IS NULL GROUP BY field, piece)
    SELECT DISTINCT role, s.title, file_identifiers, p.id AS person_id, t.id AS creator_role_id,
        CASE WHEN p.id IS NULL THEN 'to_create' ELSE 'done' END AS status, item_count
    FROM spellings s LEFT JOIN site_people p ON {trim("p.title")} = s.title
        LEFT JOIN site_terms t ON t.taxonomy = 'creator_r' AND t.name = role
    WHERE s.title <> ''"""


def upsert_term_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term authority with the load sheet's new terms added, using ids derived from their names."""
    return authorities.upsert_terms(
        *read_tables(spark, data_dir, "load_sheet", "site_terms")
    )


UPSERT_TERM_AUTHORITY_SQL = f"""
    WITH {SHEET_PIECE_CTES}
    SELECT taxonomy, name, id AS existing_id, id, false AS is_new FROM site_terms
    UNION
    SELECT taxonomy, name, NULL, {derived_id("'term'", "taxonomy", "name")}, true
    FROM term_uses ANTI JOIN site_terms USING (taxonomy, name)"""


def upsert_person_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name authority merged with the people created by the load."""
    return authorities.upsert_people(
        *read_tables(spark, data_dir, "site_people", "load_log")
    )


UPSERT_PERSON_AUTHORITY_SQL = f"""
    WITH {LOG_ENTRY_CTES},
    known AS (SELECT {trim("title")} AS title, id FROM site_people),
    created AS (
        SELECT {trim("name")} AS title, arg_min(new_id, seq) AS new_id, count(*) AS times
        FROM good WHERE kind = 'person' AND name IS NOT NULL GROUP BY ALL)
    SELECT CASE WHEN id IS NULL THEN 'log' ELSE 'site' END AS source, title, coalesce(id, new_id) AS id,
        coalesce(times, 0) AS times_created
    FROM known FULL JOIN created USING (title)"""


def ingest_raw_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sheet and return the links from its items to existing or new terms and people."""
    sheet, terms, people = read_tables(
        spark, data_dir, "raw_sheet", "site_terms", "site_people"
    )
    return ingesting.item_links(clean_sheet(sheet), terms, people)


INGEST_RAW_SHEET_SQL = f"""
    WITH cleaned AS (
        SELECT c.*, received_at, field_publisher, field_subjects
        FROM ({CLEAN_CATALOG_SHEET_SQL}) c JOIN raw_sheet USING (row_id)),
    {sheet_piece_ctes("cleaned")}
    SELECT file_identifier, field, name, id AS existing_id,
        coalesce(id, {derived_id("'term'", "taxonomy", "name")}) AS target_id
    FROM term_uses LEFT JOIN site_terms USING (taxonomy, name)
    UNION ALL
    SELECT file_identifier, role, u.title, id, coalesce(id, {derived_id("'person'", "u.title")})
    FROM name_uses u LEFT JOIN site_people p ON {trim("p.title")} = u.title"""
