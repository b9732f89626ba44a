"""SQL expressions and CTEs shared by the DuckDB queries."""


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def zero_pad(text: str) -> str:
    """Return SQL that left-pads a string with zeros to at least three characters."""
    return f"lpad({text}, greatest(length({text}), 3)::INT, '0')"


def child_ids(children: str) -> str:
    """Return SQL that extracts the ids from a list of child entries."""
    return f"list_transform({children}, lambda entry: entry.id)"


def join_non_null(values: str) -> str:
    """Return SQL that joins a list's non-null elements with ``|``, yielding null if there are none."""
    return f"list_aggregate({values}, 'string_agg', '|')"


def derived_id(*parts: str) -> str:
    """Return SQL that derives a deterministic id for a new term or person from its kind and name."""
    digest = f"sha256(to_json([{', '.join(parts)}])::VARCHAR)"
    return rf"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}}).*$', '\1-\2-\3-\4-\5')"


def sheet_piece_ctes(sheet: str = "load_sheet") -> str:
    """Build the ``pieces``, ``term_uses`` and ``name_uses`` CTEs over a sheet's six multi-valued columns."""
    return f"""
    cells AS (
        SELECT file_identifier, received_at,
            unnest(['composer', 'lyricist', 'arranger',
                    'field_publisher', 'field_subjects', 'field_instrumentation_metadata']) AS field,
            unnest([NULL, NULL, NULL, 'publishers', 'subjects', 'instrumentation_metadata']) AS taxonomy,
            unnest([composer, lyricist, arranger,
                    field_publisher, field_subjects, field_instrumentation_metadata]) AS cell
        FROM {sheet} WHERE file_identifier IS NOT NULL),
    pieces AS (SELECT * EXCLUDE (cell), unnest(string_split({trim("cell")}, '|')) AS piece FROM cells WHERE cell <> ''),
    term_uses AS (
        SELECT DISTINCT file_identifier, field, taxonomy, piece AS name
        FROM pieces WHERE taxonomy IS NOT NULL AND piece <> ''),
    name_uses AS (
        SELECT DISTINCT file_identifier, field AS role, {trim("piece")} AS title
        FROM pieces WHERE taxonomy IS NULL AND title <> '')"""


SHEET_PIECE_CTES = sheet_piece_ctes()

LOG_ENTRY_CTES = """
    entries AS (SELECT DISTINCT * FROM load_log),
    good AS (SELECT * FROM entries WHERE new_id <> 'UPLOAD FAILED')"""

RESOURCE_CTES = """
    docs AS (
        SELECT DISTINCT doc_id, fetched_at, url, body, CASE WHEN json_valid(body) THEN body END::JSON AS doc
        FROM api_documents),
    envelopes AS (
        SELECT *,
            CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN 'page'
                 WHEN json_type(doc, '$.data') = 'OBJECT' THEN 'single'
                 WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') IS NULL THEN 'bare' END AS envelope,
            CASE envelope WHEN 'page' THEN json_extract(doc, '$.data[*]')
                          WHEN 'single' THEN [json_extract(doc, '$.data')]
                          WHEN 'bare' THEN [doc] END AS main_entries
        FROM docs),
    resources AS (
        SELECT *, entry->>'$.type' AS resource_type, entry->>'$.id' AS id
        FROM (SELECT doc_id, fetched_at, envelope, unnest(main_entries) AS entry,
                  (generate_subscripts(main_entries, 1) - 1)::INT AS pos FROM envelopes)
        WHERE resource_type IS NOT NULL AND id IS NOT NULL),
    included AS (
        SELECT *, entry->>'$.type' AS resource_type, entry->>'$.id' AS id
        FROM (SELECT doc_id, fetched_at, doc->>'$.data.id' AS primary_id,
                  unnest(json_extract(doc, '$.included[*]')) AS entry,
                  (generate_subscripts(json_extract(doc, '$.included[*]'), 1) - 1)::INT AS pos FROM docs)
        WHERE resource_type IS NOT NULL AND id IS NOT NULL),
    latest AS (
        SELECT * FROM resources
        QUALIFY row_number() OVER (
            PARTITION BY resource_type, id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) = 1)"""

ITEM_LINK_CTES = """
    subject_links AS (
        SELECT id AS item_id, unnest(field_subjects) AS subject_id, generate_subscripts(field_subjects, 1) - 1 AS pos
        FROM site_items),
    credit_links AS (
        SELECT id AS item_id, unnest(field_people).id AS credit_id, generate_subscripts(field_people, 1) - 1 AS pos
        FROM site_items),
    image_links AS (
        SELECT id AS item_id, unnest(field_images).id AS image_id, generate_subscripts(field_images, 1) - 1 AS pos
        FROM site_items),
    term_links AS (
        SELECT DISTINCT id AS item_id,
            unnest(list_concat([field_publisher], field_subjects, field_instrumentation_metadata,
                               field_composition_metadata, field_duplicates)) AS term_id
        FROM site_items),
    subjects AS (SELECT * FROM site_terms WHERE taxonomy = 'subjects'),
    tagged AS (SELECT DISTINCT item_id, subject_id FROM subject_links WHERE subject_id IN (SELECT id FROM subjects))"""

SITE_TABLE_CTES = """
    site_tables(type_prefix, table_name, number_name, label_name, link_names) AS (VALUES
        ('node--collection_item ', 'site_items', 'nid', 'title', [
            'field_pdf', 'field_people', 'field_images', 'field_publisher', 'field_subjects',
            'field_instrumentation_metadata', 'field_composition_metadata', 'field_duplicates']),
        ('node--collection_names ', 'site_people', 'nid', 'title', []),
        ('paragraph--collection_name ', 'site_credits', 'revision_id', 'parent_id', ['field_name', 'field_roles']),
        ('paragraph--collection_item_image ', 'site_images', 'revision_id', 'parent_id',
            ['field_item_image', 'field_content_type']),
        ('file--file ', 'site_files', 'fid', 'filename', []),
        ('taxonomy_term--', 'site_terms', 'tid', 'name', ['parent']))"""


def link_ids(data: str) -> str:
    """Return SQL that extracts the ids from a relationship's ``data``: a single link, an array of links or null."""
    return f"""CASE json_type({data}) WHEN 'ARRAY' THEN json_extract_string({data}, '$[*].id')
                   WHEN 'OBJECT' THEN [json_extract_string({data}, '$.id')] ELSE [] END"""
