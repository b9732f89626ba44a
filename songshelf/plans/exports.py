"""Queries over the JSON:API documents exported from the site."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.functions.lists import join_or_null
from songshelf.operators.catalog.searching import ITEM_LISTS, flatten_items
from songshelf.operators.export import (
    documents,
    flattening,
    paging,
    relationships,
    snapshot,
    versions,
)
from songshelf.plans.sql_parts import (
    RESOURCE_CTES,
    SITE_TABLE_CTES,
    join_non_null,
    link_ids,
    trim,
)
from songshelf.sources.tables import read_table


def _read_api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_documents")


def _links_sql(data: str) -> str:
    return f"CASE json_type({data}) WHEN 'ARRAY' THEN json_extract({data}, '$[*]') WHEN 'OBJECT' THEN [{data}] END"


def _link_values_sql(
    relationship: str, value: str = "json_extract_string(link, '$.id')"
) -> str:
    data = f"json_extract(entry, '$.relationships.{relationship}.data')"
    return f"list_transform({_links_sql(data)}, lambda link: {value})"


def validate_api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched document by structure and flag whether it passes validation."""
    return documents.validate_documents(_read_api_documents(spark, data_dir))


VALIDATE_API_DOCUMENTS_SQL = f"""
    WITH {RESOURCE_CTES},
    shaped AS (
        SELECT doc_id,
            CASE WHEN coalesce({trim("body")}, '') = '' THEN 'blank'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                 WHEN json_type(doc, '$.errors') = 'ARRAY' THEN 'error'
                 WHEN envelope IN ('page', 'single') THEN envelope
                 WHEN json_type(doc, '$.data') = 'NULL' THEN 'no_data'
                 WHEN envelope = 'bare' AND (doc->>'$.type') IS NOT NULL THEN 'bare' ELSE 'unknown' END AS shape,
            CASE WHEN shape IN ('page', 'single', 'bare') THEN main_entries ELSE [] END AS counted
        FROM envelopes)
    SELECT doc_id, shape,
        len(list_filter(counted, lambda e: (e->>'$.type') IS NOT NULL AND (e->>'$.id') IS NOT NULL)) AS good_entries,
        len(counted) - good_entries AS bad_entries,
        shape IN ('page', 'single', 'no_data', 'bare') AND bad_entries = 0 AS accepted
    FROM shaped"""


def read_api_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the primary resources from all pages, single-resource documents and bare resources into one table."""
    return documents.build_resource_table(_read_api_documents(spark, data_dir))


READ_API_RESOURCES_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT doc_id, pos, envelope, resource_type, id, entry->>'$.links.self.href' AS self_link,
        coalesce(len(json_keys(entry, '$.attributes')), 0) AS attribute_count,
        coalesce(len(json_keys(entry, '$.relationships')), 0) AS relationship_count,
        json_normalize(json_extract(entry, '$.attributes'))::VARCHAR AS attributes
    FROM resources"""


def read_included_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the included resources from compound documents, each with its primary resource ID."""
    return documents.build_included_table(_read_api_documents(spark, data_dir))


READ_INCLUDED_RESOURCES_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT doc_id, pos, primary_id, resource_type, id,
        1 = row_number() OVER (PARTITION BY resource_type, id ORDER BY fetched_at DESC, doc_id DESC, pos DESC)
            AS is_latest
    FROM included"""


def relationship_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered edge table from the relationships in the latest record for each resource."""
    return relationships.relationship_edges(_read_api_documents(spark, data_dir))


RELATIONSHIP_EDGES_SQL = f"""
    WITH {RESOURCE_CTES},
    named AS (
        SELECT *, json_extract(entry, '$.relationships."' || rel || '".data') AS data, {_links_sql("data")} AS links
        FROM (SELECT *, unnest(json_keys(entry, '$.relationships')) AS rel FROM latest))
    SELECT resource_type AS src_type, id AS src_id, rel, (generate_subscripts(links, 1) - 1)::INT AS pos,
        unnest(links)->>'$.type' AS dst_type, unnest(links)->>'$.id' AS dst_id, json_type(data) = 'ARRAY' AS is_many,
        (unnest(links)->>'$.meta.target_revision_id')::BIGINT AS target_revision_id
    FROM named"""


def profile_export_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes of each resource type: occurrence counts, null counts and JSON types."""
    return documents.profile_attributes(_read_api_documents(spark, data_dir))


PROFILE_EXPORT_ATTRIBUTES_SQL = f"""
    WITH {RESOURCE_CTES},
    uses AS (
        SELECT resource_type, attribute, json_type(entry, '$.attributes."' || attribute || '"') AS found,
            CASE WHEN found IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(found) WHEN found = 'VARCHAR' THEN 'string'
                 WHEN found <> 'NULL' THEN 'number' END AS kind
        FROM (SELECT *, unnest(json_keys(entry, '$.attributes')) AS attribute
              FROM (FROM resources UNION ALL BY NAME FROM included)))
    SELECT resource_type, attribute, count(*) AS present_count, count(*) - count(kind) AS null_count,
        coalesce(string_agg(DISTINCT kind, '|' ORDER BY kind), '') AS kinds
    FROM uses GROUP BY ALL"""


def export_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest record for each exported item into a wide row with type-prefixed link IDs."""
    return flattening.build_item_sheet(_read_api_documents(spark, data_dir))


_ITEM_ATTRIBUTES = [
    f"(entry->>'$.attributes.{name}')::{data_type} AS {name}"
    for name, data_type in flattening.ITEM_COLUMNS.items()
]
_TYPED_LINK = "(link->>'$.type') || ':::' || (link->>'$.id')"

EXPORT_ITEMS_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT id, resource_type,
        {", ".join(_ITEM_ATTRIBUTES)},
        {", ".join(f"{join_non_null(_link_values_sql(name, _TYPED_LINK))} AS {name}" for name in flattening.ITEM_LINKS)}
    FROM latest WHERE resource_type = 'node--collection_item'"""


def export_items_without_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported items whose latest record has no year, as wide rows for catalogers to complete."""
    return flattening.build_item_sheet(
        _read_api_documents(spark, data_dir), without="field_publish_date_year"
    )


EXPORT_ITEMS_WITHOUT_YEAR_SQL = (
    f"SELECT * FROM ({EXPORT_ITEMS_SQL}) WHERE field_publish_date_year IS NULL"
)


def export_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the exported terms from all seven vocabularies into one term authority table."""
    return flattening.extract_vocabularies(_read_api_documents(spark, data_dir))


EXPORT_VOCABULARIES_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT taxonomy, id, entry->>'$.attributes.name' AS name
    FROM latest JOIN (
        SELECT unnest(['composition_metadata', 'c', 'creator_r', 'duplicat', 'instrumentation_metadata', 'publishers',
                       'subjects']) AS taxonomy) ON resource_type = 'taxonomy_term--' || taxonomy"""


def export_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported people as a name authority table."""
    return flattening.people(_read_api_documents(spark, data_dir))


EXPORT_PEOPLE_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT id, entry->>'$.attributes.title' AS title FROM latest WHERE resource_type = 'node--collection_names'"""


def export_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported credit records, each with its parent item's node ID."""
    return flattening.credits(_read_api_documents(spark, data_dir))


EXPORT_CREDITS_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT id, entry->>'$.attributes.parent_id' AS parent_id
    FROM latest WHERE resource_type = 'paragraph--collection_name'"""


def export_restricted_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restricted image records in the export, each with its parent item's node ID."""
    return flattening.restricted_images(_read_api_documents(spark, data_dir))


EXPORT_RESTRICTED_IMAGES_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT id, true AS restricted, entry->>'$.attributes.parent_id' AS parent_id FROM latest
    WHERE resource_type = 'paragraph--collection_item_image' AND (entry->>'$.attributes.field_restricted') = 'true'"""


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, filename, URL, MIME type and size of each exported file."""
    files = snapshot.build_site_table(
        _read_api_documents(spark, data_dir), "site_files"
    )
    return files.select("id", "filename", "uri.url", "filemime", "filesize")


EXPORT_FILES_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT id, entry->>'$.attributes.filename' AS filename, entry->>'$.attributes.uri.url' AS url,
        entry->>'$.attributes.filemime' AS filemime, (entry->>'$.attributes.filesize')::BIGINT AS filesize
    FROM latest WHERE resource_type = 'file--file'"""


def export_item_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported items with links as plain IDs, in the format used by search results and edit lists."""
    items = flatten_items(
        snapshot.build_site_table(_read_api_documents(spark, data_dir), "site_items")
    )
    return items.select("item_id", "nid", "title", *ITEM_LISTS)


EXPORT_ITEM_LINK_IDS_SQL = f"""
    WITH {RESOURCE_CTES}
    SELECT id AS item_id, (entry->>'$.attributes.nid')::BIGINT AS nid, entry->>'$.attributes.title' AS title,
        {", ".join(f"{join_non_null(_link_values_sql(name))} AS {name}" for name in ITEM_LISTS)}
    FROM latest WHERE resource_type = 'node--collection_item'"""


def build_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exported records for the six catalog tables, with their links and extra attribute names."""
    return snapshot.describe_records(
        snapshot.get_latest_records(_read_api_documents(spark, data_dir))
    )


BUILD_CATALOG_SNAPSHOT_SQL = f"""
    WITH {RESOURCE_CTES}, {SITE_TABLE_CTES},
    records AS (
        FROM (SELECT *, 0 AS part FROM resources UNION ALL BY NAME SELECT *, 1 AS part FROM included)
            JOIN site_tables ON starts_with(resource_type || ' ', type_prefix)
        QUALIFY row_number() OVER (
            PARTITION BY table_name, id ORDER BY fetched_at DESC, doc_id DESC, part DESC, pos DESC) = 1),
    related AS (
        SELECT *, json_extract(entry, '$.relationships.' || field || '.data') AS data, {link_ids("data")} AS ids
        FROM (SELECT *, unnest(link_names) AS field FROM records)),
    linked AS (
        SELECT table_name, id, string_agg(field || '=' || target, '|' ORDER BY field, place) AS cell
        FROM (SELECT *, unnest(ids) AS target, generate_subscripts(ids, 1) AS place FROM related) GROUP BY ALL),
    further AS (
        SELECT table_name, id, string_agg(column_name, '|' ORDER BY column_name) AS names
        FROM (SELECT table_name, id, unnest(json_keys(entry, '$.attributes')) AS column_name FROM records)
            ANTI JOIN information_schema.columns USING (table_name, column_name)
        GROUP BY ALL)
    SELECT table_name, id, try_cast(json_extract_string(entry, '$.attributes.' || number_name) AS BIGINT) AS number,
        json_extract_string(entry, '$.attributes.' || label_name) AS label, coalesce(cell, '') AS links,
        coalesce(names, '') AS other_attributes
    FROM records LEFT JOIN linked USING (table_name, id) LEFT JOIN further USING (table_name, id)"""


def merge_export_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's main fields and merge action (inserted, updated or kept) after upserting the export."""
    merged = versions.merge_items(
        read_table(spark, data_dir, "site_items"), _read_api_documents(spark, data_dir)
    )
    output_columns = [
        "id",
        "action",
        "nid",
        "changed",
        "title",
        "field_publish_date_year",
        "field_publisher",
    ]
    return merged.select(
        *output_columns, join_or_null("field_subjects").alias("field_subjects")
    )


_ITEM_VERSIONS = f"""
    versions AS (
        SELECT id, entry, (entry->>'$.attributes.changed')::BIGINT AS changed, entry->>'$.attributes.title' AS title,
            (entry->>'$.attributes.nid')::BIGINT AS nid,
            (entry->>'$.attributes.field_publish_date_year')::INT AS field_publish_date_year,
            {_link_values_sql("field_subjects")} AS subject_ids
        FROM resources WHERE resource_type = 'node--collection_item' AND changed IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, changed ORDER BY fetched_at DESC, doc_id DESC, pos DESC) = 1)"""

MERGE_EXPORT_INTO_CATALOG_SQL = f"""
    WITH {RESOURCE_CTES}, {_ITEM_VERSIONS},
    newer AS (
        SELECT id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
            v.nid, v.changed, v.title, v.field_publish_date_year,
            CASE WHEN json_exists(entry, '$.relationships.field_publisher')
                 THEN {_link_values_sql("field_publisher")}[1] ELSE s.field_publisher END AS field_publisher,
            CASE WHEN json_exists(entry, '$.relationships.field_subjects')
                 THEN {join_non_null("subject_ids")} ELSE {join_non_null("s.field_subjects")} END AS field_subjects
        FROM versions v LEFT JOIN site_items s USING (id) WHERE s.id IS NULL OR v.changed > s.changed
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY v.changed DESC) = 1)
    SELECT * FROM newer
    UNION ALL
    SELECT id, 'kept', nid, changed, title, field_publish_date_year, field_publisher, {join_non_null("field_subjects")}
    FROM site_items ANTI JOIN newer USING (id)"""


def item_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each exported item, with the fields changed in each version."""
    return versions.build_change_history(_read_api_documents(spark, data_dir))


ITEM_CHANGE_HISTORY_SQL = f"""
    WITH {RESOURCE_CTES}, {_ITEM_VERSIONS},
    states AS (
        SELECT *, list_sort(list_distinct(list_filter(subject_ids, lambda s: s <> 'missing'))) AS live,
            coalesce({join_non_null("live")}, '') AS field_subjects
        FROM versions)
    SELECT id, changed AS valid_from, lead(changed) OVER w AS valid_to, (row_number() OVER w)::INT AS version,
        title, field_publish_date_year, field_subjects,
        CASE WHEN row_number() OVER w > 1 THEN concat_ws('|',
            CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END,
            CASE WHEN field_publish_date_year IS DISTINCT FROM lag(field_publish_date_year) OVER w
                 THEN 'field_publish_date_year' END,
            CASE WHEN field_subjects <> lag(field_subjects) OVER w THEN 'field_subjects' END) END AS changed_fields
    FROM states WINDOW w AS (PARTITION BY id ORDER BY changed)"""


def audit_export_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each paginated export's next links and report whether they terminate, hit an unfetched page or loop."""
    return paging.follow_pages(
        paging.latest_pages(_read_api_documents(spark, data_dir))
    )


FOLLOW_EXPORT_PAGES_SQL = f"""
    WITH RECURSIVE {RESOURCE_CTES},
    latest_pages AS (
        SELECT url, len(main_entries) AS size, doc->>'$.links.next.href' AS next_url
        FROM envelopes WHERE envelope = 'page'
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1),
    walks AS (
        SELECT url AS start_url, [url] AS visited, size AS entry_count, next_url
        FROM latest_pages WHERE NOT contains(url, 'page[offset]')
        UNION ALL
        SELECT start_url, list_append(visited, p.url), entry_count + size, p.next_url
        FROM walks w JOIN latest_pages p ON p.url = w.next_url WHERE NOT list_contains(visited, p.url))
    SELECT start_url,
        CASE WHEN next_url IS NULL THEN 'complete' WHEN list_contains(visited, next_url) THEN 'loop'
             ELSE 'broken' END AS status,
        len(visited) AS page_count, entry_count, visited[-1] AS last_url,
        CASE WHEN status = 'broken' THEN next_url END AS resume_url
    FROM walks QUALIFY row_number() OVER (PARTITION BY start_url ORDER BY len(visited) DESC) = 1"""
