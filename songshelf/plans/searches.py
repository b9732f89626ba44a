"""Queries that search the catalog and resolve references between its records."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.functions.links import valid_year_or_null
from songshelf.operators.catalog import links, readable, searching
from songshelf.plans.sql_parts import ITEM_LINK_CTES, child_ids, join_non_null, trim
from songshelf.site import CHILD_LISTS, TERM_LISTS
from songshelf.sources.tables import read_table, read_tables, read_work_list

_DESCRIPTION = ("nid", "title", "field_box", "field_item_id", "field_publish_date_text")
_SHOWN = (*_DESCRIPTION, *searching.ITEM_LISTS)
_SHOWN_SQL = ", ".join(
    [
        *(f"i.{name}" for name in _DESCRIPTION),
        *(f"{join_non_null(name)} AS {name}" for name in TERM_LISTS),
        *(f"{join_non_null(child_ids(name))} AS {name}" for name in CHILD_LISTS),
    ]
)


def find_items_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all items tagged with each subject in the search list."""
    search_list = read_work_list(spark, data_dir, "subject_search")
    matches = searching.items_by_subject(
        search_list, *read_tables(spark, data_dir, "site_terms", "site_items")
    )
    return matches.select("subject_searched", "item_id", "times_listed", *_SHOWN)


FIND_ITEMS_BY_SUBJECT_SQL = f"""
    WITH {ITEM_LINK_CTES},
    wanted AS (
        SELECT w.subjects AS name, count(*) AS times_listed FROM work_lists w WHERE kind = 'subject_search' GROUP BY 1),
    hits AS (
        SELECT DISTINCT name AS subject_searched, item_id, times_listed
        FROM wanted JOIN subjects USING (name) JOIN tagged ON subject_id = id)
    SELECT hits.*, {_SHOWN_SQL} FROM hits JOIN site_items i ON i.id = item_id"""


def find_items_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all items whose free-text date contains a publication year for which copyright is expiring."""
    matches = searching.items_by_year(read_table(spark, data_dir, "site_items"))
    return matches.select("year_searched", "item_id", *_SHOWN)


FIND_ITEMS_BY_YEAR_SQL = f"""
    SELECT year_searched, id AS item_id, {_SHOWN_SQL}
    FROM (SELECT *, unnest(['1924', '1925', '1926', '1927', '1928']) AS year_searched FROM site_items) i
    WHERE contains(field_publish_date_text, year_searched)"""


def find_years_in_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item without a valid year, match its free-text date against the valid years of all other items."""
    items = read_table(spark, data_dir, "site_items")
    years = items.select(valid_year_or_null().alias("year"))
    matches = searching.find_items_by_year_table(
        years, items.filter(valid_year_or_null().isNull())
    )
    return matches.select("year_searched", "item_id", *_DESCRIPTION)


FIND_YEARS_IN_DATES_SQL = f"""
    SELECT year_searched, id AS item_id, {", ".join(_DESCRIPTION)}
    FROM (SELECT DISTINCT field_publish_date_year::VARCHAR AS year_searched
          FROM site_items WHERE field_publish_date_year BETWEEN 1500 AND 2100)
        JOIN site_items ON contains(field_publish_date_text, year_searched)
    WHERE coalesce(field_publish_date_year, 0) NOT BETWEEN 1500 AND 2100"""


def find_items_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items matching each public URL in the search list."""
    search_list = read_work_list(spark, data_dir, "url_search")
    matches = searching.items_by_url(
        search_list, read_table(spark, data_dir, "site_items")
    )
    return matches.select("row_id", "item_id", *_SHOWN)


FIND_ITEMS_BY_URL_SQL = f"""
    SELECT row_id, i.id AS item_id, {_SHOWN_SQL}
    FROM (SELECT row_id, string_split(rtrim(link, '/'), '/') AS segments FROM work_lists WHERE kind = 'url_search')
        JOIN site_items i ON field_box = segments[-2] AND field_item_id = segments[-1]"""


def find_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored files matching each filename in the search list, and flag unmatched filenames."""
    search_list = read_work_list(spark, data_dir, "file_search")
    return searching.files_by_name(
        search_list, read_table(spark, data_dir, "site_files")
    )


FIND_FILES_BY_NAME_SQL = f"""
    SELECT filename, id AS file_id, uri.url AS url, CASE WHEN id IS NULL THEN 'not found' ELSE 'found' END AS status,
        times_listed
    FROM (SELECT {trim("filename")} AS filename, count(*) AS times_listed
          FROM work_lists WHERE kind = 'file_search' AND filename IS NOT NULL GROUP BY 1)
        LEFT JOIN site_files USING (filename)"""


def list_item_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image records, scans and PDF of each item in the search list."""
    search_list = read_work_list(spark, data_dir, "asset_search").select(
        "row_id", "item_id", "file_identifier"
    )
    assets = searching.get_item_assets(
        search_list,
        *read_tables(spark, data_dir, "site_items", "site_images", "site_files"),
    )
    return assets.select(
        "row_id",
        "kind",
        "paragraph_id",
        "file_id",
        "item_id",
        "file_identifier",
        "filename",
        "filesize",
    )


LIST_ITEM_ASSETS_SQL = f"""
    WITH {ITEM_LINK_CTES},
    shown AS (
        SELECT DISTINCT item_id, image_id, field_item_image.id AS file_id
        FROM image_links JOIN site_images ON id = image_id),
    assets AS (
        SELECT item_id, 'image' AS kind, image_id AS paragraph_id, file_id, filename, filesize
        FROM shown LEFT JOIN site_files ON id = file_id
        UNION ALL
        SELECT item_id, 'file', NULL, file_id, filename, NULL
        FROM (SELECT item_id, file_id FROM shown UNION SELECT id, field_pdf FROM site_items)
            JOIN site_files ON id = file_id)
    SELECT row_id, a.kind, a.paragraph_id, a.file_id, item_id, file_identifier, a.filename, a.filesize
    FROM work_lists w JOIN assets a USING (item_id) WHERE w.kind = 'asset_search'"""


def look_up_listed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich work list rows that reference an item with its current ``nid``, title and public path for review."""
    work_lists, items = read_tables(spark, data_dir, "work_lists", "site_items")
    item_refs = work_lists.filter("item_id IS NOT NULL").select(
        "row_id", "kind", "item_id"
    )
    return searching.look_up_records(
        item_refs, items, "item_id", ["nid", "title", "path.alias"]
    )


LOOK_UP_LISTED_ITEMS_SQL = """
    SELECT row_id, kind, item_id, nid, title, path.alias AS alias, id IS NOT NULL AS found
    FROM work_lists LEFT JOIN site_items ON id = item_id WHERE item_id IS NOT NULL"""


def first_items_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of items for each subject."""
    return searching.get_first_items_per_subject(
        *read_tables(spark, data_dir, "site_items", "site_terms")
    )


FIRST_ITEMS_PER_SUBJECT_SQL = f"""
    WITH {ITEM_LINK_CTES}
    SELECT subject_id AS term_id, (row_number() OVER (PARTITION BY subject_id ORDER BY nid, item_id))::INT AS place,
        name, item_id, nid, count(*) OVER (PARTITION BY subject_id) AS total_items
    FROM tagged JOIN subjects s ON s.id = subject_id JOIN site_items i ON i.id = item_id QUALIFY place <= 50"""


def expand_item_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each item's credits and join them to the people and roles they reference."""
    table_names = ("site_items", "site_credits", "site_people", "site_terms")
    return links.expand_credits(*read_tables(spark, data_dir, *table_names))


EXPAND_ITEM_CREDITS_SQL = f"""
    WITH {ITEM_LINK_CTES},
    roles AS (
        SELECT id AS credit_id, unnest(field_roles) AS role_id, generate_subscripts(field_roles, 1) - 1 AS role_pos
        FROM site_credits)
    SELECT item_id, pos::INT AS credit_pos, role_pos::INT AS role_pos, credit_id, field_name AS person_id,
        p.title AS person_title, role_id, t.name AS role_name
    FROM credit_links LEFT JOIN roles USING (credit_id) LEFT JOIN site_credits c ON c.id = credit_id
        LEFT JOIN site_people p ON p.id = field_name LEFT JOIN site_terms t ON t.id = role_id"""


def catalog_to_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the full catalog into a human-readable sheet, resolving IDs to names."""
    table_names = (
        "site_items",
        "site_terms",
        "site_credits",
        "site_people",
        "site_images",
        "site_files",
    )
    return readable.build_readable_sheet(*read_tables(spark, data_dir, *table_names))


CATALOG_TO_SHEET_SQL = f"""
    WITH {ITEM_LINK_CTES},
    named AS (
        SELECT item_id, 'subjects' AS heading, id, name, pos FROM subject_links JOIN site_terms ON id = subject_id
        UNION ALL
        SELECT item_id, 'role ' || role_name, person_id, person_title, credit_pos FROM ({EXPAND_ITEM_CREDITS_SQL})
        UNION ALL
        SELECT item_id, 'image', f.id, filename, pos
        FROM image_links JOIN site_images m ON m.id = image_id JOIN site_files f ON f.id = field_item_image.id),
    lists AS (
        SELECT item_id, heading, string_agg(name, '|' ORDER BY pos) AS names
        FROM (SELECT item_id, heading, id, name, min(pos) AS pos FROM named GROUP BY ALL) GROUP BY ALL)
    SELECT i.id AS item_id, title, field_box, field_item_id, t.name AS publisher,
        max(names) FILTER (heading = 'subjects') AS subjects, max(names) FILTER (heading = 'role composer') AS composer,
        max(names) FILTER (heading = 'role lyricist') AS lyricist,
        max(names) FILTER (heading = 'role arranger') AS arranger, max(names) FILTER (heading = 'image') AS image,
        f.filename AS pdf
    FROM site_items i LEFT JOIN site_terms t ON t.id = field_publisher LEFT JOIN site_files f ON f.id = field_pdf
        LEFT JOIN lists ON lists.item_id = i.id
    GROUP BY ALL"""
