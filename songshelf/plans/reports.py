"""Queries that summarize the catalog."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.catalog import subjects, summaries
from songshelf.plans.sql_parts import ITEM_LINK_CTES
from songshelf.sources.tables import read_table, read_tables


def term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references to each term, including unused terms, to guide pruning."""
    table_names = ("site_terms", "site_items", "site_credits", "site_images")
    return summaries.term_usage(*read_tables(spark, data_dir, *table_names))


TERM_USAGE_SQL = f"""
    WITH {ITEM_LINK_CTES},
    uses AS (
        SELECT 'item' AS source, item_id AS user_id, term_id FROM term_links
        UNION SELECT 'credit', id, unnest(field_roles) FROM site_credits
        UNION SELECT 'image', id, field_content_type FROM site_images
        UNION SELECT 'child', id, unnest(parent) FROM site_terms)
    SELECT id AS term_id, taxonomy, name, count(*) FILTER (source = 'item') AS item_count,
        count(*) FILTER (source = 'credit') AS credit_count, count(*) FILTER (source = 'image') AS image_count,
        count(*) FILTER (source = 'child') AS child_count, count(source) = 0 AS unused
    FROM site_terms LEFT JOIN uses ON uses.term_id = id GROUP BY ALL"""


def catalog_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published items by subject and decade, with subtotals, for faceted browsing."""
    return summaries.count_facets(
        *read_tables(spark, data_dir, "site_items", "site_terms")
    )


CATALOG_FACET_COUNTS_SQL = f"""
    WITH {ITEM_LINK_CTES},
    facets AS (
        SELECT id, coalesce(subject_id, 'none') AS subject,
            CASE WHEN field_publish_date_year BETWEEN 1500 AND 2100 THEN (field_publish_date_year // 10 * 10)::VARCHAR
                 ELSE 'unknown' END AS period
        FROM site_items LEFT JOIN tagged ON item_id = id WHERE status)
    SELECT coalesce(subject, 'all') AS subject_id, coalesce(period, 'all') AS decade, count(DISTINCT id) AS item_count
    FROM facets GROUP BY CUBE (subject, period) HAVING item_count > 0"""


def subject_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for frequently co-occurring subjects to suggest additional tags."""
    return subjects.compute_cooccurrence(
        *read_tables(spark, data_dir, "site_items", "site_terms")
    )


SUBJECT_COOCCURRENCE_SQL = f"""
    WITH {ITEM_LINK_CTES},
    sized AS (SELECT *, count(*) OVER (PARTITION BY subject_id) AS size FROM tagged)
    SELECT a.subject_id, b.subject_id AS other_id, count(*) AS pair_count, pair_count / a.size AS confidence,
        confidence * (SELECT count(DISTINCT item_id) FROM tagged) / b.size AS lift
    FROM sized a JOIN sized b ON a.item_id = b.item_id AND a.subject_id <> b.subject_id
    GROUP BY a.subject_id, b.subject_id, a.size, b.size HAVING pair_count >= 3"""


def subject_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up item counts for each subject, including all its descendants."""
    return subjects.roll_up_subject_tree(
        *read_tables(spark, data_dir, "site_terms", "site_items")
    )


SUBJECT_TREE_ROLLUP_SQL = f"""
    WITH RECURSIVE {ITEM_LINK_CTES},
    children AS (SELECT DISTINCT unnest(parent) AS parent_id, id AS child_id FROM subjects),
    walks AS (
        SELECT id AS term_id, id AS subject_id, [id] AS visited FROM subjects
        UNION ALL
        SELECT term_id, child_id, list_append(visited, child_id)
        FROM walks JOIN children ON parent_id = subject_id WHERE NOT list_contains(visited, child_id)),
    reach AS (SELECT term_id, subject_id, min(len(visited)) - 1 AS steps FROM walks GROUP BY ALL)
    SELECT term_id, name, count(DISTINCT subject_id) - 1 AS descendant_count, max(steps)::INT AS depth_below,
        count(item_id) FILTER (steps = 0) AS direct_items, count(DISTINCT item_id) AS total_items
    FROM reach JOIN subjects ON id = term_id LEFT JOIN tagged USING (subject_id) GROUP BY ALL"""


def person_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's item count, roles, active years and most frequent publisher."""
    table_names = ("site_people", "site_credits", "site_items", "site_terms")
    return summaries.summarize_people(*read_tables(spark, data_dir, *table_names))


PERSON_CREDIT_SUMMARY_SQL = f"""
    WITH {ITEM_LINK_CTES},
    works AS (
        SELECT field_name AS person_id, item_id, field_roles, field_publisher,
            CASE WHEN field_publish_date_year BETWEEN 1500 AND 2100 THEN field_publish_date_year END AS year
        FROM credit_links JOIN site_credits c ON c.id = credit_id JOIN site_items i ON i.id = item_id),
    held AS (
        SELECT person_id, string_agg(DISTINCT name, '|' ORDER BY name) AS roles
        FROM (SELECT person_id, unnest(field_roles) AS id FROM works) JOIN site_terms USING (id) GROUP BY ALL),
    houses AS (
        SELECT person_id, id AS main_publisher_id FROM works JOIN site_terms ON id = field_publisher
        GROUP BY person_id, id
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(DISTINCT item_id) DESC, id) = 1)
    SELECT person_id, title, count(DISTINCT item_id) AS item_count, roles, min(year) AS first_year,
        max(year) AS last_year, main_publisher_id
    FROM (SELECT id AS person_id, title FROM site_people)
        LEFT JOIN works USING (person_id) LEFT JOIN held USING (person_id) LEFT JOIN houses USING (person_id)
    GROUP BY ALL"""


def storage_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total bytes of stored scans and PDFs per archive box."""
    return summaries.storage_by_box(
        *read_tables(spark, data_dir, "site_items", "site_images", "site_files")
    )


STORAGE_BY_BOX_SQL = f"""
    WITH {ITEM_LINK_CTES},
    owned AS (
        SELECT item_id, file_id, filesize
        FROM (SELECT id AS item_id, field_pdf AS file_id FROM site_items
              UNION SELECT item_id, field_item_image.id FROM image_links JOIN site_images ON id = image_id)
            JOIN site_files ON id = file_id)
    SELECT field_box, count(DISTINCT id) AS item_count, count(DISTINCT file_id) AS file_count,
        coalesce(sum(filesize) FILTER (mention = 1), 0)::BIGINT AS total_bytes,
        count(*) FILTER (file_id IS NULL) AS items_without_files
    FROM (SELECT *, row_number() OVER (PARTITION BY field_box, file_id) AS mention
          FROM site_items LEFT JOIN owned ON item_id = id)
    GROUP BY field_box"""


def approx_publisher_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's item count and approximate distinct counts of subjects and people."""
    return summaries.summarize_publishers(
        *read_tables(spark, data_dir, "site_items", "site_credits")
    )


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles per media type to detect low-quality scans and plan storage."""
    return summaries.estimate_file_size_quantiles(
        read_table(spark, data_dir, "site_files")
    )
