"""Queries that propose merges, matches and missing values to catalogers."""

from pyspark.sql import DataFrame, SparkSession

from songshelf.operators.curation import (
    collaborators,
    duplicates,
    homonyms,
    people,
    similarity,
    subject_model,
    terms,
    year_model,
)
from songshelf.plans.sql_parts import ITEM_LINK_CTES, SHEET_PIECE_CTES, trim
from songshelf.sources.tables import read_table, read_tables


def merge_duplicate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate terms that differ only by case or surrounding whitespace, and map each to its merge target."""
    return terms.plan_merges(*read_tables(spark, data_dir, "site_terms", "site_items"))


MERGE_DUPLICATE_TERMS_SQL = f"""
    WITH {ITEM_LINK_CTES},
    counted AS (
        SELECT id, tid, taxonomy, name, count(item_id) AS item_count
        FROM site_terms LEFT JOIN term_links ON term_id = id GROUP BY ALL)
    SELECT id AS term_id, taxonomy, name, item_count, first_value(id) OVER w AS survivor_id,
        first_value(name) OVER w AS survivor_name
    FROM counted WINDOW w AS (PARTITION BY taxonomy, lower({trim("name")}) ORDER BY item_count DESC, tid, id)
    QUALIFY id <> survivor_id"""


def group_person_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authority records that are variants of the same name for a cataloger to merge."""
    return people.group_name_variants(
        *read_tables(spark, data_dir, "site_people", "site_credits")
    )


GROUP_PERSON_VARIANTS_SQL = r"""
    WITH keyed AS (
        SELECT p.id, nid, title, count(c.id) AS credit_count,
            array_to_string(list_sort(regexp_extract_all(lower(strip_accents(title)), '[\pL\p{Nd}]+')), ' ') AS name_key
        FROM site_people p LEFT JOIN site_credits c ON field_name = p.id GROUP BY p.id, nid, title)
    SELECT id AS person_id, title, name_key, count(*) OVER (PARTITION BY name_key) AS group_size, credit_count,
        first_value(id) OVER (PARTITION BY name_key ORDER BY credit_count DESC, nid, id) AS preferred_id
    FROM keyed WHERE name_key <> '' QUALIFY group_size > 1"""


def suggest_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each name that the load would create to existing people within an edit distance of one."""
    return people.find_fuzzy_matches(
        *read_tables(spark, data_dir, "load_sheet", "site_people")
    )


SUGGEST_PERSON_MATCHES_SQL = f"""
    WITH {SHEET_PIECE_CTES},
    known AS (SELECT id, {trim("title")} AS title FROM site_people),
    pairs AS (
        SELECT n.title AS new_title, id, k.title, lower(n.title) AS a, lower(k.title) AS b
        FROM (SELECT title FROM name_uses EXCEPT SELECT title FROM known) n
            JOIN known k ON abs(length(lower(n.title)) - length(lower(k.title))) <= 1)
    SELECT new_title, id AS person_id, title AS existing_title, (a <> b)::INT AS distance FROM pairs
    WHERE list_bool_or(list_transform(range(greatest(length(a), length(b))), lambda i: left(a, i) = left(b, i)
        AND (a[i + 2:] = b[i + 2:] OR a[i + 2:] = b[i + 1:] OR a[i + 1:] = b[i + 2:])))"""


def split_homonym_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate sheet credits whose name matches multiple people, using years, publishers and collaborators."""
    table_names = (
        "load_sheet",
        "site_people",
        "site_credits",
        "site_items",
        "site_terms",
    )
    return homonyms.split_credits(*read_tables(spark, data_dir, *table_names))


def rank_people_by_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the collaboration graph to prioritize records for review."""
    return collaborators.rank_collaborators(
        *read_tables(spark, data_dir, "site_items", "site_credits", "site_people")
    )


RANK_COLLABORATORS_SQL = f"""
    WITH RECURSIVE {ITEM_LINK_CTES},
    seats AS (
        SELECT DISTINCT item_id, p.id
        FROM credit_links JOIN site_credits c ON c.id = credit_id JOIN site_people p ON p.id = field_name),
    edges AS (
        SELECT a.id AS person_id, b.id AS neighbor, count(*) / sum(count(*)) OVER (PARTITION BY a.id) AS share
        FROM seats a JOIN seats b ON a.item_id = b.item_id AND a.id <> b.id GROUP BY a.id, b.id),
    nodes AS (SELECT person_id, count(*) AS neighbor_count, count(*) OVER () AS size FROM edges GROUP BY person_id),
    ranks AS (
        SELECT 0 AS step, person_id, size, 1 / size AS score FROM nodes
        UNION ALL
        SELECT step + 1, neighbor, size, 0.15::DOUBLE / size + 0.85::DOUBLE * sum(score * share)
        FROM ranks JOIN edges USING (person_id) WHERE step < 20 GROUP BY step, neighbor, size)
    SELECT person_id, neighbor_count, score FROM ranks JOIN nodes USING (person_id) WHERE step = 20"""


def cluster_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items that are likely copies or reissues of the same piece."""
    return duplicates.find_duplicate_clusters(read_table(spark, data_dir, "site_items"))


CLUSTER_DUPLICATE_ITEMS_SQL = f"""
    WITH RECURSIVE evidence AS (
        FROM (SELECT id, 'mark' AS sort, field_box AS scope, field_item_id AS text FROM site_items
              UNION ALL SELECT id, 'line', 'catalog', lower({trim("field_first_line")}) FROM site_items
              UNION ALL SELECT id, 'title', nullif(field_publisher, 'missing'), lower({trim("field_full_title")})
              FROM site_items)
        WHERE scope <> '' AND text <> ''),
    edges AS (SELECT DISTINCT a.id, b.id AS other FROM evidence a JOIN evidence b USING (sort, scope, text)),
    reach AS (
        SELECT id AS item_id, other FROM edges
        UNION SELECT item_id, edges.other FROM reach JOIN edges ON edges.id = reach.other)
    SELECT item_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY item_id HAVING cluster_size > 1"""


def find_similar_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with nearly identical titles and first lines, as candidates to flag as duplicates."""
    return similarity.find_similar_items(read_table(spark, data_dir, "site_items"))


SIMILAR_ITEM_PAIRS_SQL = r"""
    WITH worded AS (
        SELECT id, list_distinct(
            regexp_extract_all(lower(concat_ws(' ', field_full_title, field_first_line)), '[\pL\p{Nd}]+')) AS words
        FROM site_items),
    uses AS (SELECT id, len(words) AS size, unnest(words) AS word FROM worded WHERE len(words) >= 6)
    SELECT a.id AS item_id, b.id AS other_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM uses a JOIN uses b ON a.word = b.word AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""


def suggest_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three subjects per untagged or held-out item, using a model trained on the other tagged items' text."""
    return subject_model.suggest_for_catalog(
        *read_tables(spark, data_dir, "site_items", "site_terms")
    )


def estimate_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a year for each undated or held-out item, using a model trained on the other dated items."""
    return year_model.estimate_years(
        *read_tables(spark, data_dir, "site_items", "site_credits")
    )
