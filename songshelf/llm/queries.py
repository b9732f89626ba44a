"""Named queries that apply the corpus operators to a directory of tables. Each takes ``(spark, data_dir)``.

Where some of a query's columns can be expressed in SQL, it is followed by a ``..._SQL`` constant with a reference
implementation in plain DuckDB SQL. The tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.llm import (
    extraction,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbors,
    packing,
    quality,
    sharding,
)
from songshelf.llm.frames import utf8_bytes
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
NUM_SHARDS = 16
NUM_NEIGHBORS = 5
QUERY_STRIDE = 50
COMPONENT_SCALE = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, assigning source weights of 5, 2 and 1 round-robin."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=MIX_SHARE,
        max_repeats=2,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return plan_standard_mix(read_documents(spark, data_dir)).drop("identity")


SOURCE_TARGETS_SQL = r"""
    WITH sized AS (
        SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT *, (2 * sum(source_size) OVER later - sum(source_size) OVER () / 2) / sum(weight) OVER later AS level
        FROM sources WINDOW later AS (ORDER BY source_size / weight DESC, source ROWS UNBOUNDED PRECEDING)),
    targets AS (SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels)
    SELECT doc_id, size, source_size, target::DOUBLE AS target
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source"""


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_documents(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = quality.apply_cascade(
        docs, quality.order_rules(docs), measures=metric_names
    )
    n_words = F.col("n_words")
    base_failed = (n_words < quality.MIN_WORDS) | (
        100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * n_words
    )
    return assessed.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


TEXT_COUNTS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    phrases AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER running || ' ' || lead(word, 2) OVER running AS phrase
        FROM placed WINDOW running AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, its shard with 17, and a size and checksum to verify it."""
    digests = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(digests, NUM_SHARDS).select(
        *digests.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    model = language.train(docs.filter(~F.col("held_out")))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive license and all its notices, as ``license:start-end`` joined by ``|``."""
    notices = F.transform(
        "matches",
        lambda match: F.format_string(
            "%s:%d-%d", match.license, match.start, match.end
        ),
    )
    return licenses.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "category",
        "coverage",
        F.size("matches").cast("long").alias("n_notices"),
        F.array_join(notices, "|").alias("notices"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, one block per line, without menus, ads, comments or other boilerplate."""
    pages = read_pages(spark, data_dir)
    extracted = extraction.extract_articles(pages, extraction.train(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at a similarity threshold of 0.85 and flag the document to keep in each group."""
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, data_dir), percent=85
    ).drop("identity")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token id checksum."""
    segments = packing.pack_examples(read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by exact inner product, with components in units of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = COMPONENT_SCALE * component.cast("double")
        return F.when(F.abs(component) < float("inf"), F.floor(scaled))

    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    index = materialize(neighbors.build_index(vectors))
    return neighbors.search(
        index, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBORS
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS whole FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5"""
