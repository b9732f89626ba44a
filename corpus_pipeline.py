"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``run`` materializes each stage as Parquet in the shared scratch directory, so losing an
executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.llm import language, mixing, near_duplicates, packing, quality
from songshelf.llm.queries import read_documents, plan_standard_mix
from songshelf.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts that are null, have no letters or match no language.

    Long texts are scored in full, and texts tied between two languages are dropped. Other columns pass through.
    """
    return language.filter_by_language(docs, language.train(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule, including null and empty texts.

    Long texts are evaluated in full, and duplicate rows get the same result. Other columns pass through.
    """
    return quality.filter_by_rules(docs, quality.order_rules(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate group (similarity >= 0.8).

    Long texts are compared in full, and null or empty texts never match. Other columns pass through.
    """
    return near_duplicates.deduplicate_by_group(
        docs, near_duplicates.find_near_duplicate_groups(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source, including null, meets its target. Copies keep their id.

    Long texts are counted in full, null texts count as zero words, and identical rows count as one document. Other
    columns pass through.
    """
    return mixing.apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks, each with its sequence and offset, for ``packing.build_sequences``.

    Null or empty texts yield only the end token. Long texts are split, never truncated. Other columns are ignored.
    """
    return packing.pack_examples(docs).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
