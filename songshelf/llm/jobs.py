"""Jobs and CLI commands that run the corpus operators on Parquet tables and write to an ``output`` directory.

Like every job in the library, each atomically publishes a new version of its directory. ``<output>/<name>``
resolves to that table in the current version, so jobs can be chained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from songshelf.llm import (
    conversations,
    extraction,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbors,
    packing,
    periodic,
    quality,
    urls,
)
from songshelf.llm.sharding import assign_shards, write_shards
from songshelf.sources.outputs import publishing
from songshelf.sources.sheets import require_columns
from songshelf.sources.stored import resolve_path


def keep_languages(
    spark: SparkSession,
    documents: str,
    output: str,
    labelled: str | None = None,
    languages: Sequence[str] = (),
    min_score: float = 0.65,
) -> None:
    """Write the ``documents.parquet`` that are clearly in one of ``languages``, or in any known one.

    The languages are learned from the ``text`` and ``lang`` of ``labelled``, by default of the documents themselves.
    """
    model = language.train(
        _read_input_table(spark, labelled or documents, "text", "lang")
    )
    docs = _read_input_table(spark, documents, "text")
    _publish_tables(
        output,
        documents=language.filter_by_language(
            docs, model, min_score=min_score, languages=languages or None
        ),
    )


def keep_good_quality(spark: SparkSession, documents: str, output: str) -> None:
    """Write the ``documents.parquet`` that no quality rule rejects."""
    docs = _read_input_table(spark, documents, "text")
    _publish_tables(
        output, documents=quality.filter_by_rules(docs, quality.order_rules(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, documents: str, output: str, percent: int = 80
) -> None:
    """Write one of each group of near duplicates as ``documents.parquet``, and all groups as ``groups.parquet``."""
    docs = _read_input_table(spark, documents, "doc_id", "text")
    groups = near_duplicates.find_near_duplicate_groups(docs, percent=percent)
    _publish_tables(
        output,
        groups=groups,
        documents=near_duplicates.deduplicate_by_group(docs, groups),
    )


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> None:
    """Mix by a table of ``source`` and ``weight``. Writes ``documents.parquet`` and the ``plan.parquet`` behind it."""
    docs = _read_input_table(spark, documents, "doc_id", "source", "text")
    weights_df = _read_input_table(spark, weights, "source", "weight")
    plan = mixing.plan_mix(
        docs, weights_df, share=share, max_repeats=max_repeats, seed=seed
    )
    _publish_tables(output, plan=plan, documents=mixing.apply_mix(docs, plan))


def scan_licenses(
    spark: SparkSession, documents: str, output: str, min_coverage: float = 0.75
) -> None:
    """Write ``documents.parquet`` with each document's license notices, their places, and the strictest one."""
    _publish_tables(
        output,
        documents=licenses.scan(
            _read_input_table(spark, documents, "text"), min_coverage=min_coverage
        ),
    )


def fingerprint_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    cells: int = fingerprints.DEFAULT_NUM_CELLS,
) -> None:
    """Write ``fingerprints.parquet``, by which later versions can be compared without the old texts."""
    fingerprinted_df = fingerprints.with_fingerprints(
        _read_input_table(spark, documents, "doc_id", "text"), cells=cells
    )
    _publish_tables(
        output, fingerprints=fingerprinted_df.select("doc_id", "fingerprint")
    )


def filter_urls(
    spark: SparkSession, pages: str, labelled: str, output: str, threshold: float = 0.5
) -> None:
    """Train on a table of ``url`` and ``blocked``, and write allowed pages with their scores to ``pages.parquet``."""
    model = urls.train(_read_input_table(spark, labelled, "url", "blocked"))
    classified_df = urls.classify_urls(
        _read_input_table(spark, pages, "url"), model, threshold=threshold
    )
    _publish_tables(output, pages=classified_df.filter("verdict = 'allow'"))


def extract_main_text(spark: SparkSession, pages: str, output: str) -> None:
    """Write ``documents.parquet``: the pages with their article as ``text`` in place of their ``html``."""
    pages_df = _read_input_table(spark, pages, "html")
    _publish_tables(
        output,
        documents=extraction.extract_articles(
            pages_df, extraction.train(pages_df)
        ).drop("html"),
    )


def shard_table(
    spark: SparkSession, table: str, output: str, shards: int, key: str = "doc_id"
) -> None:
    """Write documents, or sequences with the key ``sequence_id``, as ``shards.parquet``, a folder per shard."""
    with publishing(spark, output) as out:
        write_shards(
            assign_shards(_read_input_table(spark, table, key), shards, key=key),
            out.path("shards.parquet"),
        )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer_file: str | None = None,
    prompt: str | None = None,
    tokens: int = 1_024,
    segments: int = 64,
    loss_tokens: int | None = None,
) -> None:
    """Write the padded ``sequences.parquet``. ``prompt`` names a column that goes before the text and bears no loss."""
    limits = packing.SequenceLimits(tokens, segments, loss_tokens)
    docs = _read_input_table(spark, documents, "doc_id", "text")
    packed_df = packing.pack_examples(
        docs, limits, tokenizer_file=tokenizer_file, prompt=prompt
    )
    _publish_tables(output, sequences=packing.build_sequences(packed_df, limits))


def index_vectors(
    spark: SparkSession, embeddings: str, output: str, bits: int = 6
) -> None:
    """Write the vector-approximation file of a table of ``vec_id`` and ``embedding`` as ``index.parquet``."""
    _publish_tables(
        output,
        index=neighbors.build_index(
            _read_input_table(spark, embeddings, "vec_id", "embedding"), bits=bits
        ),
    )


def find_nearest_vectors(
    spark: SparkSession,
    index: str,
    queries: str,
    output: str,
    k: int = 5,
    metric: str = "inner_product",
    keep_own_id: bool = False,
) -> None:
    """Write the exact ``k`` nearest rows of an index to each ``vec_id`` and ``embedding`` as ``neighbors.parquet``."""
    index_df = _read_input_table(spark, index, "cells")
    queries_df = _read_input_table(spark, queries, "vec_id", "embedding")
    _publish_tables(
        output,
        neighbors=neighbors.search(
            index_df, queries_df, k, metric=metric, skip_own_id=not keep_own_id
        ),
    )


def collapse_periodic_runs(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = periodic.MIN_LENGTH,
    min_repeats: int = periodic.MIN_REPEATS,
) -> None:
    """Write ``documents.parquet`` with each looping passage cut down to one period, and the ``runs`` that were cut."""
    runs_df = periodic.find_runs(
        _read_input_table(spark, documents, "text"),
        min_length=min_length,
        min_repeats=min_repeats,
    )
    _publish_tables(
        output,
        documents=runs_df.withColumn("text", runs_df["collapsed"]).drop("collapsed"),
    )


def repair_conversations(spark: SparkSession, turns: str, output: str) -> None:
    """Write the repaired ``conversations.parquet``, and each one's faults and edits as ``report.parquet``."""
    turns_df = _read_input_table(spark, turns, "conv_id", "turn", "role", "text")
    _publish_tables(
        output,
        conversations=conversations.repair(turns_df),
        report=conversations.report_repairs(turns_df),
    )


def _read_input_table(spark: SparkSession, path: str, *needed: str) -> DataFrame:
    table = spark.read.parquet(resolve_path(spark, path))
    require_columns(table, needed, path)
    return table


def _publish_tables(output: str, **tables: DataFrame) -> None:
    with publishing(SparkSession.active(), output) as out:
        for name, table in tables.items():
            out.table(f"{name}.parquet", table)
