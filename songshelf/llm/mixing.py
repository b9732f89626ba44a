"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with probability 0.4.
Independent Bernoulli sampling would miss the target due to sampling variance. The cube method rounds the inclusion
probabilities so that each source's word count and document count both stay on target.

Edge cases: null text has size 0, and a null source is treated as a regular source. Rows are deduplicated on ``doc_id``,
``source`` and ``text``; null IDs are valid. Long texts are counted in full. Ties between documents are broken by a
seeded hash, so reruns are deterministic. Other columns are ignored, regardless of name. Empty input yields empty output.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.llm import cube
from songshelf.llm.frames import number_rows, unused_column_name, word_count
from songshelf.sources.scratch import materialize


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    partitioned = materialize(
        sources.repartitionByRange("unnamed", "source").withColumn(
            "lane", F.spark_partition_id()
        )
    )
    ranked = number_rows(partitioned, "rank", [], "lane", ["unnamed", "source"])
    weight = F.lit([float(value) for value in pattern])[F.col("rank") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Compute ``documents``, ``source_size`` and ``target`` per ``source`` from rows with a ``size`` column.

    The budget, ``share`` times the total size, is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed by weight. Sources without a weight get a target of 0.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weighted = _join_on_source(
        totals, weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    max_target = F.col("source_size") * float(max_repeats)

    scale = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(max_target, F.col("weight") * scale)
            ).drop("weight")
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 2,
    size: Column | None = None,
    seed: int = 0,
    bucket_docs: int = 2_048,
) -> DataFrame:
    """Return a sampling plan with each document's number of ``copies`` and their total size (``taken``).

    The plan also includes ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``identity``, the join key
    for ``apply_mix``. ``size`` defaults to the word count but may be another measure, such as tokens. The result
    depends on the rows and the seed, not on partitioning.

    Each source is hashed into buckets of about ``bucket_docs`` documents to spread large sources over many tasks. The
    few documents left undecided by a flight phase are merged into fewer buckets for another round, until each source
    has a single bucket and the landing phase can run.
    """
    fan_in = bucket_docs // cube.MAX_LANDING_UNITS
    if fan_in < 2:
        raise ValueError(f"bucket_docs must be at least {2 * cube.MAX_LANDING_UNITS}")
    size = (
        word_count(F.col("text"))
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    doc_sizes = materialize(
        docs.groupBy(_document_key().alias("identity"), "doc_id", "source").agg(
            F.max(size).alias("size")
        )
    )
    targets = compute_source_targets(doc_sizes, weights, share, max_repeats)

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = _join_on_source(doc_sizes, targets).withColumns(
        {
            "whole": F.floor(rate),
            "chance": rate - F.floor(rate),
            "buckets": F.ceil(F.col("documents") / bucket_docs),
        }
    )
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs = []
    while not decided_dfs or not units.isEmpty():
        updated_units = materialize(
            _run_flight_phase_by_bucket(
                units, F.xxhash64(F.lit(seed), F.lit(len(decided_dfs)), "identity")
            )
        )
        decided_dfs.append(updated_units.filter(~is_undecided))
        units = updated_units.filter(is_undecided).withColumn(
            "buckets", F.ceil(F.col("buckets") / fan_in)
        )

    copies = (F.col("whole") + F.col("chance")).cast("int")
    return reduce(DataFrame.unionByName, decided_dfs).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "identity",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by emitting the planned number of copies of each document, preserving all columns."""
    key_col = unused_column_name(docs, "identity")
    copies_col = unused_column_name(docs, "copies")
    copy_counts = plan.filter(F.col("copies") > 0).select(
        F.col("identity").alias(key_col), F.col("copies").alias(copies_col)
    )
    sampled_docs = (
        docs.withColumn(key_col, _document_key())
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return sampled_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).select(*map(quoted, docs.columns))


def _document_key() -> Column:
    return F.concat_ws(
        ":", F.hex(F.xxhash64("source", F.isnull("source"), "text")), "doc_id"
    )


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Null-safe left join on ``source``. Spark broadcasts the lookup table only if its measured size is small enough."""
    right_df = lookup_df.withColumnRenamed("source", "other_source")
    return df.join(
        right_df, F.col("source").eqNullSafe(F.col("other_source")), "left"
    ).drop("other_source")


def _run_flight_phase_by_bucket(units: DataFrame, sampling_hash: Column) -> DataFrame:
    bucketed = units.withColumn("lot", sampling_hash).withColumn(
        "bucket", F.pmod("lot", "buckets")
    )
    return bucketed.groupBy("source", "bucket").applyInArrow(
        _run_bucket_flight_phase, bucketed.schema
    )


def _run_bucket_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by("lot")
    rng = np.random.default_rng(abs(units["lot"][0].as_py()))
    sizes = units["size"].to_numpy().astype(float)
    probabilities = cube.run_flight_phase(units["chance"].to_numpy(), sizes, rng)
    if units["buckets"][0].as_py() == 1:
        probabilities = cube.run_landing_phase(probabilities, sizes, rng)
    return units.set_column(
        units.schema.get_field_index("chance"),
        units.field("chance"),
        pa.array(probabilities),
    )
