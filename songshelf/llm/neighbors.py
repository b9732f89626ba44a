"""Exact top-k search over embeddings using a vector-approximation file (VA-file).

``build_index`` packs the vectors into pages within each input partition, without a shuffle; the pages can be stored as
a table. ``search`` partitions the queries into blocks and the pages into lanes; each (block, lane) pair is a tile. A
task holds one block in memory, streams one lane, and emits only the top k for each query. Neither side is broadcast or
collected, so both can be arbitrarily large. Blocks are processed in rounds and each round's results are written out, so
a shuffle never holds more than a few copies of the index.

Edge cases: rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are
treated as zero-padded, so an empty vector is the origin. Ties are broken by the smaller id. Duplicate rows are returned
once per copy, while duplicate queries are deduplicated. An empty index or query set gives an empty result. Other
columns are ignored, regardless of their names.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from songshelf.functions.columns import quoted
from songshelf.llm.approximations import (
    EUCLIDEAN,
    INNER_PRODUCT,
    BoundingBoxes,
    Page,
    TopKSearch,
    quantize_vectors,
)
from songshelf.sources.scratch import materialize, create_scratch_folder

_PAGE_SCHEMA = (
    "dimensions long, bits long, component_type string, ids binary, copies_before binary, marks binary, cells binary,"
    " vectors binary"
)
_QUERY_GROUP_SCHEMA = "dimensions long, ids binary, vectors binary"
# Comparing a page with a query group produces 4,096 x 128 matrices of bounds. High-dimensional vectors get fewer rows.
_PAGE_ROWS = 4_096
_GROUP_ROWS = 128
_MAX_COMPONENTS = 1 << 20
_BLOCKS_PER_WAVE = 4


def build_index(
    df: DataFrame, *, key: str = "vec_id", vector: str = "embedding", bits: int = 6
) -> DataFrame:
    """Pack valid rows into pages, quantizing each component to ``bits`` bits. ``key`` must be an integer column."""
    if not 1 <= bits <= 8:
        raise ValueError(f"A cell takes 1 to 8 bits, not {bits}")

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _iter_matrices(batches, _PAGE_ROWS):
            yield pa.RecordBatch.from_pylist(
                [quantize_vectors(ids, vectors, bits)._asdict()]
            )

    return _select_vectors(df, key, vector).mapInArrow(build_pages, _PAGE_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    metric: str = INNER_PRODUCT,
    skip_own_id: bool = True,
    block_bytes: int = 32 << 20,
    lane_pages: int = 256,
) -> DataFrame:
    """Return up to ``k`` nearest neighbors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the ``inner_product``, highest first, or the squared ``euclidean`` distance, lowest first. For integer
    vectors it is an exact long, clamped to the range of that type; otherwise it is a double.

    The index is read more than once, so it should be materialized. Each tile has about ``block_bytes`` of queries and
    ``lane_pages`` pages; neither setting affects the result.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"Ask for at least one row by {INNER_PRODUCT} or {EUCLIDEAN}, not for {k} by {metric}"
        )
    spark = index.sparkSession
    num_pages, has_floats = index.agg(
        F.count("*"), F.bool_or(F.col("component_type").contains("f"))
    ).first()
    distinct_queries = _select_vectors(
        queries, key, vector, as_doubles=has_floats
    ).distinct()
    is_integral = isinstance(
        distinct_queries.schema["vector"].dataType.elementType, IntegralType
    )
    groups = materialize(
        distinct_queries.mapInArrow(_query_groups, _QUERY_GROUP_SCHEMA)
    )

    total_blocks = max(
        1,
        math.ceil(
            (groups.agg(F.sum(F.length("vectors"))).first()[0] or 0) / block_bytes
        ),
    )
    blocks_per_round = min(total_blocks, _BLOCKS_PER_WAVE)
    num_rounds = math.ceil(total_blocks / _BLOCKS_PER_WAVE)
    lanes_for_parallelism = min(
        num_pages, math.ceil(spark.sparkContext.defaultParallelism / blocks_per_round)
    )
    num_lanes = max(1, lanes_for_parallelism, math.ceil(num_pages / lane_pages))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for _, tile in groupby(records, itemgetter("tile")):
            yield from _search_tile(
                tile, np.int64 if is_integral else np.float64, k, metric, skip_own_id
            )

    schema = f"query_group long, asker long, query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    rank = F.row_number().over(
        Window.partitionBy("query_group", "asker").orderBy(F.desc("score"), "vec_id")
    )
    score = F.col("score") if metric == INNER_PRODUCT else F.abs("score")
    output_path = create_scratch_folder(spark)
    for round_index in range(num_rounds):
        round_groups = groups.filter(
            F.pmod(F.hash("ids"), F.lit(num_rounds)) == round_index
        )
        hits = _build_tiles(
            round_groups, blocks_per_round, index, num_lanes
        ).mapInArrow(search_tiles, schema)
        ranked = hits.select(
            "query_id", rank.alias("rank"), "vec_id", score.alias("score")
        )
        ranked.filter(F.col("rank") <= k).write.mode("append").parquet(output_path)
    return spark.read.parquet(output_path)


def _select_vectors(
    df: DataFrame, key: str, vector: str, as_doubles: bool = False
) -> DataFrame:
    """Select non-null ``id`` and ``vector`` (longs or doubles). ``_iter_matrices`` drops invalid vectors later."""
    selected = df.select(
        quoted(key).cast("long").alias("id"), quoted(vector).alias("vector")
    )
    use_longs = (
        isinstance(selected.schema["vector"].dataType.elementType, IntegralType)
        and not as_doubles
    )
    return selected.withColumn(
        "vector", F.col("vector").cast("array<long>" if use_longs else "array<double>")
    ).dropna()


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of ids and equal-length vectors, dropping vectors with null or non-finite components."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths).tolist():
            subset = batch.filter(lengths == length)
            components = subset["vector"].flatten()
            shape = (len(subset), length)
            finite = (
                pc.is_finite(components)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
                .reshape(shape)
                .all(1)
            )
            ids = subset["id"].to_numpy()[finite]
            vectors = components.fill_null(0).to_numpy().reshape(shape)[finite]
            if len(ids):
                num_chunks = min(
                    len(ids),
                    math.ceil(max(len(ids) / max_rows, vectors.size / _MAX_COMPONENTS)),
                )
                yield from zip(
                    np.array_split(ids, num_chunks), np.array_split(vectors, num_chunks)
                )


def _query_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _iter_matrices(batches, _GROUP_ROWS):
        group = {
            "dimensions": vectors.shape[1],
            "ids": ids.tobytes(),
            "vectors": vectors.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([group])


def _build_tiles(
    groups: DataFrame, num_blocks: int, index: DataFrame, num_lanes: int
) -> DataFrame:
    """Partition by ``tile``, with query groups before pages. Assignment by content hash keeps retries deterministic."""
    lane_ids, block_ids = (
        F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
        for size in (num_lanes, num_blocks)
    )
    keyed = groups.withColumn("query_group", F.xxhash64("ids", "vectors"))
    queries = keyed.withColumn(
        "block", F.pmod("query_group", F.lit(num_blocks))
    ).withColumn("lane", lane_ids)
    pages = index.withColumn(
        "lane", F.pmod(F.xxhash64("ids", "cells"), F.lit(num_lanes))
    ).withColumn("block", block_ids)
    tile_id = (F.col("block") * num_lanes + F.col("lane")).cast("int")
    tiled = queries.unionByName(pages, allowMissingColumns=True).withColumn(
        "tile", tile_id
    )
    return tiled.repartitionById(num_blocks * num_lanes, "tile").sortWithinPartitions(
        "tile", F.isnull("query_group")
    )


def _search_tile(
    tile: Iterable[dict], dtype: type, k: int, metric: str, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    searches = []
    for record in tile:
        if record["query_group"] is not None:
            ids = np.frombuffer(record["ids"], np.int64)
            vectors = np.frombuffer(record["vectors"], dtype).reshape(
                len(ids), record["dimensions"]
            )
            searches.append(
                (
                    record["query_group"],
                    ids,
                    TopKSearch(ids, vectors, k, metric, skip_own_id),
                )
            )
        elif searches:
            boxes = BoundingBoxes(Page(*(record[name] for name in Page._fields)), k)
            for _, _, group_search in searches:
                group_search.scan(boxes)
    for group_id, ids, result in searches:
        columns = (
            np.full(len(result.ids), group_id),
            result.askers,
            ids[result.askers],
            result.ids,
            result.scores,
        )
        yield pa.record_batch(
            list(columns), ["query_group", "asker", "query_id", "vec_id", "score"]
        )
