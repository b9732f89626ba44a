"""Graph algorithms built on iterative joins. Each iteration is materialized to shared scratch storage to truncate lineage."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.operators.skew import lookup_join
from songshelf.sources.scratch import materialize

_JOINS_PER_CHECKPOINT = 8


def connected_components(
    edges: DataFrame, union_find_threshold: int = 100_000
) -> DataFrame:
    """Label each ``node`` of the undirected ``src``-``dst`` edges with its connected ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    lowest-hash node among itself and its neighbors. The graph shrinks by a constant fraction per iteration, even for
    long chains, and fully contracted components drop out. Once contraction leaves at most ``union_find_threshold``
    edges, a single task finishes with union-find, avoiding many nearly empty iterations. Nodes with no edge to another
    node are omitted. Each label is one of the component's nodes.
    """
    merge_maps = []
    edges = materialize(_normalize_edges(edges))
    while edge_count := edges.count():
        if merge_maps and edge_count <= union_find_threshold:
            merge_maps.append(_run_union_find(edges))
            break
        merge_maps.append(_choose_merge_targets(edges, seed=len(merge_maps)))
        for endpoint in ("src", "dst"):
            joined = lookup_join(
                edges, merge_maps[-1].toDF(endpoint, "target"), endpoint, "inner"
            )
            edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = materialize(_normalize_edges(edges))

    labels = edges.limit(0).select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    )
    for join_count, merge_map in enumerate(reversed(merge_maps), start=1):
        propagated = lookup_join(
            merge_map, labels.withColumnRenamed("node", "target"), "target"
        )
        labels = propagated.select(
            "node", F.coalesce("component", "target").alias("component")
        )
        if join_count % _JOINS_PER_CHECKPOINT == 0:
            labels = materialize(labels)
    return labels


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` from each ``src`` to every other reachable ``dst``. Edges are directed and may form cycles.

    Each iteration extends only the longest known paths, by any known path, so the search depth doubles.
    """
    paths = (
        edges.filter(F.col("src") != F.col("dst"))
        .select("src", "dst", F.lit(1).alias("steps"))
        .distinct()
    )
    depth = 1
    while True:
        frontier = paths.filter(F.col("steps") == depth).select(
            "src", F.col("dst").alias("via")
        )
        extended = lookup_join(
            frontier, paths.withColumnRenamed("src", "via"), "via", "inner"
        ).select("src", "dst", (F.col("steps") + depth).alias("steps"))
        candidates = paths.unionByName(extended.filter(F.col("src") != F.col("dst")))
        paths = materialize(
            candidates.groupBy("src", "dst").agg(F.min("steps").alias("steps"))
        )
        depth *= 2
        if paths.filter(F.col("steps") == depth).isEmpty():
            return paths


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return ordered.filter(F.col("src") != F.col("dst")).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            record(rank=F.xxhash64(F.lit(seed), endpoint), node=F.col(endpoint))
            for endpoint in ("src", "dst")
        )
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("target"))


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Map each node to ``target``, the smallest node in its component, using union-find in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}
        table = pa.Table.from_batches(batches)

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parents[parent]
            return node

        for edge in zip(table["src"].to_pylist(), table["dst"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
        nodes = list(parents)
        node_type = table["src"].type
        yield pa.record_batch(
            {
                "src": pa.array(nodes, node_type),
                "dst": pa.array(map(find_root, nodes), node_type),
            }
        )

    return (
        edges.coalesce(1)
        .mapInArrow(label_partition, edges.schema)
        .toDF("node", "target")
    )
