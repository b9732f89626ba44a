"""Find near-duplicate groups with b-bit MinHash, verifying every edge against the full shingle sets.

1. Identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. Sets with the same LSH band key share a bucket. Each member is compared with its bucket's leader.
3. A bucket is resolved once all its members are in one group. Otherwise, members outside its largest group are
   compared with all other members, in tiles (block pairs) of bounded size. Bucket size is never capped.

Tiles are first filtered using only packed signatures; full sets are joined only for members of candidate pairs.
Tiles emit only edges that merge two groups, so there are fewer edges than members. Bands and texts that share no bucket
are filtered out on the map side, before the joins that would shuffle them.

Edge cases: text that is null or has no words has no shingles and forms a singleton group. Long texts are not truncated.
Rows are deduplicated on ``doc_id`` and ``text``. Different texts with the same ID are distinct documents, ordered by
text hash. Null IDs sort last. Other columns are ignored. Empty input yields empty output.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from songshelf.functions.columns import quoted, record
from songshelf.llm.frames import (
    limit_arrow_batch_size,
    map_text_batches,
    unused_column_name,
    with_struct_fields,
)
from songshelf.llm.minhash import MinHasher
from songshelf.operators.graphs import connected_components
from songshelf.operators.skew import lookup_join, bloom_filter_by_keys
from songshelf.sources.scratch import materialize

# Fixed per-member overhead added to the shingle count when sizing tiles. Bounds the number of short texts per tile.
_MEMBER_WEIGHT = 256


class _JaccardThreshold(NamedTuple):
    """Match criterion: two sets are near-duplicates if their Jaccard similarity is at least ``percent`` percent."""

    hasher: MinHasher
    percent: int

    def passes(self, overlap, size, other_size):
        """Return whether the overlap meets the threshold. Accepts scalars, NumPy arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    percent: int = 80,
    hasher: MinHasher | None = None,
    block_shingles: int = 1 << 18
) -> DataFrame:
    """Return each document's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ID in the connected component, and only that document is kept. The result also
    includes ``identity``, the join key for ``deduplicate_by_group``.

    Documents are connected if their shingle sets (five-word shingles by default) have a Jaccard similarity of at least
    ``percent`` percent. A tile holds two blocks of about ``block_shingles`` shingles; this affects only performance.
    """
    limit_arrow_batch_size(docs.sparkSession)
    hasher = hasher or MinHasher.for_similarity(percent / 100)
    test = _JaccardThreshold(hasher, percent)
    keyed_docs = docs.select(_document_key().alias("identity"), "text")
    sketches = materialize(with_struct_fields(keyed_docs, _sketch(hasher)).drop("text"))
    distinct_sets = _distinct_sets(sketches)

    members = materialize(_bucket_members(distinct_sets))
    sets = materialize(
        _with_shingle_sets(
            keyed_docs, materialize(_signatures(distinct_sets, members)), hasher
        )
    )
    groups = materialize(
        connected_components(
            _confirmed(_leader_tiles(members, block_shingles), sets, test)
        )
    )
    unresolved = materialize(_unresolved_members(members, groups))
    if not unresolved.isEmpty():
        tiles = _bucket_tiles(
            _prune_oversized_buckets(unresolved, sets, test, block_shingles),
            block_shingles,
        )
        groups = connected_components(
            _confirmed(tiles, sets, test).union(groups.select("node", "component"))
        )
    return _label_documents(sketches, distinct_sets, materialize(groups))


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, for each group that ``find_near_duplicate_groups`` found in ``docs``.

    Texts are shuffled at most once, and not at all if IDs are unique and Spark can broadcast the keys to drop.
    """
    key_col = unused_column_name(docs, "identity")
    duplicate_keys = materialize(
        groups.filter("NOT kept").select(
            F.col("identity").cast("string").alias(key_col)
        )
    )
    keyed_docs = docs.withColumn(key_col, _document_key().cast("string"))
    if (
        not docs.groupBy(F.col("doc_id").cast("long"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    return keyed_docs.join(duplicate_keys, key_col, "left_anti").select(
        *map(quoted, docs.columns)
    )


def _document_key() -> Column:
    """Build a sortable struct that identifies a document. No field is null, so it also serves as a join key."""
    doc_id = F.col("doc_id").cast("long")
    return record(
        unnamed=doc_id.isNull(),
        doc_id=F.coalesce(doc_id, F.lit(0)),
        version=F.xxhash64("text"),
    )


def _doc_id(doc_key: Column) -> Column:
    return F.when(~doc_key["unnamed"], doc_key["doc_id"])


def _sketch(hasher: MinHasher) -> Column:
    def compute_sketches(texts: list[bytes]) -> list[tuple]:
        sets = list(map(hasher.shingles, texts))
        min_hashes = np.stack(list(map(hasher.minima, sets)))
        return [
            (
                len(shingles),
                xxh3_128_digest(shingles.tobytes()),
                band_keys,
                signature.tobytes(),
            )
            for shingles, band_keys, signature in zip(
                sets, hasher.band_keys(min_hashes), hasher.pack(min_hashes)
            )
        ]

    return map_text_batches(
        compute_sketches,
        "text",
        "n_shingles long, set_key binary, bands array<long>, signature binary",
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return each non-empty set's sketch, first document, row count ``n`` and ``node`` ID, materialized for stable IDs."""
    by_set = sketches.filter(F.col("n_shingles") > 0).groupBy("set_key")
    sketch_aggs = (
        F.any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    deduplicated = by_set.agg(
        F.min("identity").alias("identity"), F.count("*").alias("n"), *sketch_aggs
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets. The leader is the most duplicated set, as edits likely derive from it."""
    entries = distinct_sets.select(
        "node", "n_shingles", "n", F.explode("bands").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    members = materialize(
        lookup_join(
            bloom_filter_by_keys(entries, shared_buckets, "bucket"),
            shared_buckets,
            "bucket",
            "inner",
        )
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.max_by(
            "node", F.shiftleft("n", 24) + F.pmod(F.xxhash64("node"), F.lit(1 << 24))
        ).alias("leader"),
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
    )
    return lookup_join(members.drop("n"), bucket_stats, "bucket", "inner")


def _signatures(distinct_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the first document key, shingle count and packed signature of each set that shares a bucket."""
    signatures = distinct_sets.select("node", "identity", "n_shingles", "signature")
    return signatures.join(members.select("node").distinct(), "node")


def _with_shingle_sets(
    keyed_docs: DataFrame, signatures: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Attach the full shingle set to each signature, recomputing shingles only for those documents.

    The struct key is cast to a string so that the join reuses the partitioning from ``dropDuplicates``.
    """
    string_key = F.col("identity").cast("string")
    candidate_docs = (
        bloom_filter_by_keys(keyed_docs, signatures, "identity")
        .withColumn("identity", string_key)
        .dropDuplicates(["identity"])
    )
    texts = candidate_docs.join(
        signatures.withColumn("identity", string_key), "identity"
    )
    shingles = map_text_batches(
        lambda batch: list(map(hasher.shingles, batch)), "text", "array<long>"
    )
    return texts.select("node", "n_shingles", "signature", shingles.alias("shingles"))


def _leader_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that each pair a leader with one block of the other members from all the buckets it leads."""
    pairs = (
        members.filter(F.col("node") != F.col("leader"))
        .select("leader", "node", "n_shingles")
        .distinct()
    )
    block_counts = pairs.groupBy("leader").agg(
        _num_blocks(F.lit(True), block_shingles).alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), "blocks")
    non_leaders = lookup_join(pairs, block_counts, "leader", "inner").select(
        F.array("leader", block).alias("tile"), "node"
    )
    sides = F.array(
        _tile_member(F.col("tile")[0], True, False),
        _tile_member(F.col("node"), False, True),
    )
    return (
        non_leaders.select("tile", F.inline(sides))
        .distinct()
        .withColumn("group", F.col("node"))
    )


def _tile_member(node: Column, is_query: bool, is_target: bool) -> Column:
    return F.struct(
        node.alias("node"),
        F.lit(is_query).alias("asks"),
        F.lit(is_target).alias("answers"),
    )


def _num_blocks(condition: Column, block_shingles: int) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("n_shingles") + _MEMBER_WEIGHT).otherwise(0))
        / block_shingles
    )


def _unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the non-leader members of buckets where they span multiple groups; ``inside`` flags the largest group.

    Buckets with identical non-leader members are deduplicated.
    """
    non_leaders = members.filter(
        (F.col("members") > 2) & (F.col("node") != F.col("leader"))
    )
    labelled = lookup_join(non_leaders, groups, "node").select(
        "bucket",
        "node",
        "n_shingles",
        "weight",
        F.coalesce("component", "node").alias("group"),
    )
    membership_hash = F.bit_xor(F.xxhash64("node")).alias("who")
    group_stats = labelled.groupBy("bucket", "group").agg(
        F.count("*").alias("n"), membership_hash
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"),
        F.bit_xor("who").alias("who"),
        F.count("*").alias("n"),
    )
    distinct_buckets = (
        bucket_stats.filter(F.col("n") > 1)
        .groupBy("who", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    unresolved = lookup_join(labelled, distinct_buckets, "bucket", "inner")
    return unresolved.select(
        *labelled.columns, (F.col("group") == F.col("largest")).alias("inside")
    )


def _prune_oversized_buckets(
    unresolved: DataFrame, sets: DataFrame, test: _JaccardThreshold, block_shingles: int
) -> DataFrame:
    """Drop members of oversized buckets that have too many exclusive shingles to meet the Jaccard threshold.

    The bound never drops a true match, and it empties buckets that many distinct pages share only due to boilerplate.
    """
    is_oversized = F.col("weight") > block_shingles
    oversized = unresolved.filter(is_oversized)
    if oversized.isEmpty():
        return unresolved
    node_shingles = sets.join(oversized, "node", "left_semi").select(
        "node", F.explode("shingles").alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    exclusive_counts = (
        shingle_counts.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    min_sizes = oversized.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    can_match = test.passes(
        max_overlap, F.col("n_shingles"), F.greatest("smallest", max_overlap)
    )
    retained = (
        lookup_join(
            lookup_join(oversized, exclusive_counts, "node"), min_sizes, "bucket"
        )
        .filter(can_match)
        .select(*unresolved.columns)
    )
    return materialize(unresolved.filter(~is_oversized).unionByName(retained))


def _bucket_tiles(unresolved: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block outside a bucket's largest group with itself and all later blocks; that group's blocks sort last."""
    in_largest = F.col("inside")
    block_counts = unresolved.groupBy("bucket").agg(
        _num_blocks(~in_largest, block_shingles).alias("outer"),
        _num_blocks(in_largest, block_shingles).alias("inner"),
        (_num_blocks(F.lit(True), block_shingles) == 1).alias("small"),
    )
    members = lookup_join(
        unresolved, block_counts.filter(F.col("outer") > 0), "bucket", "inner"
    )
    n_outer = F.col("outer")
    is_single_block = F.col("small")
    node_hash = F.xxhash64("node")
    block = (
        F.when(is_single_block, 0)
        .when(in_largest, n_outer + F.pmod(node_hash, "inner"))
        .otherwise(F.pmod(node_hash, n_outer))
    )
    n_paired_blocks = F.when(is_single_block | in_largest, n_outer).otherwise(
        n_outer + F.col("inner")
    )
    paired = members.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    return paired.select(
        F.array(
            "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        "node",
        (~in_largest & (F.col("block") <= F.col("partner"))).alias("asks"),
        (F.col("block") >= F.col("partner")).alias("answers"),
        "group",
    )


def _confirmed(tiles: DataFrame, sets: DataFrame, test: _JaccardThreshold) -> DataFrame:
    candidates = materialize(_hopeful(tiles, sets.drop("shingles"), test))
    with_shingles = lookup_join(
        candidates,
        bloom_filter_by_keys(sets.select("node", "shingles"), candidates, "node"),
        "node",
        "inner",
    )
    return with_shingles.groupBy("tile").applyInArrow(
        lambda tile: _link_tile(tile, test), "src long, dst long"
    )


def _hopeful(
    tiles: DataFrame, signatures: DataFrame, test: _JaccardThreshold
) -> DataFrame:
    """Return tile members, with signatures, that belong to a pair passing the size and estimated similarity filters."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for query, targets in _candidates(
            tile, tile["n_shingles"].to_numpy(), tile["group"].to_numpy(), test
        ):
            is_candidate[query] = is_candidate[targets] = True
        return tile.filter(is_candidate)

    with_signatures = lookup_join(tiles, signatures, "node", "inner")
    return with_signatures.groupBy("tile").applyInArrow(
        filter_candidates, with_signatures.schema
    )


def _candidates(
    tile: pa.Table, max_overlap: np.ndarray, groups: np.ndarray, test: _JaccardThreshold
) -> Iterator[tuple]:
    """Yield each query row index (``asks``) with its candidate target indices (``answers``) from other groups.

    ``max_overlap`` is an upper bound on the shingles each member shares with any other. The caller may merge
    ``groups`` in place during iteration.
    """
    sizes = tile["n_shingles"].to_numpy()
    is_target = tile["answers"].to_numpy().copy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    min_estimate = test.hasher.lowest_estimate(test.percent / 100)
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        is_target[query] = False
        can_match = test.passes(
            np.minimum(max_overlap, max_overlap[query]), sizes, sizes[query]
        )
        targets = np.flatnonzero(is_target & can_match & (groups != groups[query]))
        targets = targets[
            test.hasher.estimate(signatures[query], signatures[targets]) >= min_estimate
        ]
        if len(targets):
            yield query, targets


def _link_tile(tile: pa.Table, test: _JaccardThreshold) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return only the edges needed to merge matching groups."""
    node_ids = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    edges = []
    sizes, shared, n_shared, query_mask = _shared_shingles(
        tile["shingles"].combine_chunks()
    )
    for query, targets in _candidates(tile, n_shared, groups, test):
        query_mask[shared[query]] = True
        for target in targets:
            if groups[target] == groups[query]:
                continue
            if test.passes(
                np.count_nonzero(query_mask[shared[target]]),
                sizes[query],
                sizes[target],
            ):
                edges.append((node_ids[query], node_ids[target]))
                groups[groups == groups[target]] = groups[query]
        query_mask[shared[query]] = False
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"src": edge_array[:, 0], "dst": edge_array[:, 1]})


def _shared_shingles(
    sets: pa.ListArray,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Return each set's size, dictionary-encoded shared shingles and their count, plus an all-false shingle mask."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    shingle_counts = np.bincount(shingle_ids)
    is_shared = shingle_counts[shingle_ids] > 1
    ends = np.cumsum(is_shared)[np.cumsum(sizes) - 1]
    return (
        sizes,
        np.split(shingle_ids[is_shared], ends[:-1]),
        np.diff(ends, prepend=0),
        np.zeros(len(shingle_counts), bool),
    )


def _label_documents(
    sketches: DataFrame, distinct_sets: DataFrame, groups: DataFrame
) -> DataFrame:
    canonical_keys = (
        distinct_sets.join(groups, "node")
        .groupBy("component")
        .agg(F.min("identity").alias("least"))
    )
    by_node = lookup_join(groups, canonical_keys, "component", "inner").select(
        "node", "least"
    )
    by_set = distinct_sets.join(by_node, "node", "left").select(
        "set_key", F.coalesce("least", "identity").alias("first")
    )
    documents = sketches.select("identity", "set_key", "n_shingles").distinct()
    doc_key = F.col("identity")
    canonical_key = F.coalesce("first", "identity")
    return lookup_join(documents, by_set, "set_key").select(
        _doc_id(doc_key).alias("doc_id"),
        "n_shingles",
        _doc_id(canonical_key).alias("component_id"),
        (doc_key == canonical_key).alias("kept"),
        "identity",
    )
