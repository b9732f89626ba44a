"""Join texts to the phrases they contain without a cross join.

A text that contains a phrase also contains all of its n-grams. Each phrase is therefore indexed by one n-gram, its
anchor, and the texts' n-grams are equi-joined to the anchors. Only the resulting candidate pairs are compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import constant_array, quoted
from songshelf.operators.skew import MAX_BROADCAST_ROWS, first_per_key, lookup_join
from songshelf.sources.scratch import materialize

# Anchor lengths in bytes. Each phrase uses the longest that fits, to minimize false positives.
_GRAM_SIZES = (1, 2, 4, 8, 16)


def find_phrases(
    df: DataFrame, columns: Sequence[str], phrases: DataFrame
) -> DataFrame:
    """Return one row per input row and distinct ``phrase`` that is a substring of any of its ``columns``.

    ``found_in`` lists the matching columns. Matching is literal and ignores word boundaries. Null and empty phrases
    never match. Both tables may be of any size.
    """
    anchors = materialize(_select_anchor_ngrams(phrases))
    sizes = [row["size"] for row in anchors.select("size").distinct().collect()]
    text_bytes = F.concat_ws("\n", *map(quoted, columns)).cast("binary")
    texts = df.select(F.xxhash64(text_bytes).alias("_text"), text_bytes.alias("bytes"))
    ngrams = _explode_ngram_hashes(
        texts.withColumn("size", F.explode(constant_array(sizes, "int")))
    ).select("_text", "gram")
    anchor_matches = lookup_join(
        _prefilter_ngrams(ngrams, anchors),
        anchors.select("gram", "phrase"),
        "gram",
        "inner",
    )
    candidates = anchor_matches.groupBy("_text").agg(
        F.collect_set("phrase").alias("_phrases")
    )

    passthrough_columns = [
        quoted(name)
        for name in df.columns
        if name.lower() not in ("phrase", "found_in")
    ]
    joined = lookup_join(
        df.withColumn("_text", F.xxhash64(text_bytes)), candidates, "_text", "inner"
    )
    matching_columns = F.array_compact(
        F.array(
            *(F.when(quoted(name).contains(F.col("_phrase")), name) for name in columns)
        )
    )
    matches = joined.withColumn("_phrase", F.explode("_phrases")).filter(
        F.size(matching_columns) > 0
    )
    return matches.select(
        *passthrough_columns,
        F.col("_phrase").alias("phrase"),
        matching_columns.alias("found_in")
    )


def _select_anchor_ngrams(phrases: DataFrame) -> DataFrame:
    """Select each phrase's rarest n-gram as its anchor, to avoid collisions between phrases with a common prefix."""
    texts = phrases.filter(F.col("phrase") != "").select("phrase").distinct()
    size = F.array_max(
        F.filter(F.lit(list(_GRAM_SIZES)), lambda n: n <= F.octet_length("phrase"))
    )
    ngrams = _explode_ngram_hashes(
        texts.withColumns({"bytes": F.col("phrase").cast("binary"), "size": size})
    )
    ngrams = ngrams.select("phrase", "size", "gram")
    return first_per_key(
        lookup_join(ngrams, ngrams.groupBy("gram").count(), "gram"),
        "phrase",
        "count",
        "gram",
    )


def _explode_ngram_hashes(texts: DataFrame) -> DataFrame:
    """Explode ``bytes`` into one row per n-gram of length ``size``, with its hash in ``gram``."""
    last_start = F.length("bytes") - F.col("size") + 1
    exploded = texts.filter(last_start > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    return exploded.withColumn("gram", F.xxhash64(F.substr("bytes", "start", "size")))


def _prefilter_ngrams(ngrams: DataFrame, anchors: DataFrame) -> DataFrame:
    """Drop most non-anchor n-grams before any shuffle, using a fixed-size bitset. False positives may remain."""
    word_index = F.pmod("gram", F.lit(MAX_BROADCAST_ROWS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(gram, 58)))")
    bitset = anchors.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined = ngrams.select("*", word_index).join(F.broadcast(bitset), "word")
    return joined.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(ngrams.columns)
