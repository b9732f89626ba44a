"""Joins and per-key row selection that stay parallel under data skew.

Catalog keys are heavily skewed: most items are for piano, many credits go to "Anonymous", and many files are named
``cover.jpg``. These helpers return the same rows as a plain join or window, without sending a whole key to one task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, bind, constant_array, quoted
from songshelf.session import apply_required_settings

Keys = str | Sequence[str]

# Except for Bloom filters, this library's explicit broadcasts are at most this many rows of a few numbers: a few megabytes.
MAX_BROADCAST_ROWS = 100_000
# Bloom filter sizing, in 64-bit words. The false positive rate is 1% at 4 keys per word and about 50% at 32.
_SIEVE_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 32
_RANKING_LANES = 256
_BUCKETS_PER_PARTITION = 16
_MAX_RANGES, _SAMPLES_PER_RANGE = 2_048, 16
_BAND_BITS = 16
_FINGERPRINT = ["_key_high", "_key_low"]


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution broadcasts the table if it is small, and otherwise splits the skewed partitions of ``rows``.
    It only splits them if both sides are shuffled for this join, and a table that was just grouped by the key is not.
    Adding the key's length as an extra join key forces both shuffles without changing the result.
    """
    apply_required_settings(rows.sparkSession)
    keys = _as_key_list(on)
    length = F.octet_length(F.col(keys[0]).cast("string")).alias("_key_length")
    return (
        rows.select("*", length)
        .join(table.select("*", length), [*keys, "_key_length"], how)
        .drop("_key_length")
    )


def flag_matches(rows: DataFrame, table: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean ``flag_col``: whether the row's key is in ``table``, which must contain only distinct keys."""
    flagged = lookup_join(rows, table.withColumn(flag_col, F.lit(True)), table.columns)
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching every ``key`` with enough rows to fill half an average shuffle partition.

    Runs one pass to count rows per hash bucket, so other keys in a hot bucket also match.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(key), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / num_partitions / 2
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the join keys in ``rows``, without shuffling the table.

    Falls back to a Bloom filter if there are too many keys to broadcast, so some non-matching rows may remain.
    """
    key_hashes = rows.select(*_fingerprint([key])).distinct()
    if key_hashes.count() > MAX_BROADCAST_ROWS:
        return bloom_filter_by_keys(table, rows, key)
    hashed_table = table.select("*", *_fingerprint([key]))
    return hashed_table.join(F.broadcast(key_hashes), _FINGERPRINT, "left_semi").drop(
        *_FINGERPRINT
    )


def bloom_filter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` with a Bloom filter of the ``key`` values in ``rows``, so that a later join shuffles less data.

    The key must have the same type on both sides. Each key sets three bits of one word. The filter's size is bounded, so
    false positives grow with the key count, and it is skipped above about 33 million keys. ``rows`` is read twice.
    """
    num_keys = rows.count()
    if num_keys > _SIEVE_WORDS * _MOST_KEYS_PER_WORD:
        return table
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 18) % min(
        num_keys // _KEYS_PER_WORD + 1, _SIEVE_WORDS
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom = rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return table.join(
        F.broadcast(bloom),
        (word_index == bloom["_word"]) & (mask.bitwiseAND(bloom["_bits"]) == mask),
        "semi",
    )


def match_all(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    spread_by: str,
    part_rows: int = 1_000,
) -> DataFrame:
    """Perform a salted inner or left join to a ``table`` that may itself have very many rows per key.

    A skewed key's table rows are hashed on ``spread_by`` into buckets of about ``part_rows``, and the matching ``rows``
    are replicated to each bucket. This distributes the join's output, whose size Spark cannot measure in advance.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"match_all does inner and left joins, not {how!r}")
    keys = _as_key_list(on)
    skewed_keys = _find_skewed_keys(table.dropna(subset=keys), keys, part_rows)
    salted = _with_salt(table, keys, skewed_keys, spread_by).withColumn(
        "_matched", F.lit(True)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    joined = (
        _with_salt_count(rows, keys, skewed_keys)
        .withColumn("_part", all_salts)
        .join(salted, [*keys, "_part"], how)
    )
    # A salted key always has matches, so a salt bucket that happens to be empty must not report it as unmatched.
    return joined.filter(F.col("_matched") | (F.col("_parts") == 1)).drop(
        "_part", "_parts", "_matched"
    )


def first_per_key(rows: DataFrame, by: Keys, *order: ColumnOrName) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, _as_key_list(by), F.min_by, order)


def last_per_key(rows: DataFrame, by: Keys, *order: ColumnOrName) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, _as_key_list(by), F.max_by, order)


def top_n_per_key(
    rows: DataFrame, by: Keys, order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with their 1-based rank in ``place``.

    Rows are ranked within salt buckets first, so the final ranking sees only the top rows of each bucket.
    """
    keys = _as_key_list(by)
    ranked = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(*map(quoted, rows.columns)), F.lit(_RANKING_LANES))
    )
    for partition_cols in ([*keys, "_lane"], keys):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        ranked = ranked.withColumn("place", rank).filter(F.col("place") <= count)
    return ranked.drop("_lane")


def with_range_buckets(rows: DataFrame, by: Keys, order: str) -> DataFrame:
    """Add ``range``, a bucket ID that is non-decreasing in each key's string ``order``, so buckets can be sorted separately.

    Boundaries are quantiles of a sample of the distinct rows. A skewed key therefore gets many buckets regardless of its
    value distribution, and most other keys get one. Sampling takes one pass, and the sample size is bounded.
    """
    num_ranges = min(
        2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES
    )
    sort_key = F.concat(
        F.hex(F.xxhash64(*_as_key_list(by))), F.lit(":"), F.col(order).cast("string")
    )
    slots = rows.select(sort_key.alias("place")).groupBy(
        F.pmod(F.hash("place"), F.lit(num_ranges * _SAMPLES_PER_RANGE))
    )
    sample = sorted(
        row[-1]
        for row in slots.agg(F.min_by("place", F.xxhash64("place"))).dropna().collect()
    )
    splits = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    boundaries = constant_array(splits, "string")
    steps = [1 << bit for bit in reversed(range(len(splits).bit_length()))]

    def bisect_right(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(constant_array(steps, "int"), F.lit(0), advance)

    return rows.withColumn("range", bind(sort_key, bisect_right))


def with_next_event_position(
    rows: DataFrame, events: DataFrame, key: str, position: str, name: str
) -> DataFrame:
    """Add column ``name``: the integer ``position`` of the first event after each row that has the same key.

    Rows and events are sorted together within position buckets, and only each bucket's first event is shared across buckets.
    """
    event_positions = (
        events.select(key, position, F.col(position).alias(name)).dropna().distinct()
    )
    bucketed = rows.unionByName(event_positions, allowMissingColumns=True).withColumn(
        "_band", F.shiftright(position, _BAND_BITS)
    )
    bucket_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_after_bucket = bucketed.groupBy(key, "_band").agg(
        F.min(F.min(name)).over(bucket_window).alias("_later")
    )
    row_window = (
        Window.partitionBy(key, "_band")
        .orderBy(F.desc(position))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_in_bucket = bucketed.withColumn("_near", F.min(name).over(row_window)).filter(
        F.col(name).isNull()
    )
    next_position = F.coalesce("_near", "_later").alias(name)
    return next_in_bucket.join(next_after_bucket, [key, "_band"], "left").select(
        *map(quoted, rows.columns), next_position
    )


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _select_row_per_key(
    rows: DataFrame, keys: list[str], agg_func: Callable, order: Sequence[ColumnOrName]
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(F.struct(*map(quoted, value_cols)), F.struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*")


def _fingerprint(keys: list[str]) -> list[Column]:
    """Hash a key of any length to 128 bits, returned as two 64-bit columns."""
    return [
        F.xxhash64(F.lit(seed), *keys).alias(name)
        for seed, name in enumerate(_FINGERPRINT)
    ]


def _find_skewed_keys(rows: DataFrame, keys: list[str], part_rows: int) -> DataFrame:
    """Return the fingerprints of keys to salt, with their salt count in ``_parts``. Spark broadcasts the result if small."""
    salt_count = F.ceil(F.count("*") / part_rows).alias("_parts")
    counts_by_key = rows.groupBy(*_fingerprint(keys)).agg(salt_count)
    return counts_by_key.filter(F.col("_parts") > 1)


def _with_salt_count(
    rows: DataFrame, keys: list[str], skewed_keys: DataFrame
) -> DataFrame:
    joined = lookup_join(
        rows.select("*", *_fingerprint(keys)), skewed_keys, _FINGERPRINT
    )
    return joined.withColumn("_parts", F.coalesce("_parts", F.lit(1))).drop(
        *_FINGERPRINT
    )


def _with_salt(
    rows: DataFrame, keys: list[str], skewed_keys: DataFrame, spread_by: str
) -> DataFrame:
    """Add the salt column ``_part``. It is deterministic, so a retried task assigns each row the same salt."""
    salt = F.pmod(F.xxhash64(spread_by), F.col("_parts"))
    return (
        _with_salt_count(rows, keys, skewed_keys)
        .withColumn("_part", salt)
        .drop("_parts")
    )
