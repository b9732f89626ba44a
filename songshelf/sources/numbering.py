"""Assign consecutive row numbers, in file order or by sort key, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions.columns import constant_array, deduplicate_column_names, quoted
from songshelf.operators.skew import lookup_join
from songshelf.sources.scratch import materialize

FILE = "_file"
SPLIT_START = "_split_start"
PLACE = "_place"

_SPLIT = [FILE, SPLIT_START]
_SPLITS_PER_TASK = 100_000


def number_records(scan: DataFrame, name: str) -> DataFrame:
    """Prepend a 1-based row number column ``name`` to a file scan, ordered by file name and position in the file.

    An existing column with that name is renamed to ``source_<name>``.
    """
    return number_by_split(with_split_metadata(scan), name)


def with_split_metadata(scan: DataFrame) -> DataFrame:
    """Add the ``FILE`` and ``SPLIT_START`` columns to a file scan."""
    metadata_cols = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return scan.select(
        "*", *(column.alias(name) for column, name in zip(metadata_cols, _SPLIT))
    )


def number_by_split(df: DataFrame, name: str) -> DataFrame:
    """Like ``number_records``, for records already ordered within each ``_file`` and ``_split_start``.

    The records are materialized to a scratch table first. This makes their order stable, lets downstream stages read
    data from a non-splittable CSV file in parallel, and avoids reopening many small files.
    """
    return number_by_split_position(
        materialize(df.withColumn(PLACE, F.monotonically_increasing_id())), name
    )


def number_by_split_position(df: DataFrame, name: str) -> DataFrame:
    """Like ``number_by_split``, for a materialized table in any order whose ``PLACE`` is consecutive per split."""
    splits_df = df.groupBy(*_SPLIT).agg(
        F.count("*").alias("records"), F.max(PLACE).alias("last_place")
    )
    offset = (F.col("last_number") - F.col("last_place")).alias("_shift")
    offsets_df = materialize(_with_cumulative_counts(splits_df).select(*_SPLIT, offset))
    data_cols = rename_conflicting_column(
        [column for column in df.columns if column not in (*_SPLIT, PLACE)], name
    )
    return lookup_join(df, offsets_df, _SPLIT).select(
        (F.col(PLACE) + F.col("_shift")).alias(name), *data_cols
    )


def rename_conflicting_column(columns: Sequence[str], name: str) -> list[Column]:
    """Return the columns as expressions, aliasing any that conflicts with ``name`` to ``source_<name>``."""
    [new_name] = deduplicate_column_names([f"source_{name}"], columns)
    return [
        quoted(column).alias(new_name if column.lower() == name else column)
        for column in columns
    ]


def number_in_order(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Prepend a 1-based row number column ``name``, ordered by the ``order`` columns, which must form a unique key.

    Each task sorts and writes one range partition. Only per-partition statistics are collected to the driver.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    offsets, rows_before = {}, 0
    for partition_id, row_count, min_id in sorted(
        indexed_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    ):
        offsets[partition_id], rows_before = (
            rows_before + 1 - min_id,
            rows_before + row_count,
        )
    offset_array = constant_array(
        [offsets.get(i) for i in range(max(offsets, default=0) + 1)], "bigint"
    )
    return indexed_df.select(
        (F.col("_place") + offset_array[F.col("_range")]).alias(name),
        *map(quoted, df.columns),
    )


def _with_cumulative_counts(splits_df: DataFrame) -> DataFrame:
    """Add the running total of ``records``. Large inputs are range-partitioned by split and summed in parallel."""
    total = F.sum("records")
    num_partitions = splits_df.count() // _SPLITS_PER_TASK + 1
    if num_partitions == 1:
        return splits_df.withColumn("last_number", total.over(Window.orderBy(*_SPLIT)))
    partitioned_df = materialize(
        splits_df.repartitionByRange(num_partitions, *_SPLIT).withColumn(
            "range", F.spark_partition_id()
        )
    )
    offsets_df = partitioned_df.groupBy("range").agg(
        (F.sum(total).over(Window.orderBy("range")) - total).alias("before")
    )
    running_total = total.over(Window.partitionBy("range").orderBy(*_SPLIT))
    return partitioned_df.join(offsets_df, "range").withColumn(
        "last_number", F.col("before") + running_total
    )
