"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from songshelf.functions.columns import quoted

WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SLICE_BYTES = 1 << 20
_DRAWS = 1 << 53


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_bytes(name: str) -> Column:
    """Cast the named text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(quoted(name), F.lit("")).cast("binary")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_DRAWS)) / _DRAWS


def unused_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names, name = {name.lower() for name in frame.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    name = unused_column_name(frame, "record")
    struct_df = frame.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 1 MB, unless the session already has a limit configured.

    The default is 64 MB. The JVM and the Python worker each hold off-heap copies of a batch, and their
    allocators retain that memory through later stages. A row that exceeds the limit is still sent intact.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_SLICE_BYTES))


def slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``size`` bytes of text. Spark's own batches may be far larger."""
    return slices_by_length(pc.binary_length(texts).to_numpy(), size)


def slices_by_length(lengths: np.ndarray, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose byte lengths sum to about ``size``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def map_text_batches(
    batch_fn: Callable[[list[bytes]], Sequence], text: str, return_type: str
) -> Column:
    """Apply ``batch_fn`` to small batches of UTF-8 texts. It must return one ``return_type`` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_fn(texts[row_slice].to_pylist()), arrow_type)
            for row_slice in slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, return_type)(utf8_bytes(text))


def bounded_sample(frame: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, so that duplicates cannot dominate the sample.

    Rows are pre-filtered to limit how many are shuffled and sorted.
    """
    sample_key = deterministic_uniform(*map(quoted, frame.columns))
    return (
        frame.where(sample_key < 2 * max_rows / max(frame.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def number_rows(
    frame: DataFrame, name: str, groups: Sequence[str], lane: str, order: Sequence[str]
) -> DataFrame:
    """Add ``name``, a zero-based row number within each group, ordered by ``lane`` and then ``order``.

    ``lane`` sub-partitions each group so that no task has to sort a whole group. Row numbers within a
    sub-partition are offset by the total size of the preceding ones.
    """
    keys = [*groups, lane]
    offset_col = unused_column_name(frame, "before")
    counts_df = frame.groupBy(*keys).agg(F.count("*").alias(offset_col))
    offsets_df = counts_df.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(*groups).orderBy(lane))
        - F.col(offset_col),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(quoted, order))
    )
    joined_df = frame.join(offsets_df, keys).select(
        *map(quoted, frame.columns), offset_col
    )
    return joined_df.withColumn(name, F.col(offset_col) + local_row_number - 1).drop(
        offset_col
    )
