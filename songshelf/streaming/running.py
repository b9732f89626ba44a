"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songshelf.session import apply_required_settings, is_local
from songshelf.sources import files
from songshelf.sources.schemas import TABLES, to_ddl
from songshelf.sources.sheets import HEADERS, READ_OPTIONS, is_csv
from songshelf.sources.stored import KeyedTable

DEFAULT_FILES_PER_BATCH = 1_000
_POLL_SECONDS = 1
# By default Spark skips files over a week older than the newest, which can affect files copied with their timestamps.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read the files at ``path`` as a stream, using the named table's schema.

    Paths ending in ``.csv`` are read as CSV with a header, and all others as Parquet.
    """
    path = str(path).rstrip("/")
    schema = TABLES[name]
    reader = (
        apply_required_settings(spark)
        .readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if is_csv(path):
        csv_schema = ", ".join(
            f"`{HEADERS.get(column, column)}` {data_type}"
            for column, data_type in schema.items()
        )
        reader = reader.format("csv").options(**READ_OPTIONS).schema(csv_schema)
    else:
        reader = reader.format("parquet").schema(to_ddl(schema))
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so convert a single file path to a glob matching only it.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.load(path).toDF(*schema)


def for_each_batch(
    stream: DataFrame,
    store: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    return with_checkpoint(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), store, name
    )


def upsert_into_table(
    stream: DataFrame, table: KeyedTable, store: str
) -> DataStreamWriter:
    """Build a query that upserts the updated rows of a streaming aggregation into a table ordered by ``batch_id``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), store
        )

    return for_each_batch(stream, store, table.name, upsert_batch)


def with_checkpoint(
    writer: DataStreamWriter, store: str, name: str
) -> DataStreamWriter:
    """Set the checkpoint location under ``store``, keeping query progress and state alongside the output tables."""
    return writer.option("checkpointLocation", files.child(store, "checkpoints", name))


def run(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    interval: str | None = None,
) -> None:
    """Process all available data and stop, or keep running if given a trigger ``interval`` such as ``1 minute``.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        with _limit_state_partitions(spark):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap state partitions at the number of cores for queries started within the block.

    Spark never coalesces the partitions of a stateful query, and each one writes its own files for every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(spark.conf.get(conf_key))
    if is_local(spark):
        spark.conf.set(
            conf_key, min(original_partitions, spark.sparkContext.defaultParallelism)
        )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)
