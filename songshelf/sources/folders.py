"""Read every file in a folder, including empty and hidden files, on any Hadoop-compatible file system.

Spark's readers skip empty files and files with names like ``_DSC0001.jpg``. Rows for empty files are built from the
folder listing. Hidden files are given visible names in a per-scan Hadoop ``viewfs`` mount table, so tasks can read
them like any other file without copying or renaming them.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import accumulate, batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from songshelf.operators.reshape import union_by_name
from songshelf.sources import files
from songshelf.sources.scratch import create_scratch_folder

ReadFn = Callable[[DataFrameReader, str], DataFrame]

# Marker, checksum and temporary entries that Spark, Hadoop and this library write alongside data files.
_BOOKKEEPING = re.compile(
    r"_SUCCESS|_PUBLISHED|_temporary|_spark_metadata|\..+\.crc|.+\._COPYING_"
)
# Spark treats a name as hidden if it starts with a dot, or with an underscore unless it looks like a partition or is a
# Parquet summary folder.
_HIDDEN = re.compile(r"/\.|/_(?!(?:common_)?metadata[^/]*/)[^/=]*(?:/|\Z)")
_FILES_PER_SCAN = 10_000
# Block locations are not available through a mount table.
_IGNORE_LOCALITY = "spark.sql.sources.ignoreDataLocality"


def read_all_files(
    spark: SparkSession, path: str, read: ReadFn, only: Collection[str] | None = None
) -> DataFrame:
    """Recursively read the files at a path, adding ``_file``, ``_split_start`` and ``modified_at`` to each row.

    ``read`` takes a reader and a path, and returns a file scan or a projection of one. An empty file yields one row
    with null data columns. ``only`` restricts the read to a small set of paths, in the format returned by
    ``files.qualify_path``; no other files are opened.
    """
    if only is not None:
        path_prefixes = {
            prefix
            for file in only
            for prefix in accumulate(file.split("/"), "{}/{}".format)
        }
        entries = files.walk(
            spark,
            path,
            lambda entry: entry.path not in path_prefixes or _is_metadata_entry(entry),
        )
        return _read_files_in_batches(spark, entries, read)
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    scan = read(spark.read.option("recursiveFileLookup", True), str(path))
    visible_df = _with_file_metadata(
        scan, F.regexp_replace(decoded_path, r"\A(\w+):///", "$1:/")
    )
    if not files.exists(spark, path):
        return visible_df
    root = files.qualify_path(spark, path)

    def is_empty_or_hidden(file: files.FileEntry) -> bool:
        return not file.size or bool(
            _HIDDEN.search(file.path.removeprefix(root.rstrip("/")) or f"/{file.name}")
        )

    return visible_df.union(
        _read_files_in_batches(
            spark,
            filter(is_empty_or_hidden, files.walk(spark, root, _is_metadata_entry)),
            read,
        )
    )


def _is_metadata_entry(entry: files.FileEntry) -> bool:
    return bool(_BOOKKEEPING.fullmatch(entry.name))


def _read_files_in_batches(
    spark: SparkSession, entries: Iterable[files.FileEntry], read: ReadFn
) -> DataFrame:
    """Read the given files regardless of name, appending each batch to a scratch table."""
    scratch_path = create_scratch_folder(spark)
    empty_df = _with_file_metadata(read(spark.read, scratch_path), F.lit(""))
    original_path = F.unhex(F.substring_index("_metadata.file_name", ".", 1)).cast(
        "string"
    )
    for batch in batched(entries, _FILES_PER_SCAN):
        dfs = [empty_df, _build_empty_file_rows(spark, batch)]
        if non_empty_files := [file for file in batch if file.size]:
            dfs.append(
                _with_file_metadata(
                    _read_mounted(spark, non_empty_files, read), original_path
                )
            )
        union_by_name(dfs).write.mode("append").parquet(scratch_path)
    return spark.read.schema(empty_df.schema).parquet(scratch_path)


def _with_file_metadata(scan: DataFrame, file: Column) -> DataFrame:
    metadata = F.col("_metadata")
    columns = {
        "_file": file,
        "_split_start": metadata["file_block_start"],
        "modified_at": metadata["file_modification_time"],
    }
    return scan.select("*", *(column.alias(name) for name, column in columns.items()))


def _build_empty_file_rows(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> DataFrame:
    rows = [
        {"_file": path, "_split_start": 0, "modified_at": mtime}
        for path, size, mtime in entries
        if not size
    ]
    schema = pa.schema(
        {"_file": pa.string(), "_split_start": pa.int64(), "modified_at": pa.int64()}
    )
    empty_files_df = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return empty_files_df.withColumn("modified_at", F.timestamp_millis("modified_at"))


def _read_mounted(
    spark: SparkSession, entries: Sequence[files.FileEntry], read: ReadFn
) -> DataFrame:
    """Read the files as a single ``viewfs`` folder.

    Each link is named after the file's hex-encoded path and keeps its extension for compression codec detection.
    """
    mount_id = uuid.uuid4().hex
    options = {"fs.viewfs.mount.links.as.symlinks": "false"}
    for file in entries:
        link_name = (
            file.path.encode().hex() + re.search(r"(\.[a-z0-9]+)?\Z", file.name)[0]
        )
        options[f"fs.viewfs.mounttable.files{mount_id}.link./{link_name}"] = quote(
            file.path, safe="/:@"
        )
    previous_setting = spark.conf.get(_IGNORE_LOCALITY)
    spark.conf.set(_IGNORE_LOCALITY, "true")
    try:
        return read(spark.read.options(**options), f"viewfs://files{mount_id}/")
    finally:
        spark.conf.set(_IGNORE_LOCALITY, previous_setting)
