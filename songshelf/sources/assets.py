"""Readers for the metadata of scans and PDFs staged for upload.

Each file is reduced at read time to its ``asset_path``, ``byte_count``, ``sha256`` and ``head`` (the leading bytes that
hold the file signature). File contents are never shuffled.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from songshelf.operators.skew import lookup_join
from songshelf.sources import files
from songshelf.sources.folders import read_all_files
from songshelf.sources.scratch import materialize
from songshelf.sources.tables import read_input

_HEAD_BYTES = 8
# If the manifest lists at most this many files, only those are opened. Otherwise the whole folder is read.
_FEW_FILES = 10_000


def read_assets(
    manifest: DataFrame,
    path: str,
    path_alias: str | None = None,
    sizes_only: bool = False,
) -> DataFrame:
    """Read staged file metadata from a ``.parquet`` table, or from the manifest's files in a folder."""
    if str(path).rstrip("/").endswith(".parquet"):
        return metadata_from_table(
            read_input(
                manifest.sparkSession, path, "staged_assets", ["asset_path", "content"]
            )
        )
    return metadata_from_folder(manifest, path, path_alias, sizes_only)


def metadata_from_table(assets: DataFrame) -> DataFrame:
    """Compute file metadata for each row of a table with ``asset_path`` and ``content`` columns."""
    content = F.col("content")
    return assets.select(
        "asset_path",
        *(
            col.alias(name)
            for name, col in _metadata_columns(content, F.length(content)).items()
        ),
    )


def metadata_from_folder(
    manifest: DataFrame,
    folder: str,
    path_alias: str | None = None,
    sizes_only: bool = False,
) -> DataFrame:
    """Compute file metadata for each ``asset_path`` in the manifest that is a file in a shared folder.

    Sheets use paths from the cataloger's machine, so ``path_alias`` is the folder's path on that machine, if it
    differs. Paths that escape the folder are not followed. Empty files and names like
    ``_DSC0001.jpg`` are included. With ``sizes_only``, no file is opened.
    """
    spark = manifest.sparkSession
    if not files.is_folder(spark, folder):
        raise NotADirectoryError(folder)
    prefix = str(path_alias or folder).rstrip("/")
    subpath = F.regexp_replace(
        F.substr("asset_path", F.lit(len(prefix) + 1)), r"(?:/\.?)+/", "/"
    )
    paths = (
        manifest.filter(F.col("asset_path").startswith(f"{prefix}/"))
        .select("asset_path")
        .distinct()
    )
    requested = materialize(
        paths.withColumn(
            "_file",
            F.concat(F.lit(files.qualify_path(spark, folder).rstrip("/")), subpath),
        )
    )
    sample = [row["_file"] for row in requested.take(_FEW_FILES + 1)]
    column_names = ["byte_count"] if sizes_only else ["byte_count", "sha256", "head"]

    def read_metadata(reader: DataFrameReader, path: str) -> DataFrame:
        columns = _metadata_columns(F.col("content"), F.col("length"))
        return reader.load(path, "binaryFile").select(
            *(columns[name].alias(name) for name in column_names)
        )

    metadata = read_all_files(
        spark,
        folder,
        read_metadata,
        only=set(sample) if len(sample) <= _FEW_FILES else None,
    )
    empty_file_defaults = _metadata_columns(F.lit(b""), F.lit(0))
    output_columns = (
        F.coalesce(name, empty_file_defaults[name]).alias(name) for name in column_names
    )
    return lookup_join(requested, metadata, "_file", "inner").select(
        "asset_path", *output_columns
    )


def _metadata_columns(content: Column, length: Column) -> dict[str, Column]:
    head = F.substring(content, 1, _HEAD_BYTES)
    return {
        "byte_count": length.cast("bigint"),
        "sha256": F.sha2(content, 256),
        "head": head,
    }
