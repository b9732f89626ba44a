"""Read and write sheets, lists and logs as CSV: UTF-8, comma-delimited, with a header and quotes escaped by doubling.

Spark's defaults would split records at embedded newlines, treat backslashes as escapes and trim whitespace on write.
With the options used here, every value round-trips unchanged, except that empty strings are read back as null.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from songshelf.functions.columns import quoted
from songshelf.functions.text import null_to_empty, typed
from songshelf.sources import files
from songshelf.sources.numbering import (
    FILE,
    PLACE,
    SPLIT_START,
    number_by_split_position,
    number_records,
)
from songshelf.sources.scratch import create_scratch_folder
from songshelf.sources.splitting import read_in_splits

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
}
# Reading a file in splits costs about eight times as much, so it breaks even at about eight default-sized Spark splits.
SPLIT_THRESHOLD_BYTES = 1 << 30
# Session config key for writing each sheet as a single CSV file instead of a folder of part files.
SINGLE_FILE_CONF_KEY = "spark.songshelf.oneFile"
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "compression": "none",
    "maxRecordsPerFile": 0,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps column names to the headers used in catalogers' sheets.
HEADERS = {
    "file_identifier": "fileIdentifier",
    "dc_title": "dc.title",
    "dc_description": "dc.description",
    "dc_title_alternative": "dc.title.alternative",
}
_COLUMNS = {header: column for column, header in HEADERS.items()}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def header_to_column(header: str) -> str:
    """Return the column name for a sheet header."""
    return _COLUMNS.get(header, header)


def is_csv(path: str) -> bool:
    """Return whether a file path, folder path or glob pattern ends in ``.csv``."""
    return str(path).rstrip("/").lower().endswith(".csv")


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, naming the source and all of them."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing_cols}. It has {df.columns}."
        )


def read_sheet(
    spark: SparkSession,
    path: str,
    dtypes: Mapping[str, str] | None = None,
    renames: Mapping[str, str] | None = None,
    renumber: bool = False,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, resolving columns by name.

    Columns are strings unless ``dtypes`` specifies otherwise, and values that cannot be cast become null. ``renames``
    maps additional headers to column names; a rename is skipped if the target column already exists.

    If ``dtypes`` includes ``row_id``, row numbers are generated, unless the file already has a unique integer
    ``row_id`` and ``renumber`` is False. A replaced ``row_id`` is kept as the string column ``source_row_id``.

    Files larger than ``split_above`` bytes are read in parallel splits, which produces the same rows.
    """
    dtypes, header_mapping = dtypes or {}, {**_COLUMNS, **(renames or {})}
    scan = spark.read.options(**READ_OPTIONS).csv(str(path))
    records_df = read_in_splits(scan, path, split_above, READ_OPTIONS)
    if records_df is not None:
        scan = records_df.drop(FILE, SPLIT_START, PLACE)
    if "row_id" in dtypes and (renumber or not _has_unique_row_ids(scan)):
        scan = (
            number_records(scan, "row_id")
            if records_df is None
            else number_by_split_position(records_df, "row_id")
        )
    columns = {}
    for header in scan.columns:
        name = header_mapping.get(header, header)
        columns[header if name in scan.columns or name in columns else name] = quoted(
            header
        )
    return scan.select(
        *(
            typed(column, dtypes.get(name, "string")).alias(name)
            for name, column in columns.items()
        )
    )


def write_sheet(
    df: DataFrame, path: str, quote_all: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write a new folder of CSV files, each with a header. Nested values are serialized as JSON.

    If ``SINGLE_FILE_CONF_KEY`` is enabled in the session, an unpartitioned sheet is written as a single file.
    """
    if _is_single_file_enabled(df.sparkSession) and not partition_by:
        write_sheet_file(df, path, quote_all)
    else:
        _build_csv_writer(df, quote_all).partitionBy(*partition_by).csv(str(path))


def write_named_sheets(df: DataFrame, name: str, folder: str) -> None:
    """Write one sheet per distinct value of the column ``name``, in a single Spark job.

    Each sheet is named after its value and contains the remaining columns. Characters that are invalid in file names
    are percent-encoded, e.g. ``%2F``.
    """
    spark = df.sparkSession
    staging_path = files.child(folder, f"_sheets-{uuid.uuid4().hex}")
    parts_path = files.child(staging_path, "parts")
    single_file = _is_single_file_enabled(spark)
    files.create_temporary_folder(spark, staging_path)
    write_sheet(
        df.repartition(name) if single_file else df.hint("rebalance", name),
        parts_path,
        partition_by=[name],
    )
    for partition in (
        entry
        for entry in files.list_names(spark, parts_path)
        if entry.startswith(f"{name}=")
    ):
        partition_path = files.child(parts_path, partition)
        files.rename(
            spark,
            _parts(spark, partition_path)[0] if single_file else partition_path,
            files.child(folder, partition[len(name) + 1 :]),
        )


def write_sheet_file(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write a single new CSV file with one header row, for use in a spreadsheet program. Sort order is preserved.

    Rows are computed and formatted in parallel. Only the final concatenation of the part files is sequential.
    """
    spark = df.sparkSession
    header_path, body_path = (
        files.child(create_scratch_folder(spark), "parts") for _ in range(2)
    )
    _build_csv_writer(df.limit(0), quote_all).csv(header_path)
    _build_csv_writer(df, quote_all).csv(body_path, header=False)
    files.concatenate(
        spark, _parts(spark, header_path) + _parts(spark, body_path), path
    )


def write_and_verify(df: DataFrame, path: str, quote_all: bool = False) -> DataFrame:
    """Write a sheet with a flat schema, verify that it round-trips unchanged, and return the data read back.

    Verification compares row counts and sums of row hashes, so no data rows are shuffled.
    """
    write_sheet(df, path, quote_all)
    written_df = read_sheet(df.sparkSession, path, dict(df.dtypes))
    if _fingerprint(written_df) != _fingerprint(df):
        raise OSError(f"{path} does not read back as the sheet that was written.")
    return written_df


def _is_single_file_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(SINGLE_FILE_CONF_KEY, "false").lower() == "true"


def _parts(spark: SparkSession, folder: str) -> list[str]:
    """Return part file paths in numeric order.

    Names get longer after the first 100,000 parts, so they are sorted by length and then lexicographically.
    """
    names = sorted(files.list_names(spark, folder), key=len)
    return [files.child(folder, name) for name in names if name.startswith("part-")]


def _build_csv_writer(df: DataFrame, quote_all: bool) -> DataFrameWriter:
    def to_csv_column(field: StructField):
        is_nested = isinstance(
            field.dataType, (StructType, ArrayType, MapType, VariantType)
        )
        value = F.to_json(quoted(field.name)) if is_nested else quoted(field.name)
        return value.alias(HEADERS.get(field.name, field.name))

    return df.select(*map(to_csv_column, df.schema)).write.options(
        **_WRITE_OPTIONS, quoteAll=quote_all
    )


def _has_unique_row_ids(df: DataFrame) -> bool:
    if "row_id" not in df.columns:
        return False
    return df.agg(
        F.count_distinct(typed(F.col("row_id"), "bigint")) == F.count("*")
    ).first()[0]


def _fingerprint(df: DataFrame) -> Row:
    string_cols = (null_to_empty(quoted(name).cast("string")) for name in df.columns)
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(*string_cols).cast("decimal(38, 0)"))
    ).first()
