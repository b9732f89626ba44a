"""Readers for the JSON:API documents exported from the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.functions.text import null_to_empty
from songshelf.sources.folders import read_all_files
from songshelf.sources.numbering import number_by_split
from songshelf.sources.tables import read_input

LAYOUTS = ("files", "lines", "table")


def read_documents(spark: SparkSession, path: str, layout: str = "files") -> DataFrame:
    """Read exported documents into the columns ``doc_id``, ``fetched_at``, ``url`` and ``body``.

    ``layout`` specifies how documents are stored: one per file, one per line, or as a table with these columns.

    For text files, ``fetched_at`` is the file modification time and ``doc_id`` is assigned by file name and line order.
    ``url`` is the document's self link, falling back to the file path. All files are read regardless of name, and an
    empty file yields a document with an empty body.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    if layout == "table":
        return read_input(
            spark, path, "api_documents", ["doc_id", "fetched_at", "url", "body"]
        )
    text_df = read_all_files(
        spark,
        path,
        lambda reader, scan_path: reader.text(scan_path, wholetext=layout == "files"),
    )
    documents_df = text_df.select(
        F.col("modified_at").alias("fetched_at"),
        F.col("_file").alias("url"),
        null_to_empty("value").alias("body"),
        "_file",
        "_split_start",
    )
    self_link = F.get_json_object("body", "$.links.self.href")
    return number_by_split(documents_df, "doc_id").withColumn(
        "url", F.coalesce(self_link, "url")
    )
