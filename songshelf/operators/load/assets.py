"""List the scans and PDFs referenced by a sheet and validate their staged files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.lists import split_non_empty, null_to_empty_array
from songshelf.functions.text import empty_to_null, null_to_empty
from songshelf.operators.reshape import enrich

# The value of a sheet's copyright cell that allows the whole piece to be published as a PDF.
FREE_OF_COPYRIGHT = "noCopyright"
NEEDED_COLUMNS = (
    "file_identifier",
    "image",
    "image_directory",
    "copyright",
    "pdf",
    "pdf_directory",
)

_JPEG_SIGNATURE = b"\xff\xd8\xff"
_PDF_SIGNATURE = b"%PDF-"


def asset_path(directory: Column, name: Column) -> Column:
    """Join a directory and a file name. Return the name unchanged if it is absolute or the directory is null or empty."""
    return (
        F.when(name.startswith("/") | (null_to_empty(directory) == ""), name)
        .when(directory.endswith("/"), F.concat(directory, name))
        .otherwise(F.concat(directory, F.lit("/"), name))
    )


def build_asset_manifest(sheet: DataFrame) -> DataFrame:
    """List each row's files as ``kind`` and ``asset_path``: the PDF at ``pos`` 0 if copyright-free, then the scans in order."""
    pdf = F.when(F.col("copyright") == FREE_OF_COPYRIGHT, empty_to_null("pdf"))
    filenames = F.concat(F.array(pdf), null_to_empty_array(split_non_empty("image")))
    exploded = sheet.select(
        "row_id",
        "file_identifier",
        "pdf_directory",
        "image_directory",
        F.posexplode(filenames).alias("pos", "name"),
    ).filter(F.col("name").isNotNull())
    is_pdf = F.col("pos") == 0
    directory = F.when(is_pdf, F.col("pdf_directory")).otherwise(
        F.col("image_directory")
    )
    return exploded.select(
        "row_id",
        "pos",
        "file_identifier",
        F.when(is_pdf, "pdf").otherwise("scan").alias("kind"),
        asset_path(directory, F.col("name")).alias("asset_path"),
    )


def with_staged_sizes(uploads: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Add the ``byte_count`` of each upload's staged file; null if the file is absent."""
    return enrich(
        uploads, file_metadata.select("asset_path", "byte_count"), "asset_path"
    )


def check_assets(manifest: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Return the size, SHA-256 and ``status`` (absent, empty, wrong_format or ok) of each distinct file in a manifest."""
    signature = F.when(F.col("kind") == "pdf", F.lit(_PDF_SIGNATURE)).otherwise(
        F.lit(_JPEG_SIGNATURE)
    )
    status = (
        F.when(F.col("byte_count").isNull(), "absent")
        .when(F.col("byte_count") == 0, "empty")
        .when(F.startswith("head", signature), "ok")
        .otherwise("wrong_format")
    )
    joined = (
        manifest.select("kind", "asset_path")
        .distinct()
        .join(file_metadata, "asset_path", "left")
    )
    return joined.select(
        "kind", "asset_path", "byte_count", "sha256", status.alias("status")
    )
