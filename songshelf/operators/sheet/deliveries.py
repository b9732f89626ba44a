"""Profile which columns of a sheet are populated, overall or per daily delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted, record

_SECONDS_PER_DAY = 24 * 60 * 60


def text_columns(sheet: DataFrame) -> list[str]:
    """Return the columns that catalogers fill in: all except the row ID and the received timestamp and date."""
    return [
        name
        for name in sheet.columns
        if name not in ("row_id", "received_at", "received_on")
    ]


def with_delivery_day(sheet: DataFrame) -> DataFrame:
    """Add ``received_on``, the UTC date of ``received_at`` in any session time zone; null if missing or invalid."""
    epoch_days = F.floor(
        F.unix_seconds(F.col("received_at").try_cast("timestamp")) / _SECONDS_PER_DAY
    ).cast("int")
    return sheet.withColumn("received_on", F.date_from_unix_date(epoch_days))


def column_usage(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``filled_count`` and ``kept`` (has a non-null, non-empty value) per group and column."""
    counts = (
        record(
            column_name=name, filled_count=F.count_if(quoted(name).cast("string") != "")
        )
        for name in columns
    )
    groups = df.groupBy(*by).agg(
        F.count("*").alias("row_count"), F.array(*counts).alias("columns")
    )
    usage = groups.select(*by, "row_count", F.inline("columns"))
    return usage.select(
        *by,
        "column_name",
        "row_count",
        "filled_count",
        (F.col("filled_count") > 0).alias("kept")
    )


def delivery_column_usage(sheet: DataFrame) -> DataFrame:
    """Compute ``column_usage`` for the text columns of each daily delivery."""
    return column_usage(with_delivery_day(sheet), ["received_on"], text_columns(sheet))


def deduplicate_lines(sheet: DataFrame) -> DataFrame:
    """Deduplicate rows on their text columns, keeping the lowest ``row_id`` and counting occurrences in ``copies``."""
    columns = list(map(quoted, text_columns(sheet)))
    deduplicated = sheet.groupBy(*columns).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    return deduplicated.select("row_id", *columns, "copies")
