"""Request and failure counts for a running load, aggregated by hour and kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songshelf.operators.load.log import is_successful
from songshelf.sources.stored import KeyedTable
from songshelf.streaming.running import upsert_into_table

HOURLY_COUNTS = KeyedTable(
    name="hours",
    columns="hour_start timestamp, kind string, request_count bigint, failed_count bigint, batch_id bigint",
    key=["hour_start", "kind"],
    order=["batch_id"],
)


def build_writers(log: DataFrame, store: str) -> list[DataStreamWriter]:
    """Build the hourly count query. Deduplication state never expires, so late or repeated entries count once."""
    entries = log.select("seq", "logged_at", "kind", (~is_successful()).alias("failed"))
    hourly_counts = (
        entries.dropDuplicates(["seq", "logged_at"])
        .groupBy(F.window("logged_at", "1 hour"), "kind")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("failed").alias("failed_count"),
        )
        .withColumn("hour_start", F.col("window.start"))
        .drop("window")
    )
    return [upsert_into_table(hourly_counts, HOURLY_COUNTS, store)]


def hourly_rates(spark: SparkSession, store: str) -> DataFrame:
    """Return the request count, failure count and failure rate for each UTC hour and kind."""
    hourly_counts = HOURLY_COUNTS.read(spark, store).drop("batch_id")
    return hourly_counts.withColumn(
        "failure_rate", F.col("failed_count") / F.col("request_count")
    )
