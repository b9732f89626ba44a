"""Maintain a table of the latest version of each resource from a stream of exported documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songshelf.operators.export.documents import (
    FETCH_ORDER,
    RESOURCE_KEY,
    attribute,
    get_latest_resources,
    extract_primary_resources,
    get_rejected_documents,
)
from songshelf.sources.stored import KeyedTable
from songshelf.streaming.running import for_each_batch

RESOURCES = KeyedTable(
    name="resources",
    columns="resource_type string, id string, doc_id bigint, fetched_at timestamp, pos int, label string,"
    " changed bigint, attributes string, relationships string",
    key=RESOURCE_KEY,
    order=FETCH_ORDER,
)
REJECTS = KeyedTable(
    name="rejects",
    columns="doc_id bigint, fetched_at timestamp, url string, shape string, bad_entries bigint, body string",
    key=["doc_id"],
    order=["fetched_at"],
)


def writers(documents: DataFrame, store: str) -> list[DataStreamWriter]:
    """Build a stateless upsert query. The table orders by fetch time, so late data never replaces a newer version."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest = get_latest_resources(
            extract_primary_resources(batch_df),
            *FETCH_ORDER,
            "attributes",
            "relationships"
        ).withColumns(
            {
                "label": F.coalesce(
                    attribute("title"), attribute("name"), attribute("filename")
                ),
                "changed": attribute("changed", "bigint"),
                "attributes": F.to_json("attributes"),
                "relationships": F.to_json("relationships"),
            }
        )
        RESOURCES.upsert(latest, store)
        REJECTS.upsert(get_rejected_documents(batch_df), store)

    return [for_each_batch(documents, store, RESOURCES.name, upsert_batch)]


def latest_resources(spark: SparkSession, store: str) -> DataFrame:
    """Return each resource's latest version, with a display ``label`` and its attributes and relationships as JSON."""
    return RESOURCES.read(spark, store).drop("pos")
