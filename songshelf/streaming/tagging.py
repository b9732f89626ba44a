"""Track the deduplicated item-subject links added by incoming tagging lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songshelf.functions.links import distinct_ids
from songshelf.operators.catalog.tagging import resolve_subjects
from songshelf.operators.skew import lookup_join, prefilter_by_keys
from songshelf.sources.stored import KeyedTable
from songshelf.streaming.running import for_each_batch

ADDED_LINKS = KeyedTable(
    name="added_links",
    columns="item_id string, subject_id string, requested_at timestamp, row_id bigint",
    key=["item_id", "subject_id"],
    order=["requested_at", "row_id"],
    keep_first=True,
)
QUARANTINE = KeyedTable(
    name="quarantine",
    columns="row_id bigint, name string, requested_at timestamp, item_id string, problem string",
    key=["row_id", "name"],
    order=["requested_at"],
)


def writers(
    work_lists: DataFrame, items: DataFrame, terms: DataFrame, store: str
) -> list[DataStreamWriter]:
    """Build a stateless upsert query. The table keeps each link's earliest request, regardless of arrival order."""
    item_subjects = items.select(
        F.col("id").alias("item_id"),
        distinct_ids(F.col("field_subjects")).alias("existing"),
    )
    quarantine_reason = (
        F.when(F.col("existing").isNull(), "unknown_item")
        .when(
            F.col("name").isNotNull() & F.col("subject_id").isNull(), "unresolved_name"
        )
        .alias("problem")
    )
    is_new = (~F.array_contains("existing", F.col("subject_id"))).alias("is_new")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        requested_links = lookup_join(
            resolve_subjects(batch_df, terms),
            prefilter_by_keys(item_subjects, batch_df, "item_id"),
            "item_id",
        )
        classified = requested_links.select(
            "item_id",
            "subject_id",
            "requested_at",
            "row_id",
            "name",
            quarantine_reason,
            is_new,
        ).persist()
        try:
            new_links = classified.filter("is_new").select(
                *ADDED_LINKS.key, *ADDED_LINKS.order
            )
            ADDED_LINKS.upsert(ADDED_LINKS.pick_rows(new_links), store)
            QUARANTINE.upsert(
                classified.filter(F.col("problem").isNotNull()).drop(
                    "subject_id", "is_new"
                ),
                store,
            )
        finally:
            classified.unpersist()

    additions = work_lists.filter(F.col("kind") == "add_subjects").select(
        "row_id", "requested_at", "item_id", "subjects"
    )
    return [for_each_batch(additions, store, ADDED_LINKS.name, upsert_batch)]


def added_links(spark: SparkSession, store: str) -> DataFrame:
    """Return each new item-subject link with the earliest list row that requested it."""
    return ADDED_LINKS.read(spark, store)
