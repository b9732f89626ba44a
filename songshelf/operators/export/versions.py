"""Track item versions across repeated exports. Versions are ordered by ``changed`` time, not fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.json_values import has_key
from songshelf.functions.links import non_deleted_ids
from songshelf.functions.lists import join_cell, matching_condition_names
from songshelf.operators.export.documents import (
    FETCH_ORDER,
    attribute,
    extract_primary_resources,
)
from songshelf.operators.export.relationships import relationship_links
from songshelf.operators.export.snapshot import LINK_COLUMNS, site_columns
from songshelf.operators.skew import last_per_key
from songshelf.site import DEFAULT_SITE, Site
from songshelf.sources.scratch import materialize

_TRACKED_FIELDS = ("title", "field_publish_date_year", "field_subjects")

# An item has at most one version per second, so a period of 2**16 seconds caps a window partition at 2**16 rows. The
# same bound applies to the number of periods in the 136 years that 32-bit timestamps can span.
_PERIOD_BITS = 16


def merge_items(
    items: DataFrame, documents: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Upsert an export into the item table, returning all its columns plus ``action``: inserted, updated or kept.

    A stored item is updated only by a copy with a later ``changed`` time. Relationships missing from that copy keep
    their stored links, since an export may request only some fields. Nothing is deleted.
    """
    column_types = {name: data_type for name, data_type in items.dtypes if name != "id"}
    link_columns = [name for name in column_types if name in LINK_COLUMNS]
    source_columns = site_columns(dict(items.dtypes), site)
    present_relationships = matching_condition_names(
        **{name: has_key("relationships", f"$.{name}") for name in link_columns}
    )
    versions = _extract_item_versions(
        documents,
        site,
        record(**source_columns).alias("copy"),
        present_relationships.alias("mentioned"),
    )
    latest = last_per_key(versions, "id", "changed", *FETCH_ORDER).select(
        "id", "copy", "mentioned"
    )

    action = (
        F.when(F.col("changed").isNull(), "inserted")
        .when(F.col("copy.changed") > F.col("changed"), "updated")
        .otherwise("kept")
    )

    def merge_column(name: str) -> Column:
        should_update = F.col("action") != "kept"
        if name in link_columns:
            should_update &= F.array_contains("mentioned", name)
        return (
            F.when(should_update, F.col("copy")[name])
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        items.join(latest, "id", "full")
        .withColumn("action", action)
        .select("id", "action", *map(merge_column, column_types))
    )


def build_change_history(documents: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build an SCD Type 2 history: one row per item version, with its validity interval and changed tracked fields.

    Versions are compared within short periods, then linked across period boundaries. This avoids skew: an item
    with a very large number of versions is never sorted in a single task.
    """
    state = record(
        title=attribute("title"),
        field_publish_date_year=attribute("field_publish_date_year", "int"),
        field_subjects=join_cell(
            F.sort_array(non_deleted_ids(relationship_links("field_subjects")["id"]))
        ),
    )
    raw_versions = _extract_item_versions(documents, site, state.alias("state"))
    versions = last_per_key(raw_versions, ["id", "changed"], *FETCH_ORDER).select(
        "id", F.shiftright("changed", _PERIOD_BITS).alias("period"), "changed", "state"
    )
    versions = materialize(versions)

    item_window = Window.partitionBy("id").orderBy("period")
    period_boundaries = versions.groupBy("id", "period").agg(
        (F.sum(F.count("*")).over(item_window) - F.count("*")).alias(
            "earlier_versions"
        ),
        F.lag(F.max_by("state", "changed")).over(item_window).alias("state_before"),
        F.lead(F.min("changed")).over(item_window).alias("change_after"),
    )
    period_window = Window.partitionBy("id", "period").orderBy("changed")
    history = versions.join(period_boundaries, ["id", "period"]).select(
        "id",
        F.col("changed").alias("valid_from"),
        F.coalesce(F.lead("changed").over(period_window), "change_after").alias(
            "valid_to"
        ),
        (F.col("earlier_versions") + F.row_number().over(period_window))
        .cast("int")
        .alias("version"),
        "state.*",
        F.coalesce(F.lag("state").over(period_window), "state_before").alias(
            "previous"
        ),
    )
    changed_fields = matching_condition_names(
        **{
            name: ~F.col(name).eqNullSafe(F.col("previous")[name])
            for name in _TRACKED_FIELDS
        }
    )
    return history.withColumn(
        "changed_fields", F.when(F.col("version") > 1, join_cell(changed_fields))
    ).drop("previous")


def _extract_item_versions(
    documents: DataFrame, site: Site, *columns: Column
) -> DataFrame:
    resources = extract_primary_resources(documents, site.item_type)
    return resources.select(
        "id", *FETCH_ORDER, attribute("changed", "bigint"), *columns
    ).filter("changed IS NOT NULL")
