"""Extract links from exported resources. A relationship's ``data`` may be one link, an array of links, or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import ColumnOrName, record
from songshelf.functions.json_values import array_length, is_object, members, value_at
from songshelf.operators.export.documents import (
    get_latest_resources,
    extract_primary_resources,
)

_LINK_SCHEMA = (
    "struct<type: string, id: string, meta: struct<target_revision_id: bigint>>"
)


def links_at(document: ColumnOrName, path: str) -> Column:
    """Return the links at a JSON path, wrapping a single link in an array; null if there is no link data."""
    single_link = F.when(
        is_object(document, path), F.array(value_at(document, path, _LINK_SCHEMA))
    )
    return F.coalesce(value_at(document, path, f"array<{_LINK_SCHEMA}>"), single_link)


def relationship_links(name: str) -> Column:
    """Return the links of the named relationship, in order."""
    return links_at("relationships", f"$['{name}'].data")


def relationship_edges(documents: DataFrame) -> DataFrame:
    """Return one row per link in each primary resource's latest copy, with relationship ``rel`` and position ``pos``."""

    def parse_relationship(entry: Column) -> Column:
        is_many = array_length(entry["value"], "$.data").isNotNull()
        return record(
            rel=entry["key"], is_many=is_many, links=links_at(entry["value"], "$.data")
        )

    relationships = F.transform(
        F.map_entries(members("relationships")), parse_relationship
    )
    return (
        get_latest_resources(
            extract_primary_resources(documents), relationships.alias("relationships")
        )
        .select("resource_type", "id", F.inline("relationships"))
        .select("*", F.posexplode("links").alias("pos", "link"))
        .select(
            F.col("resource_type").alias("src_type"),
            F.col("id").alias("src_id"),
            "rel",
            "pos",
            F.col("link.type").alias("dst_type"),
            F.col("link.id").alias("dst_id"),
            "is_many",
            "link.meta.target_revision_id",
        )
    )
