"""Cluster items that are likely copies or reissues of the same piece."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import record
from songshelf.functions.text import trim
from songshelf.operators.graphs import connected_components
from songshelf.operators.skew import lookup_join
from songshelf.site import MISSING
from songshelf.sources.scratch import materialize


def find_duplicate_clusters(items: DataFrame) -> DataFrame:
    """Return items transitively linked by shared match keys, with their cluster's minimum id and size.

    Items match on shelf mark, on first line, or on title and publisher. Each item is linked only to the lowest id
    with the same key, so a group of n duplicates produces n edges instead of one per pair.
    """
    item_keys = items.select(F.col("id").alias("src"), F.inline(_match_keys()))
    key_columns = ["value", "scope", "sort"]
    key_groups = item_keys.groupBy(*key_columns).agg(
        F.min("src").alias("dst"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        item_keys, key_groups.filter(F.col("holders") > 1), key_columns, "inner"
    )
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "component").select(
        F.col("node").alias("item_id"), "cluster_id", "cluster_size"
    )


def _match_keys() -> Column:
    publisher = F.when(F.col("field_publisher") != MISSING, F.col("field_publisher"))
    candidates = F.array(
        record(
            sort="shelf mark", scope=F.col("field_box"), value=F.col("field_item_id")
        ),
        record(
            sort="first line", scope="catalog", value=F.lower(trim("field_first_line"))
        ),
        record(sort="title", scope=publisher, value=F.lower(trim("field_full_title"))),
    )
    return F.filter(candidates, lambda key: (key["scope"] != "") & (key["value"] != ""))
