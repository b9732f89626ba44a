"""Rank people by their centrality in the collaboration graph.

The people credited on an item form a team. Two people are neighbors, with an edge weighted by the number of items
they share. The graph is never built explicitly, because an anthology with n people would add n * n edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songshelf.operators.catalog.links import get_item_credits
from songshelf.operators.overlaps import count_partners, build_weighted_groups
from songshelf.operators.reshape import union_by_name
from songshelf.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from songshelf.sources.scratch import materialize

_ITERATIONS_PER_WRITE = 5


def rank_collaborators(
    items: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return the ``neighbor_count`` and weighted PageRank ``score`` of each person with at least one neighbor."""
    person_ids = people.select(F.col("id").alias("person_id"))
    valid_credits = lookup_join(
        get_item_credits(items, credits), person_ids, "person_id", "left_semi"
    )
    teams = build_weighted_groups(valid_credits, "item_id", "person_id")
    # Assign numeric surrogate keys on write, so the iterations do not shuffle long string ids.
    nodes = materialize(
        count_partners(teams).withColumn("person", F.monotonically_increasing_id())
    )
    team_members = teams.rows.filter(F.size("members") > 1).select(
        F.col("group").alias("team"),
        F.col("weight").alias("items"),
        (F.col("weight") * (F.size("members") - 1)).alias("ties"),
        F.explode("members").alias("member"),
    )
    memberships = lookup_join(team_members, nodes, "member").select(
        "team", "items", "ties", "person"
    )
    return nodes.join(
        _page_rank(memberships, nodes.count(), iterations, damping), "person"
    ).select(
        F.col("member").alias("person_id"),
        F.col("partners").alias("neighbor_count"),
        "score",
    )


def _page_rank(
    memberships: DataFrame, node_count: int, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``person`` in a team. An iteration is linear in the membership count.

    Each person contributes their score divided by their total edge weight. From each team, a member receives the sum
    of its members' contributions times its item count. A synthetic one-person team with a negative item count cancels
    out the member's own contribution.
    """
    uniform_score = 1 / max(node_count, 1)
    self_corrections = (
        memberships.groupBy("person")
        .agg((-F.sum("items")).alias("items"))
        .withColumn("team", -1 - F.col("person"))
    )
    memberships = materialize(union_by_name([memberships, self_corrections]))
    weight = F.sum("ties").alias("weight")
    score = (
        (1 - damping) * uniform_score
        + damping * F.sum(F.col("items") * F.col("pooled"))
    ).alias("score")

    scores = memberships.groupBy("person").agg(
        F.lit(uniform_score).alias("score"), weight
    )
    use_broadcast = node_count <= MAX_BROADCAST_ROWS
    if use_broadcast:
        memberships = memberships.repartition("team")
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            "person", (F.col("score") / F.col("weight")).alias("offer")
        )
        scores = (
            _with_team_contributions(memberships, contributions, use_broadcast)
            .groupBy("person")
            .agg(score, weight)
        )
        if iteration % _ITERATIONS_PER_WRITE == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores


def _with_team_contributions(
    memberships: DataFrame, contributions: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Add ``pooled``, the sum of the team's contributions, to each membership.

    If the contributions are small enough to broadcast, every team also fits in one task, so a window is used.
    Otherwise a grouped sum lets each task partially aggregate its part of a team first.
    """
    if use_broadcast:
        joined = memberships.join(F.broadcast(contributions), "person")
        return joined.withColumn(
            "pooled", F.sum("offer").over(Window.partitionBy("team"))
        )
    return lookup_join(
        memberships,
        lookup_join(memberships, contributions, "person")
        .groupBy("team")
        .agg(F.sum("offer").alias("pooled")),
        "team",
    )
