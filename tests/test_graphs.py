"""Check the iterative graph algorithms against brute-force results on topologies the sample tables do not cover."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from songshelf.operators import graphs, overlaps
from songshelf.operators.curation import collaborators
from songshelf.operators.export.paging import follow_pages
from songshelf.sources.scratch import materialize
from tests.helpers import children, sort_nulls_first, rows, table


def distances(edges, start) -> dict:
    distance_by_node, frontier = {start: 0}, [start]
    for node in frontier:
        for src, dst in edges:
            if src == node and dst not in distance_by_node:
                distance_by_node[dst] = distance_by_node[node] + 1
                frontier.append(dst)
    return distance_by_node


@pytest.mark.parametrize("last_edges", [0, 1_000])
def test_connected_components_of_long_chain_star_and_cycle(spark, last_edges):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1001 + n) for n in range(200)]
    edges = (
        chain
        + star
        + [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600), (700, None)]
    )
    members = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "src int, dst int")
    for node, component in rows(graphs.connected_components(edges_df, last_edges)):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(151)),
        {500, 501, 502},
        set(range(1000, 1201)),
    ]


def test_shortest_paths_with_cycles_and_shortcuts(spark):
    edges = [(n, n + 1) for n in range(20)] + [
        (3, 9),
        (12, 2),
        (5, 5),
        (30, 31),
        (31, 30),
        (0, 1),
    ]
    expected = [
        (src, dst, hops)
        for src in range(32)
        for dst, hops in distances(edges, src).items()
        if hops
    ]
    assert rows(
        graphs.shortest_paths(spark.createDataFrame(edges, "src int, dst int"))
    ) == sorted(expected)


def test_follow_pages_handles_long_merging_and_cyclic_chains(spark):
    rng = random.Random(0)
    links = {f"chain{n}": f"chain{n + 1}" for n in range(70)}
    links |= {f"ring{n}": f"ring{(n + 1) % 37}" for n in range(37)}
    links |= {f"tail{n}": f"tail{n - 1}" if n else "ring5" for n in range(21)}
    links |= {"self": "self", "last": None}
    links |= {
        f"any{n}": rng.choice([*links, *(f"any{target}" for target in range(120))])
        for n in range(120)
    }
    page_sizes = {url: rng.randrange(50) for url in links}

    def traverse(url):
        visited = [url]
        while (next_url := links[visited[-1]]) in links and next_url not in visited:
            visited.append(next_url)
        status = (
            "complete"
            if next_url is None
            else "loop" if next_url in visited else "broken"
        )
        entry_count = sum(page_sizes[page] for page in visited)
        return (
            url,
            status,
            len(visited),
            entry_count,
            visited[-1],
            next_url if status == "broken" else None,
        )

    pages_df = spark.createDataFrame(
        [(url, page_sizes[url], next_url) for url, next_url in links.items()],
        "url string, entry_count bigint, next_url string",
    )
    assert rows(follow_pages(pages_df)) == sort_nulls_first(map(traverse, links))


def random_teams() -> list[list[str]]:
    rng = random.Random(0)
    teams = [rng.sample(range(80), size) for size in (2, 2, 3, 3, 4, 5, 9, 40, 45)]
    return [[f"p{person}" for person in team] for team in [*teams, teams[2], [90, 91]]]


@pytest.mark.parametrize("small_group", [1, 4, 100])
def test_overlaps_are_exact_for_any_group_size_threshold(spark, small_group):
    teams = [*random_teams(), random_teams()[6], ["alone"]]
    pair_counts = Counter(pair for team in teams for pair in permutations(team, 2))
    members_df = spark.createDataFrame(
        [(n, person) for n, team in enumerate(teams) for person in team],
        "n int, p string",
    )
    groups = overlaps.build_weighted_groups(members_df, "n", "p")
    assert dict(rows(overlaps.count_partners(groups, small_group))) == Counter(
        person for person, _ in pair_counts
    )
    expected = sorted(
        (left, right, count)
        for (left, right), count in pair_counts.items()
        if left < right and count >= 2
    )
    assert rows(overlaps.find_frequent_pairs(groups, 2, small_group)) == expected


def test_large_groups_are_not_exploded_into_pairs(spark):
    """Exploding these two groups would produce five billion pairs."""
    size = 50_000
    members_df = spark.range(2 * size).selectExpr(
        f"id div {size} AS owner", f"id - 2 * (id div {size}) AS member"
    )
    groups = overlaps.build_weighted_groups(members_df, "owner", "member")
    assert rows(overlaps.find_frequent_pairs(groups, 2)) == [(size - 2, size - 1, 2)]
    counts_df = overlaps.count_partners(groups).groupBy("partners").count()
    assert rows(counts_df) == [(size - 1, 2 * size - 4), (2 * size - 3, 2)]


def test_materialized_rows_scale_linearly_for_overlapping_subsets_of_large_group(
    spark, monkeypatch
):
    materialized, row_counts = [], []
    monkeypatch.setattr(
        overlaps,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    for size in (500, 1_000):
        members_df = spark.range(11 * size).selectExpr(
            f"id div {size} AS owner", f"id % {size} AS member"
        )
        groups = overlaps.build_weighted_groups(
            members_df.filter("owner = 0 OR hash(owner, member) > 0"), "owner", "member"
        )
        assert set(rows(overlaps.count_partners(groups), "partners")) == {(size - 1,)}
        assert overlaps.find_frequent_pairs(groups, 12).isEmpty()
        row_counts.append(sum(df.count() for df in materialized))
        materialized.clear()
    assert row_counts[1] < 2.1 * row_counts[0] < 20_000


def test_pagerank_without_broadcast_matches_brute_force(spark, monkeypatch):
    teams = random_teams()
    weights = Counter(pair for team in teams for pair in permutations(team, 2))
    out_weights = Counter(person for person, _ in weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            person: 0.15 / len(out_weights) + 0.85 * contributions[person]
            for person in out_weights
        }

    monkeypatch.setattr(collaborators, "MAX_BROADCAST_ROWS", 0)
    ranked_df = collaborators.rank_collaborators(
        table(
            spark,
            "site_items",
            *(
                {"id": f"i{n}", "field_people": children(*team)}
                for n, team in enumerate(teams)
            ),
        ),
        table(
            spark,
            "site_credits",
            *({"id": person, "field_name": person} for person in out_weights),
        ),
        table(spark, "site_people", *({"id": person} for person in out_weights)),
        iterations=3,
    )
    assert dict(rows(ranked_df, "person_id", "score")) == pytest.approx(
        scores, rel=1e-12
    )
