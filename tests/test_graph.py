"""Graph jobs against union-find and breadth-first search in plain Python."""

import random
from collections import defaultdict, deque

from reelhouse.operators.graph import connected_components, hop_distances


def brute_components(links):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = defaultdict(list)
    for hub, node in links:
        parent.setdefault(node, node)
        by_hub[hub].append(node)
    for nodes in by_hub.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    return {n: min(g) for g in groups.values() for n in g}


def brute_distances(links, start):
    hubs_of, nodes_of = defaultdict(set), defaultdict(set)
    for hub, node in links:
        hubs_of[node].add(hub)
        nodes_of[hub].add(node)
    if start not in hubs_of:
        return {}
    dist, queue = {start: 0}, deque([start])
    while queue:
        cur = queue.popleft()
        for hub in hubs_of[cur]:
            for nxt in nodes_of[hub]:
                if nxt not in dist:
                    dist[nxt] = dist[cur] + 1
                    queue.append(nxt)
    return dist


# A long chain (many rounds), a star, an isolated node and repeated links.
LINKS = ([(h, h) for h in range(1, 30)] + [(h, h + 1) for h in range(1, 30)]
         + [(100, n) for n in (200, 201, 202, 150)] + [(101, 300)] + [(100, 200), (1, 1)])


def test_components_match_union_find(spark):
    df = spark.createDataFrame(LINKS, "movie_id bigint, person_id bigint")
    got = {r.person_id: r.component for r in connected_components(df, "person_id", "movie_id").collect()}
    assert got == brute_components(LINKS)


def test_long_chains_settle_into_one_component(spark):
    # Chains of 1,000 nodes: shuffled ids, and the two smallest ids at the ends.
    shuffled = random.Random(3).sample(range(1, 1001), 1000)
    rest = random.Random(4).sample(range(3, 1001), 998)
    for ids in (shuffled, [1, *rest, 2]):
        links = [(hub, node) for hub, pair in enumerate(zip(ids, ids[1:])) for node in pair]
        df = spark.createDataFrame(links, "movie_id bigint, person_id bigint")
        got = connected_components(df, "person_id", "movie_id").collect()
        assert len(got) == 1000 and {r.component for r in got} == {1}


def test_distances_match_bfs(spark):
    df = spark.createDataFrame(LINKS, "movie_id bigint, person_id bigint")
    for start in (1, 15, 200, 300):
        got = {r.person_id: r.distance for r in hop_distances(df, "person_id", "movie_id", start).collect()}
        assert got == brute_distances(LINKS, start)


def test_approx_neighbour_counts_against_exact_sets(spark):
    from reelhouse.operators.graph import approx_neighbour_counts

    # Small made-up links: a large hub, overlapping hubs, a repeated link, a
    # node alone in its hub, and NULL ids that must be ignored.
    links = [(1, n) for n in range(1, 301)] + [(2, n) for n in range(250, 420)]
    links += [(3, 5), (3, 500), (3, 5), (4, 600), (None, 7), (5, None)]
    df = spark.createDataFrame(links, "hub bigint, node bigint")
    got = {r.node: (r.hubs, r.neighbours)
           for r in approx_neighbour_counts(df, "node", "hub").collect()}
    exact_hubs, members = defaultdict(set), defaultdict(set)
    for hub, node in links:
        if hub is not None and node is not None:
            exact_hubs[node].add(hub)
            members[hub].add(node)
    assert set(got) == set(exact_hubs)
    for node, hubs in exact_hubs.items():
        neighbours = set().union(*(members[h] for h in hubs)) - {node}
        assert got[node][0] == len(hubs)
        assert abs(got[node][1] - len(neighbours)) <= max(1, 0.05 * len(neighbours))


def test_costar_counts_job_against_exact_sets_on_odd_tables(spark):
    from reelhouse import jobs
    from tests.conftest import data_dir

    root = data_dir("odd")
    cast = jobs.silver_movie_cast(spark, root).select("movie_id", "person_id").collect()
    movies_of, cast_of = defaultdict(set), defaultdict(set)
    for movie, person in cast:
        if movie is not None and person is not None and person not in jobs.PLACEHOLDER_PERFORMERS:
            movies_of[person].add(movie)
            cast_of[movie].add(person)
    got = {r.person_id: (r.movie_count, r.costars) for r in jobs.costar_counts(spark, root).collect()}
    assert set(got) == set(movies_of)
    for person, movies in movies_of.items():
        costars = set().union(*(cast_of[m] for m in movies)) - {person}
        assert got[person][0] == len(movies)
        assert abs(got[person][1] - len(costars)) <= max(1, 0.05 * len(costars))
