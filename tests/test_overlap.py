"""Overlapping sets against plain loops over all pairs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from reelhouse.operators.overlap import equal_sets, joint_pairs, most_similar_sets, neighbour_rank, similar_sets


def made_links(seed: int = 5) -> list[tuple]:
    """Sets with one element that most hold, copies, single elements, repeats and nulls."""
    draw = random.Random(seed)
    links = [(s, e) for s in range(1, 80) for e in draw.sample(range(1, 40), draw.randint(1, 6))]
    links += [(s, 900) for s in range(1, 70)]
    links += [(s, e) for s in range(200, 215) for e in (3, 4, 900)]
    links += [(s, 900) for s in range(300, 312)] + [(400, 5000), (401, 5001), (402, 5001)]
    return links + links[:20] + [(None, 3), (7, None)]


def sets_of(links) -> dict[int, set]:
    out = defaultdict(set)
    for s, e in links:
        if s is not None and e is not None:
            out[s].add(e)
    return out


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(made_links(), "s long, e long")


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_joint_pairs(spark, links):
    sets = sets_of(made_links())
    first = {}
    for s in sorted(sets):
        first.setdefault(frozenset(sets[s]), s)
    members, rows = equal_sets(links, "s", "e")
    assert {r.item: r["class"] for r in members.collect()} == {s: first[frozenset(sets[s])] for s in sets}
    want = {(min(a, b), max(a, b)): len(sets[a] & sets[b]) for a, b in combinations(first.values(), 2)
            if len(sets[a] & sets[b]) > 1}
    got = joint_pairs(rows).collect()
    assert {(min(r.a, r.b), max(r.a, r.b)): r.shared for r in got} == want and len(got) == len(want) > 300


def test_joint_pairs_of_like_sizes(spark, links):
    _, rows = equal_sets(links, "s", "e")
    sizes = {r["class"]: r.n for r in rows.collect()}
    every, like = ({(r.a, r.b): r.shared for r in joint_pairs(rows, ratio).collect()} for ratio in (0.0, 0.6))
    assert like == {(a, b): n for (a, b), n in every.items() if 5 * sizes[a] >= 3 * sizes[b]} and len(like) < len(every)


def test_similar_sets(spark, links):
    sets = sets_of(made_links())
    want = {(a, b, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
            if jaccard(sets[a], sets[b]) >= 0.6}
    got = [tuple(r) for r in similar_sets(links, "s", "e").collect()]
    assert set(got) == want and len(got) == len(want) > 150
    with pytest.raises(ValueError):
        similar_sets(links, "s", "e", 0.5)


def test_most_similar_sets(spark, links):
    sets = sets_of(made_links())
    want = set()
    for a in sets:
        found = sorted((-jaccard(sets[a], sets[b]), b) for b in sets if b != a and sets[a] & sets[b])[:5]
        want |= {(a, b, -s, i) for i, (s, b) in enumerate(found, 1)}
    got = [tuple(r) for r in most_similar_sets(links, "s", "e").collect()]
    assert set(got) == want and len(got) == len(want)


def plain_rank(nodes: dict[int, set], damping: float = 0.85) -> dict[int, float]:
    near = {a: [b for b in nodes if b != a and nodes[a] & nodes[b]] for a in nodes}
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        loose = sum(score[a] for a in nodes if not near[a])
        score = {a: (1 - damping + damping * loose) / len(nodes)
                 + damping * sum(score[b] / len(near[b]) for b in near[a]) for a in nodes}
    return score


def test_neighbour_rank(spark, links):
    want = plain_rank(sets_of(made_links()))
    got = {r.s: r.score for r in neighbour_rank(links, "s", "e").collect()}
    assert set(got) == set(want) and abs(sum(got.values()) - 1) < 1e-3
    assert all(abs(got[a] / want[a] - 1) < 1e-3 for a in want)


def test_small_groups_need_few_rounds(spark, monkeypatch):
    """A pair, a chain and a large group of nodes: plain rounds from equal shares take about eighty."""
    made = [(n, 1) for n in range(60)] + [(n, 100 + h) for h in range(12) for n in (100 + h, 101 + h)] + [(200, 300), (201, 300)]
    links, rounds = spark.createDataFrame(made, "s long, e long"), []
    keep = type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, *a, **b: (rounds.append(1), keep(df, *a, **b))[1])
    got = {r.s: r.score for r in neighbour_rank(links, "s", "e").collect()}
    want = plain_rank(sets_of(made))
    assert all(abs(got[a] / want[a] - 1) < 1e-3 for a in want) and len(got) == len(want)
    assert len(rounds) < 25


def test_joint_pairs_through_the_commonest_element(spark):
    """Pairs whose commonest elements are equal, held by the other set too, or by one set only."""
    made = {1: {1, 2, 9}, 2: {1, 3, 9}, 3: {1, 4, 8, 9}, 4: {1, 5, 8}, 5: {2, 8, 7}, 6: {2, 7, 9}, 7: {3, 8}, 8: {4, 9}, 9: {8, 5, 6}}
    _, rows = equal_sets(spark.createDataFrame([(s, e) for s in made for e in made[s]], "s long, e long"), "s", "e")
    pairs = joint_pairs(rows)
    want = {(a, b): len(made[a] & made[b]) for a, b in combinations(made, 2) if len(made[a] & made[b]) > 1}
    assert {(min(r.a, r.b), max(r.a, r.b)): r.shared for r in pairs.collect()} == want
    # No pair is joined with all elements of its sets: one look into one set is enough.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 10


def test_nothing_linked(spark, links):
    for run in (similar_sets, most_similar_sets, neighbour_rank):
        assert run(links.where("false"), "s", "e").collect() == []
    lonely = spark.createDataFrame([(1, 10), (2, 20)], "s long, e long")
    assert {r.s: r.score for r in neighbour_rank(lonely, "s", "e").collect()} == {1: 0.5, 2: 0.5}
    assert most_similar_sets(lonely, "s", "e").collect() == []
