"""Friend suggestions and circles against plain Python on small graphs with hubs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from ridgeline.operators import graph


def random_graph(seed: int, users: int = 60, edges: int = 150, hubs: int = 8) -> set[tuple[int, int]]:
    """Random friendships, in which the first users are friends with many."""
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(users), 2))) for _ in range(edges)}
    return pairs | {(hub, other) for hub in range(hubs) for other in range(hub + 1, users) if rng.random() < 0.6}


def friends_of(edges: set[tuple[int, int]]) -> dict[int, set[int]]:
    out: dict[int, set[int]] = {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        out.setdefault(b, set()).add(a)
    return out


@pytest.mark.parametrize("seed,hubs,block", [(1, 8, 5), (2, 3, 1000), (3, 0, 1000), (4, 20, 7)])
def test_suggestions_equal_set_intersections(spark, seed, hubs, block):
    edges = random_graph(seed, hubs=hubs)
    known, want = friends_of(edges), []
    for user, own in known.items():
        counts = [(-len(own & known[x]), x) for x in known if x != user and x not in own and own & known[x]]
        want += [(user, i + 1, x, -n) for i, (n, x) in enumerate(sorted(counts)[:4])]
    got = graph.suggest_friends(spark.createDataFrame(list(edges), "a long, b long"), k=4, block=block)
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("highest", [2, 50])
def test_places_of_the_largest_counts(highest):
    """Paths are counted in arrays, whose largest entries must be those of a plain sort, ties included."""
    for size in (3, 700, 5000):
        counts = np.random.default_rng(size).integers(0, highest, size)
        want = [i for i in sorted(range(size), key=lambda i: (-counts[i], i)) if counts[i]][:10]
        assert graph._most_counted(counts, 10).tolist() == want


def test_friends_with_the_whole_list(spark):
    """User 0 shares hubs 100 to 102 with everyone and is friends with the first of them; a longer list is needed."""
    hubs = [100, 101, 102]
    edges = {(user, hub) for user in range(60) for hub in hubs} | {(0, user) for user in range(1, 50)}
    got = graph.suggest_friends(spark.createDataFrame(list(edges), "a long, b long"), k=5).where("user = 0").collect()
    assert sorted((r.rank, r.suggested, r.common) for r in got) == [(i + 1, 50 + i, 3) for i in range(5)]


def test_no_friends(spark):
    assert graph.suggest_friends(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_strengths(known: dict[int, set[int]]) -> dict[int, int]:
    """Take away the user with the fewest friends left, again and again."""
    left, out, k = {user: set(own) for user, own in known.items()}, {}, 0
    while left:
        user = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[user]))
        out[user] = k
        for friend in left.pop(user):
            left[friend].discard(user)
    return out


@pytest.mark.parametrize("seed,hubs", [(1, 8), (2, 0), (3, 3)])
def test_strengths_equal_a_plain_peel(spark, seed, hubs):
    edges = random_graph(seed, hubs=hubs)
    got = graph.core_numbers(spark.createDataFrame(list(edges), "a long, b long")).collect()
    assert dict(map(tuple, got)) == plain_strengths(friends_of(edges))


@pytest.mark.parametrize("size", [40, 300])
def test_strengths_across_blocks(spark, size):
    edges = random_graph(4, hubs=4) | {(5000 + i, 5001 + i) for i in range(30)}
    got = graph.core_numbers(spark.createDataFrame(list(edges), "a long, b long"), links_a_block=size).collect()
    assert sorted(map(tuple, got)) == sorted(plain_strengths(friends_of(edges)).items())


def test_a_chain_of_falls_takes_few_rounds(spark, monkeypatch):
    """Everyone in a chain falls to 1 right after their neighbour; a stored table for each fall would be 100."""
    stored = []
    monkeypatch.setattr(graph, "materialize", lambda df, label: stored.append(label) or df.localCheckpoint())
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.strength for r in graph.core_numbers(chain).collect()} == {1}
    assert len(stored) < 5


def test_no_circles(spark):
    assert graph.core_numbers(spark.createDataFrame([], "a long, b long")).collect() == []
