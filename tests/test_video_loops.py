"""Loops of videos, movies liked together and ranked search against plain Python and DuckDB."""

from __future__ import annotations

import os
import random

import pytest

from ridgeline.operators import graph
from ridgeline.plans import logs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connect


def plain_components(vertices: set, links: set[tuple]) -> dict:
    """Depth-first search forwards, then backwards in order of finishing."""
    ahead, back = {v: [] for v in vertices}, {v: [] for v in vertices}
    for a, b in links:
        ahead[a].append(b)
        back[b].append(a)
    seen, finished = set(), []
    for root in vertices:
        stack = [(root, False)]
        while stack:
            v, done = stack.pop()
            if done:
                finished.append(v)
            elif v not in seen:
                seen.add(v)
                stack += [(v, True)] + [(w, False) for w in ahead[v]]
    out: dict = {}
    for root in reversed(finished):
        group, stack = [], [root]
        while stack:
            v = stack.pop()
            if v not in out:
                out[v] = None
                group.append(v)
                stack += back[v]
        out.update({v: (min(group), len(group)) for v in group})
    return out


@pytest.mark.parametrize("seed,n_links", [(1, 60), (2, 90), (3, 200)])
def test_components_of_random_graphs(spark, seed, n_links):
    rng = random.Random(seed)
    names = [f"v{i:02}" for i in range(60)] + ["É", "a"]
    links = {(rng.choice(names), rng.choice(names)) for _ in range(n_links)} | {(f"v{i:02}", f"v{i + 1:02}") for i in range(9)}
    got = graph.strongly_connected(spark.createDataFrame([(v,) for v in names], "id string"),
                                   spark.createDataFrame(list(links), "src string, dst string")).collect()
    assert {r.id: (r.component, r.size) for r in got} == plain_components(set(names), links)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_search(spark, scale):
    root = os.path.join(data_dir(), scale)
    assert_same(logs.log_search(spark, root), duck_connect(root), logs.LOG_SEARCH_SQL)


def test_steps_store_numbers_instead_of_names(spark, monkeypatch):
    """Long names must not be written again in every step."""
    kinds = set()

    def stored(df, label, store=graph.materialize):
        if label in ("spread", "loops", "alone"):
            kinds.update(kind for _, kind in df.dtypes)
        return store(df, label)

    monkeypatch.setattr(graph, "materialize", stored)
    edges = spark.createDataFrame([("a" * 99, "b" * 99), ("b" * 99, "a" * 99), ("b" * 99, "c")], "src string, dst string")
    vertices = edges.select("src").union(edges.select("dst")).toDF("id")
    got = {tuple(r) for r in graph.strongly_connected(vertices.distinct(), edges).collect()}
    assert got == {("a" * 99, "a" * 99, 2), ("b" * 99, "a" * 99, 2), ("c", "c", 1)}
    assert kinds and "string" not in kinds
