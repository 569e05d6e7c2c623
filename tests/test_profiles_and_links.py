"""Column profiles, components of the word graph, monthly returns and recommendations."""

from __future__ import annotations

import math
import random

import numpy as np

from ridgeline.operators import ml, relational, top_products
from ridgeline.plans import stocks, words
from tests.oracle import assert_same, duck_connect


def test_profile_of_text_columns(spark):
    rows = [(" 7", "1.5", "x", None), ("-12", "2e3", " x ", "?"), ("?", ".5", "X", ""), ("+3 ", "4", "9", None)]
    found = relational.profile_text_columns(spark.createDataFrame(rows, "a string, b string, c string, d string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "bigint", 1, 3), ("b", "double", 0, 4), ("c", "string", 0, 3), ("d", "string", 4, 0)]


def test_integers_beyond_64_bits_are_not_bigint(spark):
    found = relational.profile_text_columns(spark.createDataFrame([("9223372036854775808",), ("1",)], "a string"))
    assert found.first().data_type == "double"


def test_monthly_returns(spark, sf001):
    assert_same(stocks.stock_monthly_returns(spark, sf001), duck_connect(sf001), stocks.STOCK_MONTHLY_RETURNS_SQL)


def test_word_components_match_a_plain_search(spark, tmp_dir):
    chance = random.Random(4)
    names = [f"w{i}" for i in range(120)] + ["É", "a ", "A"]
    pairs = [(chance.choice(names), chance.choice([*names, None])) for _ in range(90)] + [("loop", "loop")]
    spark.createDataFrame([("me", a, b, "s", "1") for a, b in pairs],
                          "author string, word1 string, word2 string, source string, source_id string").write.parquet(
        f"{tmp_dir}/word_pairs.parquet")
    group = {w: {w} for pair in pairs for w in pair if w}
    for a, b in pairs:
        if b and group[a] is not group[b]:
            group[a] |= group[b]
            for w in group[b]:
                group[w] = group[a]
    got = {r.word: (r.component, r.size) for r in words.word_components(spark, tmp_dir).collect()}
    assert got == {w: (min(own), len(own)) for w, own in group.items()}


def test_recommendations_follow_planted_tastes(spark):
    """Even users like even items; half of each user's items are known, one of the others is hidden."""
    chance = random.Random(1)
    users, items = range(10**12, 10**12 + 40), range(30)
    known = {(u, i): 5.0 if u % 2 == i % 2 else 1.0 for u in users for i in items if chance.random() < 0.6}
    hidden = {(u, next(i for i in items if (u, i) not in known)) for u in users}
    found, error = ml.recommend(spark.createDataFrame([(*p, v) for p, v in known.items()], "i long, j long, v double"),
                                spark.createDataFrame([*known, *hidden], "i long, j long"), 4)
    rows = found.orderBy("i", "rank").collect()
    mean = sum(known.values()) / len(known)
    assert error < math.sqrt(sum((v - mean) ** 2 for v in known.values()) / len(known)) / 2
    assert len({(r.i, r.j) for r in rows}) == len(rows)
    assert not {(r.i, r.j) for r in rows} & (set(known) | hidden)
    for user in users:
        own = [r for r in rows if r.i == user]
        left = [i for i in items if (user, i) not in known and (user, i) not in hidden]
        assert [r["rank"] for r in own] == list(range(1, min(4, len(left)) + 1))
        assert all(a.predicted >= b.predicted for a, b in zip(own, own[1:]))
        liked = sum(i % 2 == user % 2 for i in left)
        assert sum(r.j % 2 == user % 2 for r in own) == min(liked, len(own))


def test_most_items_are_ruled_out_by_their_length(spark):
    """Three users and 300 items in parts of 50; one user has seen all but two items, one the 60 longest."""
    chance = np.random.default_rng(3)
    items = (chance.normal(size=(300, 4)) * np.linspace(4, 0.1, 300)[:, None]).astype(np.float32)
    users = chance.normal(size=(3, 4)).astype(np.float32)
    seen = {(1, i) for i in range(298)} | {(2, int(i)) for i in np.argsort(-np.linalg.norm(items, axis=1))[:60]}
    vectors = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id int, features array<float>")
               for rows in (users, items)]
    found = top_products.top_products(*vectors, spark.createDataFrame([*seen], "user int, item int"), 5, 2, 50)
    got = {u: [r.item for r in found.where(f"user = {u}").orderBy("rank").collect()] for u in range(3)}
    products = users @ items.T
    assert got == {u: [int(i) for i in np.argsort(-products[u]) if (u, int(i)) not in seen][:5] for u in range(3)}


def test_search_stops_at_items_too_short_to_matter():
    """No product with what follows the long items may be looked at: it is not a number."""
    items = np.array([[9, 0], [8, 0], [1, 0], [np.nan, 0]], np.float32)
    nothing = np.empty(0, np.int64)
    top, found = top_products.best_in_part(np.array([[1, 0]], np.float32), np.array([-np.inf]), (nothing, nothing), items, 2, 1)
    assert sorted(zip(top[0].tolist(), found[0].tolist())) == [(8, 1), (9, 0)]
