"""Exact and near deduplication against brute force and reference SQL."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from ridgeline.llm import exact_dedup, near_dedup
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, scale):
    folder = os.path.join(data_dir(), scale)
    assert_same(exact_dedup.exact_copies_report(spark, folder), duck_connect(folder), exact_dedup.EXACT_COPIES_SQL)


def test_exact_copies_of_odd_rows(spark):
    # Made up for the test: blanks, NULL, white space inside words, a repeated id.
    rows = [(5, None), (3, " \t"), (4, "  "), (7, "a b"), (6, "a\nb "), (6, "a\nb "), (8, "A b"), (9, "a b")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.equal_texts(df, parts=2).collect()}
    assert got == {(5, 3, 3, False), (3, 3, 3, True), (4, 3, 3, False), (7, 6, 4, False), (6, 6, 4, True),
                   (8, 8, 1, True), (9, 6, 4, False)}
    assert exact_dedup.equal_texts(df.limit(0)).count() == 0


def brute_force(rows: list[tuple], percent: int) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, parent = {}, {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted([root(a), root(b)])
                parent[high] = low
    return {(i, len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_near_copies_match_brute_force(spark, monkeypatch, block_rows):
    # Texts made up for the test: families of edited copies, some with many edits.
    monkeypatch.setattr(near_dedup.confirmed_links, "__defaults__", (block_rows,))
    draw = random.Random(3)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "One  TWO"), (1005, "one two three")]
    for family in range(12):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([4, 30, 120, 400]))]
        for _ in range(draw.choice([1, 2, 9, 25])):
            words = list(base)
            for _ in range(draw.randrange(5)):
                words[draw.randrange(len(words))] = f"e{draw.randrange(9)}"
            rows.append((len(rows), " ".join(words)))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = {tuple(r) for r in near_dedup.near_duplicates(df).collect()}
    assert got == brute_force(rows, 85)
    sizes = defaultdict(int)
    for r in got:
        sizes[r[2]] += 1
    assert max(sizes.values()) > 5


def test_a_large_group_is_not_compared_in_all_pairs(spark, monkeypatch):
    """Copies of one made-up text: each is sent once, the smallest id to every block."""
    monkeypatch.setattr(near_dedup.confirmed_links, "__defaults__", (20,))
    sent = []
    compare = near_dedup.compare

    def counted(dealt, percent):
        sent.append(dealt.count())
        return compare(dealt, percent)

    monkeypatch.setattr(near_dedup, "compare", counted)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:i] + ["edited"] + words[i + 1:]) for i in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(df).collect()} == {0}
    assert sent == [200 + 9]


def test_rows_that_a_bitmap_lets_through(spark):
    docs, ids = spark.range(200_000).withColumnRenamed("id", "doc_id"), spark.range(0, 200_000, 97).toDF("doc_id")
    found = near_dedup.possibly_in(docs, ids)
    assert found.join(ids, "doc_id", "left_semi").count() == ids.count()
    assert found.count() < 0.1 * 200_000
    assert near_dedup.possibly_in(docs, ids.limit(0)).count() == 0


def test_near_copies_of_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(df).count() == 0
