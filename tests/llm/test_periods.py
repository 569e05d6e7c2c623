"""Periodic runs equal those of a search that tries every period at every word."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeline.llm import periods


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_result(text: str) -> dict:
    words = text.replace("\x0b", " ").split()
    found = plain_runs(words)
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return {"runs": [dict(zip(("start", "length", "period"), run)) for run in found],
            "collapsed": " ".join(word for i, word in enumerate(words) if i not in gone)}


# Texts made up for the test.
ODD = ["", " \n ", "a", "a " * 23, "a " * 24, " a\t" * 500 + "b", "a b " * 12, "a b A B " * 12, "x y z " * 8 + "x y", "é 漢 " * 40,
       " ".join(map(str, range(300))) * 2, (" ".join(map(str, range(50))) + " ") * 3 + "0 1 2 4",
       ("a " * 30 + "b ") * 9, ("a a b " * 10 + "c ") * 4 + "a a b"]


def test_odd_texts():
    assert periods.find_runs(pa.array(ODD)).to_pylist() == [plain_result(text) for text in ODD]
    assert periods.find_runs(pa.array([], pa.string())).to_pylist() == []


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 1 << 30))
def test_random_loops(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(4):
        words: list[str] = []
        while len(words) < rng.randint(0, 300):
            part = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))]
            words += part * rng.randint(1, 6) + part[:rng.randint(0, len(part))]
        texts.append(" ".join(words))
    assert periods.find_runs(pa.array(texts)).to_pylist() == [plain_result(text) for text in texts]


def test_rows(spark):
    rows = [(i, text, "clash") for i, text in enumerate([*ODD, None])] + [(0, "", "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    got = [(r.doc_id, r.periodic.asDict(recursive=True)) for r in periods.periodic_runs(df).collect()]
    assert sorted(got, key=str) == sorted([(r[0], plain_result(r[1] or "")) for r in rows], key=str)
    digests = {r.doc_id: r for r in periods.run_digests(periods.periodic_runs(df)).collect()}
    best = digests[ODD.index("a " * 24)]
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (1, 0, 24, 1, 24000)
    assert digests[2][1:6] == (0, None, None, None, None)
    assert periods.periodic_runs(df.limit(0)).count() == 0
