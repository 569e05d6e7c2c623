"""Fingerprints against plain sets of shingles, and the edited texts against string slices."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import fingerprints


def shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def likeness(one: set, other: set) -> float:
    return len(one & other) / len(one | other) if one | other else 1.0


def expected(rows: list) -> dict:
    texts = [text or "" for _, text, _ in rows]
    out = {}
    for i, (doc_id, _, _) in enumerate(rows):
        text, following = texts[i], texts[(i + 1) % len(rows)]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        out[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest(),
                       likeness(shingles(text), shingles(edited)), likeness(shingles(text), shingles(following)))
    return out


@pytest.mark.parametrize("n", [0, 1, 2, 60])
def test_edited_texts_and_likeness(spark, n):
    # Texts made up for the test, with copies, an empty one, a NULL and letters outside ASCII.
    draw = random.Random(n)
    texts = [" ".join(draw.choice(["sun", "réd", "𝒙y", "oak", "tin"]) for _ in range(draw.randrange(1, 90)))
             for _ in range(n)]
    if n > 10:
        texts[3], texts[4], texts[5], texts[6] = texts[2], None, "", " \n"
    rows = [(7 * i + 3, text, "x") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, stretch string")
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(df).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for doc_id, (n_chars, digest, near_edited, near_next) in want.items():
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (n_chars, digest)
        # Sketches of fewer hashes than they can hold are exact.
        assert row.near_edited == pytest.approx(near_edited, abs=0.15)
        assert row.near_next == pytest.approx(near_next, abs=0.15)
    if n > 10:
        assert got[17].fingerprint == got[24].fingerprint


def test_estimates_and_merging(spark):
    a, b = [f"w{i}" for i in range(3000)], [f"w{i}" for i in range(1000, 5000)]
    df = spark.createDataFrame([(1, a), (1, b)], "g int, words array<string>").select(
        "g", fingerprints.sketch(F.col("words"), 512).alias("sketch"))
    one, other = (r.sketch for r in df.collect())
    both = fingerprints.merge_groups(df, ["g"], k=512).first().sketch
    assert both == sorted({*one, *other})[:512]
    cols = [F.lit(s).cast("array<bigint>") for s in (one, other)]
    near, inside, count = spark.range(1).select(
        fingerprints.resemblance(*cols, 512), fingerprints.containment(*cols, 512),
        fingerprints.distinct_shingles(cols[0], 512)).first()
    assert near == pytest.approx(1996 / 4996, abs=0.1)
    assert inside == pytest.approx(1996 / 2996, abs=0.15)
    assert count == pytest.approx(2996, rel=0.2)
