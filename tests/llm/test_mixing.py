"""Source targets against step-by-step resharing, and which documents the mix takes."""

from __future__ import annotations

import math
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ridgeline.llm import mixing
from ridgeline.llm.words import whole_text, word_count


def reshared(sizes: dict) -> dict:
    """Targets found by capping sources and sharing the rest again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        for s in above or free:
            target[s] = 3 * sizes[s] if above else level * weight[s]
        left -= sum(target[s] for s in above)
        free = free - above if above else set()
    return target


def test_mix_comes_near_its_targets(spark):
    # Texts made up for the test: one large source, small ones, one without words, NULLs.
    draw = random.Random(4)
    names = ["big"] * 300 + ["a"] * 20 + ["Z", None] * 15 + ["é"] * 40
    rows = [(i, "\n w " * draw.randrange(1, 60), s, 0) for i, s in enumerate(names)] + [(900, None, "void", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, key int")
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    mix = lambda: mixing.mix_sources(df, word_count(whole_text("text")), F.lit(0.5)).collect()
    got, source_of = mix(), {r[0]: r[2] for r in rows}
    assert sorted(got) == sorted(mix()) and len(got) == len(rows)
    for source, target in reshared(sizes).items():
        own = [r for r in got if source_of[r.doc_id] == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - target) <= 30
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix_sources(df.limit(0), F.lit(1), F.lit(1.0)).count() == 0


def drawn(sizes: dict[int, int], weights: dict[int, float], target: float, seed: int = 17) -> dict[int, int]:
    """Times each document of one source is taken, by sorting all keys and filling the budget in that order."""
    key = {}
    for i in sizes:
        h = xxhash.xxh64_intdigest(i.to_bytes(8, "little"), 42)
        uniform = (xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), h) % 2**52 + 0.5) / 2**52
        key[i] = -math.log(uniform) / weights[i]
    epochs, earlier, times = int(target // sum(sizes.values())), 0, {}
    for i in sorted(sizes, key=key.get):
        times[i] = epochs + (sizes[i] > 0 and earlier + sizes[i] / 2 <= target - epochs * sum(sizes.values()))
        earlier += sizes[i]
    return times


def test_documents_are_taken_by_weighted_keys(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice("aaaabc"), draw.randrange(40), draw.choice([0.05, 0.5, 1.0])) for i in range(9000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int, weight double")
    got = {r.doc_id: r for r in mixing.mix_sources(df, F.col("words"), F.col("weight")).collect()}
    for source in "abc":
        own = [r for r in rows if r[1] == source]
        want = drawn({r[0]: r[2] for r in own}, {r[0]: r[3] for r in own}, got[own[0][0]].target)
        assert {r[0]: got[r[0]].times for r in own} == want


def test_better_texts_weigh_more(spark):
    # Texts made up for the test.
    draw = random.Random(5)
    words = ["the which through would window thought", "buy now free click win $$$"]
    rows = [(i, " ".join(draw.choices(words[i % 2].split(), k=20)), None) for i in range(200)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    weigh = lambda known: [r.w for r in docs.select(mixing.quality_weight(docs, known).alias("w")).collect()]
    got = weigh(labels)
    assert min(got[100:200:2]) > max(got[101:200:2]) and min(got) >= mixing.LEAST_WEIGHT
    assert got == weigh(labels) and set(weigh(labels.limit(0))) == {0.5}
