"""The bigram model: scores as a plain Kneser-Ney computation has them, and probabilities that add up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm import perplexity


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["<end>"]


def discounts(counts: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts, kept within 0.1 and just below the count they are taken from."""
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    return [0.0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), i - 0.1) for i in (1, 2, 3)]


class PlainModel:
    """Kneser-Ney bigrams with dictionaries."""

    def __init__(self, texts: list[str | None]):
        self.words = Counter(t for text in texts for t in tokens(text))
        self.pairs = Counter(p for text in texts for p in zip(["<start>", *tokens(text)], tokens(text)))
        self.followers, self.ahead = defaultdict(list), Counter(second for _, second in self.pairs)
        for (first, _), n in self.pairs.items():
            self.followers[first].append(n)
        self.discount, self.lower = discounts([*self.pairs.values()]), discounts([*self.ahead.values()])

    def chance(self, first: str, second: str) -> float:
        spared = sum(self.lower[min(n, 3)] for n in self.ahead.values())
        n = self.ahead[second]
        lower = (n - self.lower[min(n, 3)] + spared / (len(self.words) + 1)) / len(self.pairs)
        counts, n = self.followers.get(first), self.pairs[first, second]
        if not counts:
            return lower
        return (n - self.discount[min(n, 3)] + sum(self.discount[min(c, 3)] for c in counts) * lower) / sum(counts)


def test_scores(spark):
    # Sentences made up for the test from a small chain of words.
    draw = random.Random(2)
    after = {w: draw.choices(range(40), k=3) for w in range(40)}

    def sentence() -> str:
        word, out = draw.randrange(40), []
        for _ in range(draw.randrange(30)):
            out.append(f"W{word}")
            word = draw.choice(after[word]) if draw.random() < 0.9 else draw.randrange(300)
            word = word if word in after else draw.randrange(40)
        return " ".join(out) + (f" rare{draw.randrange(60)}" if draw.random() < 0.3 else "")

    train = [(i, sentence()) for i in range(400)] + [(400, None), (401, ""), (402, "once")]
    other = [(i, sentence()) for i in range(1000, 1100)] + [(1100, None), (1101, "never seen"), (1102, "w1 " * 2000)]
    model = perplexity.count_model(spark.createDataFrame(train, "doc_id long, text string").repartition(3))
    got = {r.doc_id: r for r in perplexity.score_texts(
        spark.createDataFrame([(*r, 1.0) for r in other], "doc_id long, text string, score double"), model).collect()}
    plain = PlainModel([text for _, text in train])
    n, v = sum(plain.words.values()), len(plain.words)
    assert (model.train_tokens, model.distinct) == (n, v)
    for i, text in other:
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(t in plain.words for t in own))
        assert got[i].base_score == pytest.approx(
            sum(math.log10((plain.words[t] + .5) / (n + .5 * (v + 1))) for t in own))
        assert got[i].score == pytest.approx(
            sum(math.log10(plain.chance(*pair)) for pair in zip(["<start>", *own], own)))
    assert sum(got[i].score for i in range(1000, 1100)) > 0.8 * sum(got[i].base_score for i in range(1000, 1100))
    # After any word, the chances of all known words and of one unknown word add up to 1.
    names = [w for w in plain.words if w != "<end>"]
    _, _, words, _, _ = next(perplexity.token_stream(pa.array([" ".join([*names, "new"])])))
    for before in words[:5]:
        _, _, score = model.score(words, np.full(len(words), before))
        assert (10**score).sum() == pytest.approx(1, abs=1e-9)


def test_counts_beyond_32_bits(tmp_path):
    keys, counts = np.array([3, 9], np.uint64), np.array([[1], [2**32 + 5]])
    perplexity._store(str(tmp_path / "words-0"), keys, counts)
    known, stored = perplexity._mapped(str(tmp_path / "words-0"))
    assert known.tolist() == [3, 9] and stored.tolist() == counts.tolist()


def test_model_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = perplexity.count_model(none)
    rows = perplexity.score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), model)
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in rows.collect()} == {(1, 3, 0), (2, 1, 0)}
    assert perplexity.score_texts(none, model).count() == 0
