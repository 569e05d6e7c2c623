"""Quality and language models: the scoring formula by brute force, accuracy on held-out texts, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ridgeline.llm import language, quality
from ridgeline.llm.hashing import text_slices

#: Vocabularies made up for the test; en/de and fr/es share a family.
WORDS = {"en": "the which through would window thought", "de": "der nicht zwischen würde fenster gedacht",
         "fr": "le que toujours serait fenêtre pensée", "es": "el que siempre sería ventana pensado"}


def sentence(draw: random.Random, words: str) -> str:
    return " ".join(draw.choices(words.split(), k=draw.randrange(8, 30)))


def test_pairs_cost_no_more_than_features():
    texts = pa.array(["Plain words, plain text.", "", "A1 B2\n" * 30])
    draw = np.random.default_rng(3)
    linear, factors = draw.normal(size=quality.SIZE), draw.normal(size=(quality.SIZE, 3))
    for starts, columns, values in quality.features(texts, np.array([24, -1, 5])):
        got = quality.machine_output(starts, columns, values, 0.5, linear, factors)
        for i, odds in enumerate(got):
            c, v = columns[starts[i]:starts[i + 1]], values[starts[i]:starts[i + 1]]
            pairs = sum(factors[c[a]] @ factors[c[b]] * v[a] * v[b] for a in range(len(c)) for b in range(a))
            assert np.isclose(odds, 0.5 + linear[c] @ v + pairs)


def test_quality_on_new_texts(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, WORDS["en"] if i % 2 else "buy now free click win $$$"), None, i % 2, "x")
            for i in range(160)] + [(900, None, None, 1, "x"), (901, "", 0, 0, None), (902, "w " * 50000, 1, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int, label string")
    model = quality.fit_quality(df.where("doc_id < 80").drop("quality"), df.select("doc_id", "quality"))
    scored = df.select("doc_id", "quality", quality.quality_score(F.col("text"), F.col("n_chars"), model).alias("score"))
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum((got[i].score > 0.5) == got[i].quality for i in range(80, 160)) >= 76


def test_language_on_new_texts(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, WORDS[lang]), lang, "x") for i, lang in enumerate([*WORDS] * 40)]
    odd = [(900, None, "en", "x"), (901, "12 $ 34", None, "x"), (902, "", "de", None), (903, "fenster " * 50000, None, "x")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, features string")
    model = language.fit_languages(df.where("doc_id < 80"))
    assert {tuple(model.languages[i] for i in pair) for pair in model.pairs} == {("de", "en"), ("es", "fr")}
    got = {r.doc_id: r.found for r in df.select("doc_id", language.predicted_language(F.col("text"), model)
                                                .alias("found")).collect()}
    assert sum(got[i].lang == rows[i][2] for i in range(80, 160)) >= 76
    assert [got[i].lang for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    nothing = language.fit_languages(df.limit(0))
    assert df.select(language.predicted_language(F.col("text"), nothing).alias("f")).where("f.lang <> 'und'").count() == 0


def test_texts_are_worked_on_in_small_slices():
    """Arrays for each byte of a slice must not fill a worker's memory."""
    texts = pa.array(["word " * 200] * 3000)
    slices = list(text_slices(texts))
    assert max(len(data) for _, _, data, _ in slices) <= 1 << 18
    assert [first for first, *_ in slices[1:]] == [end for _, end, *_ in slices[:-1]] and slices[-1][1] == 3000
