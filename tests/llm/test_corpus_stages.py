"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

#: Vocabularies made up for the test.
ENGLISH, FRENCH = "the which through would window thought", "le que toujours serait fenêtre pensée"


def test_only_learned_languages_stay(spark):
    draw = random.Random(4)

    def text(words: str) -> str:
        return " ".join(draw.choices(words.split(), k=40))

    rows = [(i, text(ENGLISH), "en") if i % 2 else (i, text(FRENCH), "fr") for i in range(240)]
    noise = " ".join("".join(draw.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(60))
    odd = [(500, noise, None), (501, None, "en"), (502, "12 34 $", "en"), (503, text(ENGLISH), None), (503, text(FRENCH), None),
           (None, text(FRENCH), None), (504, "ikkunan takana ajateltiin silti", "fi")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.lang) for r in kept.collect()]
    want = [(i, lang) for i, _, lang in rows] + [(503, "en"), (503, "fr"), (None, "fr"), (504, "fi")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_language_stage_without_any_stated(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "7", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(1, "some text", None)]
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_language_is_predicted_once_per_text(spark, capsys):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, ENGLISH if i % 2 else FRENCH, "en" if i % 2 else "fr") for i in range(20)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_near_copies_from_80_percent(spark):
    # Texts made up for the test: 100 shingles each, of which every changed word replaces five.
    def text(*changed: int) -> str:
        return " ".join(f"{'new' if i in changed else 'word'}{i}" for i in range(104))

    rows = [(1, text()), (2, text(30, 60)), (3, text(20, 45, 80))]  # 2 is 90/110 like 1, 3 is 85/115 like 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {1, 3}


def test_rows_with_missing_and_repeated_ids(spark, tmp_dir):
    # Rows made up for the test: missing and repeated ids, with equal texts and with texts of their own.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c", "d"))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, three), (5, four), (6, one)]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        kept = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
        assert len(kept) == 4 and set(kept) == {(6, one), (None, two), (5, three), (5, four)}
    distinct = docs.distinct().where("doc_id IS NULL OR doc_id = 5").withColumn("n_chars", F.length("text"))
    spark.createDataFrame([(5, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    mixed = corpus_pipeline.mixed_sources(spark, distinct, tmp_dir).collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(None, one), (None, two), (5, three), (5, four)}
