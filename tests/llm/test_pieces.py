"""SentencePiece ids and decoded texts equal the library's own on whole texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridgeline.llm import pieces
from ridgeline.llm.words import BYTES_PER_BATCH, pass_long_texts, size_in_bytes


@pytest.fixture(scope="module")
def model():
    with open(pieces.default_model_path(), "rb") as file:
        return file.read()


def by_library(model: bytes, texts: list[str]) -> tuple[list, list]:
    processor = SentencePieceProcessor(model_proto=model)
    ids = [processor.encode(t) + [processor.eos_id()] for t in texts]
    return ids, [processor.decode(i) for i in ids]


# Texts made up for the test: markers, runs of spaces, control characters, many scripts.
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "▁", "▁▁x ▁", "x\ty\n\n z", "naïve ﬁ ① 漢字 🙂🙂", "</s> <s>", "\0",
       "1234 12", "    deep    gaps    ", "word " * 3000, "x" * 20000, "é é", "　 \xa0"]


@pytest.mark.parametrize("by_chunk", [True, False])
def test_odd_texts(model, by_chunk):
    ids, decoded = pieces.ChunkTable(model, by_chunk).encode(pa.array(ODD))
    assert (ids.to_pylist(), decoded.to_pylist()) == by_library(model, ODD)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" ▁ab\n"), st.characters(codec="utf-8")), max_size=40), max_size=6))
def test_any_text(texts):
    with open(pieces.default_model_path(), "rb") as file:
        model = file.read()
    assert pieces.splits_at_markers(model)
    if texts:
        ids, decoded = pieces.ChunkTable(model, True, max_words=3).encode(pa.array(texts, pa.string()))
        assert (ids.to_pylist(), decoded.to_pylist()) == by_library(model, texts)


def test_rows(spark, model):
    rows = [(i, t, "clash") for i, t in enumerate([*ODD, None, "a"])] + [(0, "", "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = pieces.encode_and_decode(df, pieces.default_model_path()).collect()
    ids, decoded = by_library(model, [r[1] or "" for r in rows])
    assert sorted((r.doc_id, r.pieces.ids, r.pieces.decoded) for r in got) == sorted(
        zip([r[0] for r in rows], ids, decoded))
    assert pieces.with_digests(pieces.encode_and_decode(df.limit(0), pieces.default_model_path())).count() == 0


def test_long_texts_come_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    pass_long_texts(spark)
    size = 100_000
    texts = spark.range(0, 60, numPartitions=1).select(F.repeat(F.lit("x"), size).alias("text"))
    assert texts.select(F.max(batch_bytes("text"))).first()[0] <= BYTES_PER_BATCH + 2 * size


def test_sizes_of_settings():
    assert [size_in_bytes(s) for s in ("2048", "67108864b", "3k", "64m", "1GB")] == [2048, 64 << 20, 3072, 64 << 20, 1 << 30]
