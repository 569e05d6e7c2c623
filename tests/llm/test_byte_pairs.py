"""Byte-level BPE ids equal those of the tiktoken library, and decode to the text's bytes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeline.llm import byte_pairs

RANKS = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
MERGES = byte_pairs.Merges(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
PATTERNS = byte_pairs.SPLIT_PATTERN, byte_pairs.known_pattern(byte_pairs.SPLIT_PATTERN)

# Texts made up for the test: white space of all kinds, contractions, many scripts, characters of late Unicode versions.
ODD = ["", " ", "  ", "   ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n  b", "a \n", "\n\n \n", "it's I'LL they're",
       "naïve ﬁ ① ² 漢字かな 🙂🙂", "<|endoftext|> x", "\0", "\x85 　 　x", "1234 12.5", "deep    gaps    ",
       "word " * 3000, "x" * 20000, "ab" * 5000 + "漢" * 3000, "\x1c \x1c", "࢏ \U000323b0x Ᲊ"]


def check(texts: list[str], table: byte_pairs.WordTable) -> None:
    ids = table.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [LIBRARY.encode_ordinary(text) for text in texts]
    assert table.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_odd_texts():
    check(ODD, byte_pairs.WordTable(MERGES, *PATTERNS))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" ab\n's\t1.　"), st.characters(codec="utf-8")), max_size=40),
                min_size=1, max_size=6))
def test_any_text(texts):
    check(texts, byte_pairs.WordTable(MERGES, *PATTERNS, max_words=3))


@pytest.mark.parametrize("length", [1, 2, 3, 7, 64, 300])
def test_merges_equal_a_plain_search(length):
    """Few distinct letters, so that equal ranks compete for the leftmost place."""
    rng = random.Random(length)
    pieces = [bytes(rng.choice(b"aabnt ") for _ in range(rng.randint(1, length))) for _ in range(60)]
    flat, starts = MERGES.encode(pieces)
    for piece, ids in zip(pieces, np.split(flat, starts[1:-1])):
        parts = [piece] if piece in RANKS else [piece[i:i + 1] for i in range(len(piece))]
        while pairs := [(RANKS[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in RANKS]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert ids.tolist() == [RANKS[p] for p in parts]


def test_rows(spark):
    rows = [(i, t, "clash") for i, t in enumerate([*ODD, None, "a"])] + [(0, "", "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = byte_pairs.encode_and_decode(df, byte_pairs.default_ranks_path()).collect()
    want = [(r[0], LIBRARY.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows]
    assert sorted((r.doc_id, r.tokens.ids, bytes(r.tokens.decoded)) for r in got) == sorted(want)
    assert byte_pairs.encode_and_decode(df.limit(0), byte_pairs.default_ranks_path()).count() == 0
