"""SentencePiece encoding and decoding through a table of distinct chunks.

The library turns every space into a marker at the head of what follows.  When
no piece of a model has a marker after another character, no piece can reach
from one word into the next, so a text's ids are the ids of its marked words
one after the other.  Each task then segments a distinct marked word once,
keeps its ids and its decoded form in a table, and joins them by position.
Models for which this does not hold are given whole texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import pass_long_texts, whole_text

MARKER = "▁"
MARKED_WORD = re.compile(" *[^ ]+| +")
MODEL_FILE = "piece_bpe_32k.model"
#: A task's table is emptied when it holds more words than this (some 50 MB).
MAX_WORDS = 100_000
#: Text that is looked up at a time.
SLICE_BYTES = 1 << 20


def splits_at_markers(model: bytes) -> bool:
    """Whether a model's pieces never cross into the next marked word and its text passes unchanged."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    spec = proto.ModelProto()
    spec.ParseFromString(model)
    rules = spec.normalizer_spec
    user_defined = proto.ModelProto.SentencePiece.USER_DEFINED
    return (not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
            and rules.escape_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
            and not any(p.type == user_defined or MARKER in p.piece.lstrip(MARKER) for p in spec.pieces))


class ChunkTable:
    """Ids and decoded text of the marked words a task has seen so far.

    A word stands for its chunk without the first marker, which the library
    puts before every text it gets.
    """

    def __init__(self, model: bytes, by_chunk: bool, max_words: int = MAX_WORDS):
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_proto=model)
        self.by_chunk, self.max_words = by_chunk, max_words
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.decoded: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        lone_marker = [self.processor.piece_to_id(MARKER)]
        ids = [own or lone_marker for own in self.processor.encode(words, num_threads=1)]
        # Most words decode to themselves; one string then serves as both.
        self.decoded += [word if word == text else text for word, text in zip(words, self.processor.decode(ids))]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(own) for own in ids])])

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.StringArray]:
        """All ids of each text, an end id last, and the text decoded from them."""
        end = self.processor.eos_id()
        if not self.by_chunk:
            ids = [own + [end] for own in self.processor.encode(texts.to_pylist(), num_threads=1)]
            return pa.array(ids, pa.list_(pa.int32())), pa.array(self.processor.decode(ids), pa.string())
        lists = marked_words(texts)
        distinct = lists.flatten().dictionary_encode()
        words = distinct.dictionary.to_pylist()
        if len(self.places) > self.max_words:
            self._clear()
        if new := [w for w in words if w not in self.places]:
            self._learn(new)
        own = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        by_position = distinct.indices.to_numpy(zero_copy_only=False)
        place = own[by_position]
        sizes = self.starts[place + 1] - self.starts[place]
        before = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.starts[place] - before[:-1], sizes)]
        bounds = before[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
        with_ends = pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()),
                                             pa.array(np.insert(ids, bounds[1:], end)))
        decoded = pa.array([self.decoded[i] for i in own], pa.string()).take(distinct.indices)
        return with_ends, pc.binary_join(pa.ListArray.from_arrays(lists.offsets, decoded), " ")


def marked_words(texts: pa.StringArray) -> pa.ListArray:
    """Each text's marked words without their first marker; longer runs of markers stay with what follows."""
    texts = pc.replace_substring(texts, MARKER, " ")
    lists = pc.split_pattern(texts, " ")
    uneven = pc.or_(pc.match_substring(pc.binary_join_element_wise("", texts, "", " "), "  "), pc.equal(texts, ""))
    rows = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
    if len(rows):
        again = [[c[1:] for c in MARKED_WORD.findall(" " + t)] if t else [] for t in texts.take(rows).to_pylist()]
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(rows))
        lists = pa.concat_arrays([lists, pa.array(again, lists.type)]).take(pa.array(order))
    return lists


def slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """Consecutive parts of some ``SLICE_BYTES`` of text, or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def encode_and_decode(df: DataFrame, model_path: str, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add a struct column ``name`` with ``ids`` (array<int>, end id last) and ``decoded`` text.

    A column already called ``name`` is replaced.  NULL and empty texts have
    the end id only and decode to an empty text.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    by_chunk = splits_at_markers(model)
    pass_long_texts(df.sparkSession)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model, by_chunk)
        for texts in batches:
            done = [pa.StructArray.from_arrays(table.encode(part), ["ids", "decoded"]) for part in slices(texts)]
            yield pa.concat_arrays(done)
            del done
            # Arrow keeps what it has freed; over many batches that is more than the table.
            pa.default_memory_pool().release_unused()

    return df.withColumn(name, run(whole_text(text)))


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def with_digests(encoded: DataFrame, name: str = "pieces") -> DataFrame:
    """``doc_id, n_tokens`` and the digests of the ids (decimal, one space apart) and of the decoded text."""
    ids = F.col(f"{name}.ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.col(f"{name}.decoded"), 256).alias("decoded_sha256"))


def piece_digest_report(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document's number of ids and the digests of its ids and of the text they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_digests(encode_and_decode(docs, model_path or default_model_path()))
