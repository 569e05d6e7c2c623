"""Remove text that occurs more than once, found with a difference cover.

A string of ``LENGTH`` bytes is repeated when it also starts somewhere else.
Only positions whose offset modulo ``PERIOD`` lies in ``COVER`` are looked at
first.  Every difference modulo ``PERIOD`` occurs between two members of the
cover, so two equal strings, however they are aligned, hold a pair of sampled
positions at the same distance from their starts, less than ``PERIOD`` in.

1. Name every sampled position by the ``SHORT`` bytes that follow and sort the
   names; where no two neighbours are equal, nothing near is repeated.
2. Name the remaining sampled positions again by ``LONG`` bytes.  Where such
   a name is repeated, so are all ``PERIOD`` strings that begin from there on.
3. Name the undecided positions by their own ``LENGTH`` bytes, together with
   the first occurrence of what step 2 found, and sort once more.

Names are 63-bit hashes.  Texts are packed into blocks, which stay where they
are: only names travel, each once per block, and one mark per name comes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_database
from ..sources.tables import read_table
from .hashing import running_hash, text_slices, window_hash
from .words import whole_text

LENGTH = 200
PERIOD = 133
SHORT = LENGTH - PERIOD + 1
LONG = LENGTH + PERIOD - 1
BLOCK_BYTES = 2 << 20
MIN_BUCKET_BITS = 8
_BYTES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def perfect_cover(prime: int = 11) -> np.ndarray:
    """``prime + 1`` residues whose differences are all residues modulo prime**2 + prime + 1, each once.

    They are the zeros of a linear recurrence of order three over the integers modulo ``prime``.
    """
    period = prime * prime + prime + 1
    for a in range(prime):
        for b in range(1, prime):
            for c in range(1, prime):
                row, zeros = [0, 0, 1], []
                for i in range(period):
                    zeros += [i] * (row[0] == 0)
                    row = [*row[1:], (a * row[2] + b * row[1] + c * row[0]) % prime]
                if len(zeros) == prime + 1 and len({(x - y) % period for x in zeros for y in zeros}) == period:
                    return np.array(zeros)
    raise ValueError("no cover found")


COVER = np.isin(np.arange(PERIOD), perfect_cover())


def spread(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges ``starts`` to ``ends`` (exclusive)."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(steps[:n]) > 0


class Names:
    """Distinct names of some positions of a block, in order, and the marks that come back for them."""

    def __init__(self, sums: np.ndarray, positions: np.ndarray, length: int):
        self.positions = positions
        hashes = window_hash(sums, positions, positions + length) >> np.uint64(1)
        self.names, self.first, self.of, counts = np.unique(hashes, return_index=True, return_inverse=True,
                                                            return_counts=True)
        self.sent = self.names << np.uint64(1) | (counts > 1)

    def marks(self, returned: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each position whether its name is repeated, and whether it is the first one with it."""
        mark = np.frombuffer(b"".join(returned), np.uint8)
        is_first = np.zeros(len(self.positions), bool)
        is_first[self.first] = mark == 1
        return mark[self.of] > 0, is_first


class Block:
    """Texts side by side, and what the marks so far say about their repeated strings."""

    def __init__(self, data: bytes, bounds: list[int]):
        self.data, self.bounds = np.frombuffer(data, np.uint8), np.asarray(bounds, np.int64)
        self.sizes = np.diff(self.bounds)
        self.start = np.repeat(self.bounds[:-1], self.sizes)
        self.room = np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.data))
        self.sums = running_hash(self.data, _BYTES)

    def ask(self, answers: list[list[bytes]]) -> Names | np.ndarray:
        """The names to send next, or after three answers which positions start a repeated string."""
        offset = np.arange(len(self.data)) - self.start
        sampled = np.flatnonzero(COVER[offset % PERIOD] & (self.room >= SHORT))
        names = Names(self.sums, sampled, SHORT)
        if not answers:
            return names
        near = sampled[names.marks(answers[0])[0]]
        far = near[self.room[near] >= LONG]
        names = Names(self.sums, far, LONG)
        if len(answers) == 1:
            return names
        repeated, is_first = names.marks(answers[1])
        n = len(self.data)
        known = spread(n, far[repeated], far[repeated] + PERIOD)
        elsewhere = spread(n, far[repeated & ~is_first], far[repeated & ~is_first] + PERIOD)
        possible = spread(n, np.maximum(near - PERIOD + 1, self.start[near]), near + 1) & (self.room >= LENGTH)
        names = Names(self.sums, np.flatnonzero(possible & ~elsewhere), LENGTH)
        if len(answers) == 2:
            return names
        known[names.positions[names.marks(answers[2])[0]]] = True
        return known

    def without_repeats(self, answers: list[list[bytes]]) -> Iterator[tuple[int, int, int, str]]:
        """Per text: bytes, removed bytes, removed runs, digest of what is left."""
        starts = np.flatnonzero(self.ask(answers))
        removed = spread(len(self.data), starts, starts + LENGTH)
        opens = removed.copy()
        opens[1:] &= ~removed[:-1] | (self.start[1:] != self.start[:-1])
        for begin, end in zip(self.bounds[:-1], self.bounds[1:]):
            gone = removed[begin:end]
            yield (int(end - begin), int(gone.sum()), int(opens[begin:end].sum()),
                   hashlib.sha256(self.data[begin:end][~gone].tobytes()).hexdigest())


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Texts packed into blocks, stored by block number so that joins on it leave them in place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"], BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([batch["doc_id"][first:end].to_pylist()], pa.list_(pa.int64())),
                     pa.array([offsets], pa.list_(pa.int64())), pa.array([data.tobytes()], pa.binary())],
                    ["block", "ids", "bounds", "data"])
                number += 1

    spark = docs.sparkSession
    table = f"{work_database(spark)}.text_blocks_{uuid4().hex}"
    (docs.mapInArrow(run, "block long, ids array<long>, bounds array<long>, data binary")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(table))
    return spark.table(table)


def _blocks(batches: Iterator[pa.RecordBatch], rounds: int) -> Iterator[tuple[dict, Block, list]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch[name][i] for name in batch.schema.names}
            yield (row, Block(row["data"].as_py(), row["bounds"].as_py()),
                   [row[f"marks_{k}"].as_py() or [] for k in range(rounds)])


def _judge(rows: pd.DataFrame) -> pd.DataFrame:
    """Marks for one bucket of names: 0 for a name that occurs once, 1 for its first block, 2 for later ones."""
    rows = rows.sort_values("block")
    parts = [np.frombuffer(names, np.uint64) for names in rows["names"]]
    sent = np.concatenate(parts)
    order = np.argsort(sent >> np.uint64(1), kind="stable")
    name = sent[order] >> np.uint64(1)
    again = np.concatenate([[False], name[1:] == name[:-1]])
    twice = (sent[order] & np.uint64(1)).astype(bool) | np.concatenate([again[1:], [False]])
    marks = np.empty(len(sent), np.uint8)
    marks[order] = np.where(again, 2, twice)
    ends = np.cumsum([len(p) for p in parts])[:-1]
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                         "marks": [m.tobytes() for m in np.split(marks, ends)]})


def sort_names(blocks: DataFrame, rounds: int) -> DataFrame:
    """Send the names due after ``rounds`` answers and add the marks that come back as ``marks_<rounds>``."""
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(MIN_BUCKET_BITS, (2 * partitions).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, answers in _blocks(batches, rounds):
            sent = block.ask(answers).sent
            cuts = np.searchsorted(sent >> np.uint64(64 - bits), np.arange(1, 1 << bits))
            parts = {bucket: p.tobytes() for bucket, p in enumerate(np.split(sent, cuts)) if len(p)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"].as_py()] * len(parts), pa.int64()), pa.array(parts.keys(), pa.int32()),
                 pa.array(parts.values(), pa.binary())], ["block", "bucket", "names"])

    marked = (blocks.mapInArrow(send, "block long, bucket int, names binary").groupBy("bucket")
              .applyInPandas(_judge, "block long, bucket int, marks binary"))
    in_order = F.array_sort(F.collect_list(F.struct("bucket", "marks")))
    answers = marked.groupBy("block").agg(F.transform(in_order, lambda m: m["marks"]).alias(f"marks_{rounds}"))
    return blocks.join(materialize(answers, "name-marks").hint("shuffle_hash"), "block", "left")


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text once all repeated strings of ``LENGTH`` bytes are gone.

    A byte goes when any such string covers it, the first occurrence included;
    strings are judged on the input and never cross texts.  Copies within one
    text and overlapping ones count.  NULL is an empty text; a row repeated
    with the same text is a repetition like any other.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    blocks = pack_blocks(docs)
    for rounds in range(3):
        blocks = sort_names(blocks, rounds)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, answers in _blocks(batches, 3):
            columns = [pa.array(c) for c in zip(*block.without_repeats(answers))]
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"].as_py(), pa.int64()), *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return blocks.mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's repeated bytes and the digest of what is left without them."""
    return remove_repeats(read_table(spark, root, "documents"))
