"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs; every bucket of them becomes one file with a
sorted array of hashes and an array of counts, stored in a folder that all
machines can open.  Scoring tasks map these files into memory, so the machines
share one copy and read only the pages they need.

Tokens are words, A-Z as a-z, and an end after each text.  Words are told apart
by 64-bit hashes, pairs by 64-bit hashes of both words' hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .hashing import mix, text_slices, word_hashes
from .samples import fold
from .words import whole_text

#: Buckets follow the amount of text, so that each fits a task however much there is.
MIN_BUCKETS = 64
BUCKET_BYTES = 32 << 20
#: Tokens counted in a task before their sums are passed on.
BATCH_TOKENS = 2_000_000
SLICE_BYTES = 2 << 20
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
WORDS, PAIRS, SIDES = "words", "pairs", "sides"
#: What is kept of a word in pairs: tokens that follow it, distinct followers seen once, twice, more; distinct words before it.
SIDE_COLUMNS = 5


def token_stream(texts: pa.StringArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``first row, end row, tokens, tokens before them, text number`` of some texts at a time."""
    for first, end, data, offsets in text_slices(texts, SLICE_BYTES):
        words, bounds = word_hashes(data, offsets)
        tokens = np.insert(words, bounds[1:], END)
        starts = bounds[:-1] + np.arange(end - first)
        before = np.concatenate([[START], tokens[:-1]])
        before[starts] = START
        yield first, end, tokens, before, np.repeat(np.arange(end - first), np.diff(bounds) + 1)


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their rows of ``counts`` and a place of each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts), order[starts]


def by_bucket(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Places of the keys of each bucket, in the order of the keys."""
    bucket = (mix(keys) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _packed(values: np.ndarray) -> bytes:
    """Bytes of an array, compressed as a whole: frequent words recur too far apart for Spark's own small blocks."""
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def _dealt(kind: str, keys: np.ndarray, words: np.ndarray, counts: np.ndarray, buckets: int) -> list[tuple]:
    """Rows ``(kind, bucket, words, counts)``, one for each bucket that has any keys.

    ``words`` has a row for each word of a key: one, or two for pairs.
    """
    return [(kind, b, _packed(words[:, at]), _packed(_narrow(counts[at])))
            for b, at in enumerate(by_bucket(keys, buckets)) if len(at)]


_DEALT = "kind string, bucket int, words binary, counts binary"


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, summed over about ``BATCH_TOKENS`` tokens."""
    def flush() -> pa.RecordBatch:
        tokens, before = map(np.concatenate, zip(*held))
        held.clear()
        words, times = np.unique(tokens, return_counts=True)
        keys, at, pair_times = np.unique(pair_keys(before, tokens), return_index=True, return_counts=True)
        # Pairs with the same first word side by side take little room once compressed.
        order = np.argsort(before[at], kind="stable")
        pairs = np.stack([before[at], tokens[at]])[:, order]
        rows = _dealt(WORDS, words, words[None], times, buckets)
        rows += _dealt(PAIRS, keys[order], pairs, pair_times[order], buckets)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows), [pa.string(), pa.int32(), pa.binary(), pa.binary()])], ["kind", "bucket", "words", "counts"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for _, _, tokens, before, _ in token_stream(batch["text"]):
            held.append((tokens, before))
            size += len(tokens)
            if size >= BATCH_TOKENS:
                yield flush()
                size = 0
    if size:
        yield flush()


def _merge(group: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a bucket in order, their words (a row for each word of a key) and their counts."""
    words, counts = [], []
    for named, times in zip(group["words"].map(_unpacked), group["counts"].map(_unpacked)):
        words.append(np.frombuffer(named, np.uint64).reshape(2 if kind == PAIRS else 1, -1))
        n = words[-1].shape[1] * (SIDE_COLUMNS if kind == SIDES else 1)
        counts.append(np.frombuffer(times, f"u{len(times) // n}").astype(np.int64).reshape(words[-1].shape[1], -1))
    all_words = np.concatenate(words, axis=1)
    keys, sums, at = summed(pair_keys(*all_words) if kind == PAIRS else all_words[0], np.concatenate(counts))
    return keys, all_words[:, at], sums


def _path(folder: str, kind: str, bucket: int) -> str:
    return os.path.join(folder, f"{kind}-{bucket}")


def _store(path: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Write a bucket: its number of keys, the bytes of a count, keys, counts.  A repeated attempt replaces the file."""
    counts = _narrow(counts)
    part = f"{path}.{uuid4().hex}"
    with open(part, "wb") as file:
        for values in (np.array([len(keys), counts.itemsize]), keys, counts):
            file.write(np.ascontiguousarray(values).data)
    os.replace(part, path)


def _mapped(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a bucket, read from the file as they are looked at."""
    if not os.path.exists(path):
        return np.empty(0, np.uint64), np.empty((0, 1), np.int64)
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    n, width = data[:16].view(np.int64).tolist()
    return data[16:16 + 8 * n].view(np.uint64), data[16 + 8 * n:].view(f"u{width}").reshape(n, -1)


def _times_seen(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _discounts(times: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and above from the numbers of keys seen once to four times."""
    once, twice, thrice, more = times
    if not (once and twice and thrice):
        return np.array([0, 0.5, 0.75, 0.75])
    y = once / (once + 2 * twice)
    found = [1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * more / thrice]
    return np.array([0, *(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found))])


class Model:
    """Totals of a counted model, small enough for every task, and the folder with its arrays."""

    def __init__(self, folder: str, buckets: int, totals: dict[str, dict]):
        self.folder, self.buckets = folder, buckets
        words, sides = totals.get(WORDS, {}), totals.get(SIDES, {})
        self.train_tokens, self.distinct = words.get("total", 0), words.get("n", 0)
        self.pair_discounts = _discounts(totals.get(PAIRS, {}).get("times", [0] * 4))
        self.side_discounts = _discounts(sides.get("times", [0] * 4))
        self.distinct_pairs = max(sides.get("total", 0), 1)
        times, words_before = sides.get("times", [0] * 4), sides.get("n", 0)
        spared = self.side_discounts @ [0, times[0], times[1], max(0, words_before - times[0] - times[1])]
        self.unseen = (spared / self.distinct_pairs if words_before else 1.0) / (self.distinct + 1)
        self.files: dict[tuple, tuple] = {}

    def look_up(self, kind: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """Counts of sorted distinct keys, zero for those that were not seen in training."""
        out = np.zeros((len(keys), width), np.int64)
        for b, at in enumerate(by_bucket(keys, self.buckets)):
            if not len(at):
                continue
            if (kind, b) not in self.files:
                self.files[kind, b] = _mapped(_path(self.folder, kind, b))
            known, counts = self.files[kind, b]
            if len(known):
                place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                out[at] = np.where((known[place] == keys[at])[:, None], counts[place], 0)
        return out

    def score(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token whether training had it, its base score and its log10 probability after the one before."""
        words, of = np.unique(tokens, return_inverse=True)
        count = self.look_up(WORDS, words)[:, 0]
        base = np.log10((count + 0.5) / (self.train_tokens + 0.5 * (self.distinct + 1)))
        pairs, at, pair_of = np.unique(pair_keys(before, tokens), return_index=True, return_inverse=True)
        seen = self.look_up(PAIRS, pairs)[:, 0]
        halves = np.unique(np.concatenate([before[at], tokens[at]]))
        sides = self.look_up(SIDES, halves, SIDE_COLUMNS)
        first = sides[np.searchsorted(halves, before[at])]
        preceding = sides[np.searchsorted(halves, tokens[at]), 4]
        lower = np.maximum(preceding - self.side_discounts[np.minimum(preceding, 3)],
                           0) / self.distinct_pairs + self.unseen
        total = np.maximum(first[:, 0], 1)
        left_over = np.where(first[:, 0] > 0, first[:, 1:4] @ self.pair_discounts[1:] / total, 1.0)
        chance = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3)], 0) / total + left_over * lower
        return (count > 0)[of], base[of], np.log10(chance)[pair_of]


def shared_folder(spark: SparkSession) -> str:
    """A new folder under the checkpoint root, which has to be a mounted one for this operator."""
    path = scratch_path(spark, "ngram-model")
    path = path.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError("the model's arrays are mapped into memory: pass a folder that every machine has mounted")
    os.makedirs(path)
    return path


def count_model(docs: DataFrame, folder: str | None = None) -> Model:
    """Count the texts of ``docs`` and store the model's arrays in ``folder``."""
    folder = folder or shared_folder(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // BUCKET_BYTES)

    def store(group: pd.DataFrame) -> pd.DataFrame:
        """Keep one bucket of words or pairs; pairs also give what is known of their two words."""
        kind, bucket = group["kind"].iloc[0], int(group["bucket"].iloc[0])
        keys, words, counts = _merge(group, kind)
        _store(_path(folder, kind, bucket), keys, counts)
        measured = counts[:, 4][counts[:, 4] > 0] if kind == SIDES else counts[:, 0]
        rows = [(kind, -1, b"", b"", len(measured), int(measured.sum()), _times_seen(measured))]
        if kind == PAIRS:
            seen = counts[:, 0]
            sides = np.zeros((2, len(seen), SIDE_COLUMNS), np.int64)
            sides[0, :, :4] = np.column_stack([seen, seen == 1, seen == 2, seen > 2])
            sides[1, :, 4] = 1
            named, both, _ = summed(words.ravel(), sides.reshape(-1, SIDE_COLUMNS))
            rows += [(*row, 0, 0, [0] * 4) for row in _dealt(SIDES, named, named[None], both, buckets)]
        return pd.DataFrame(rows, columns=["kind", "bucket", "words", "counts", "n", "total", "times"])

    schema = f"{_DEALT}, n long, total long, times array<long>"
    counted = materialize(docs.select(whole_text("text").alias("text")).mapInArrow(lambda b: _count(b, buckets), _DEALT)
                          .groupBy("kind", "bucket").applyInPandas(store, schema), "ngram-counts")
    sides = materialize(counted.where("bucket >= 0").select("kind", "bucket", "words", "counts")
                        .groupBy("kind", "bucket").applyInPandas(store, schema), "ngram-sides")
    totals = (counted.where("bucket < 0").unionByName(sides).groupBy("kind")
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                   *[F.sum(F.get("times", F.lit(i))).alias(f"t{i}") for i in range(4)]).collect())
    return Model(folder, buckets, {r.kind: {"n": r.n, "total": r.total, "times": [r[f"t{i}"] for i in range(4)]}
                          for r in totals})


def score_texts(df: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row; scores are log10 probabilities of whole texts.

    NULL and empty texts consist of an end only.  With a model of no texts all words are equally unknown.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, tokens, before, row in token_stream(batch["text"]):
                known, base, score = model.score(tokens, before)
                sums = [np.bincount(row, v, end - first) for v in (known, base, score)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(np.bincount(row, minlength=end - first)),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return df.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document; a fifth of the documents is held out from counting."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = count_model(docs.where(fold("doc_id", 5) != 1))
    return score_texts(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
