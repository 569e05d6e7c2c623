"""Text quality from a factorisation machine over hashed words and structure statistics.

The machine adds to a linear model a weight for every pair of features, the
product of two short vectors.  All pairs together cost no more than the
features themselves, because the sum over pairs is half of
(sum of v x) squared less the sum of (v x) squared.

Fitted with ``pyspark.ml`` on a bounded sample per label (``PER_LABEL``);
every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .hashing import text_slices, word_hashes
from .samples import fold, sample_by_label
from .words import pass_long_texts, whole_text

PER_LABEL = 2000
WORD_BITS = 12
FACTORS = 4
THRESHOLD = 0.7
STATISTICS = ["upper", "lower", "digits", "gaps", "lines", "stops", "symbols", "beyond_ascii", "word_length",
              "repeated_words", "log_words", "log_chars", "stated_length"]
SIZE = (1 << WORD_BITS) + len(STATISTICS)
_CLASSES = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".,;:'?-"]):
    _CLASSES[list(_bytes)] = _kind + 1
_CLASSES[128:] = 7


def features(texts: pa.StringArray, stated: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse rows ``(starts, columns, values)`` of some texts at a time; ``starts`` has one more entry than texts.

    Word buckets hold a text's counts scaled to length 1; the statistics lie
    between 0 and 1.  ``stated`` is the length a document's record gives (-1: none).
    """
    for first, end, data, offsets in text_slices(texts):
        n = end - first
        words, bounds = word_hashes(data, offsets)
        n_words, n_bytes = np.diff(bounds), np.diff(offsets)
        keys, counts = np.unique((np.repeat(np.arange(n), n_words) << WORD_BITS)
                                 + (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
        rows = keys >> WORD_BITS
        length = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, n))
        kinds = np.bincount(np.repeat(np.arange(n), n_bytes) * 8 + _CLASSES[data], minlength=8 * n).reshape(n, 8)
        share = kinds / np.maximum(n_bytes, 1)[:, None]
        given = stated[first:end]
        chars = n_bytes - np.bincount(np.repeat(np.arange(n), n_bytes), (data & 0xC0) == 0x80, n)
        statistics = np.column_stack([
            share[:, 1], share[:, 2], share[:, 3], share[:, 4], np.minimum(1, 20 * share[:, 5]),
            np.minimum(1, 5 * share[:, 6]), np.minimum(1, 5 * share[:, 0]), share[:, 7],
            np.minimum(1, (n_bytes - kinds[:, 4] - kinds[:, 5]) / np.maximum(n_words, 1) / 20),
            1 - np.bincount(rows, minlength=n) / np.maximum(n_words, 1), np.minimum(1, np.log1p(n_words) / 12),
            np.minimum(1, np.log1p(n_bytes) / 15), (given >= 0) & (given == chars)])
        width = len(STATISTICS)
        starts = np.searchsorted(rows, np.arange(n + 1)) + width * np.arange(n + 1)
        columns, values = np.empty(starts[-1], np.int64), np.empty(starts[-1])
        at = np.arange(len(rows)) + width * rows
        columns[at], values[at] = keys & ((1 << WORD_BITS) - 1), counts / length[rows]
        tail = (starts[1:, None] - width + np.arange(width)).ravel()
        columns[tail], values[tail] = np.tile(np.arange(SIZE - width, SIZE), n), statistics.ravel()
        yield starts, columns, values


def machine_output(starts: np.ndarray, columns: np.ndarray, values: np.ndarray, intercept: float,
                   linear: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Log-odds of each sparse row, in time linear in its features."""
    parts = factors[columns] * values[:, None]
    sums = np.add.reduceat(parts, starts[:-1])
    pairs = (sums**2 - np.add.reduceat(parts**2, starts[:-1])).sum(axis=1) / 2
    return intercept + np.add.reduceat(linear[columns] * values, starts[:-1]) + pairs


def _stated(lengths: pa.Array) -> np.ndarray:
    return lengths.fill_null(-1).to_numpy(zero_copy_only=False)


@F.udf(VectorUDT())
def _vector(columns: list[int], values: list[float]):
    return Vectors.sparse(SIZE, [(c, v) for c, v in zip(columns, values) if v])


@F.arrow_udf(T.StructType([T.StructField("columns", T.ArrayType(T.LongType())),
                           T.StructField("values", T.ArrayType(T.DoubleType()))]))
def _sparse_arrays(texts: pa.Array, lengths: pa.Array) -> pa.Array:
    columns, values = [], []
    for starts, c, v in features(texts, _stated(lengths)):
        columns += np.split(c, starts[1:-1])
        values += np.split(v, starts[1:-1])
    return pa.StructArray.from_arrays([pa.array(columns, pa.list_(pa.int64())), pa.array(values, pa.list_(
        pa.float64()))], ["columns", "values"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL):
    """Factorisation machine for ``labels.quality`` from ``doc_id, text, n_chars``; None without both labels.

    The features are made in many tasks but lie in one sorted partition for the
    fit, since sums over several would differ in their last digits from run to run.
    """
    pass_long_texts(docs.sparkSession)
    chosen = sample_by_label(labels.where(F.col("quality").isin(0, 1)), "quality", per_label)
    # Two labels of per_label ids each at most, so they can go to every task.
    found = _sparse_arrays(whole_text("text"), F.col("n_chars").cast("long"))
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    rows = (docs.join(F.broadcast(chosen), "doc_id").repartition(tasks)
            .select("doc_id", F.xxhash64("text", "n_chars").alias("content"), F.col("quality").cast("double").alias("label"),
                    found.alias("x"))
            .repartition(1).sortWithinPartitions("doc_id", "content", "label")
            # After the exchange: two Python functions in one task would each take a worker process.
            .select("doc_id", "content", "label", _vector("x.columns", "x.values").alias("features")).persist())
    model = None
    if rows.select("label").distinct().count() == 2:
        model = FMClassifier(factorSize=FACTORS, maxIter=80, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=7).fit(rows)
    rows.unpersist()
    return model


def quality_score(text: Column, stated_length: Column, model) -> Column:
    """Chance from 0 to 1 that a text is good; 0.5 for all texts without a model.  NULL counts as an empty text."""
    intercept, linear, factors = 0.0, np.zeros(SIZE), np.zeros((SIZE, 1))
    if model is not None:
        intercept, linear, factors = model.intercept, model.linear.toArray(), model.factors.toArray()

    @F.arrow_udf("double")
    def run(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        odds = [machine_output(*rows, intercept, linear, factors) for rows in features(texts, _stated(lengths))]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *odds]), -500, 500))))

    return run(whole_text(text), stated_length.cast("long"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 4) != 2)
    score = quality_score(F.col("text"), F.col("n_chars"), fit_quality(docs, labels))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
