"""Word counts over text files landing in a folder, per landing interval.

A batch is the set of files whose landing time falls in one epoch-aligned
interval (3 seconds by default).  Live, a processing-time trigger of the same
length makes each micro-batch one interval; when a folder is replayed, one
micro-batch may hold many intervals, so every output row carries its
``batch_start`` and counts never mix intervals.  Counts do not carry over
between intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.tokens import space_tokens
from ..operators.text import counted_words_by_length
from ..session import session_settings
from .sources import batch_start, read_batches, start_fan_out, stream_files

COUNTS_SCHEMA = "batch_start timestamp, word string, n bigint"
LENGTHS_SCHEMA = "batch_start timestamp, length int, words array<string>"
# A micro-batch's files are listed and planned on the driver, so their number is bounded.
FILES_A_BATCH = 100_000


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for folders of many small files: a few tasks a core list them, and a task reads some hundreds.

    Spark's defaults are a task for each file listed, up to 10,000, and one for every 32 files read.
    """
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
            "spark.sql.files.openCostInBytes": "256k"}


def tokenized(lines: DataFrame, seconds: int = 3, ts: str = "landed_at") -> DataFrame:
    """(batch_start, word) rows: each line cut at every single space, empty tokens kept."""
    return lines.select(batch_start(ts, seconds).alias("batch_start"),
                        F.explode(space_tokens("line")).alias("word"))


def batch_word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def start_landing_word_counts(spark: SparkSession, folder: str, checkpoint: str, counts_out: str,
                              lengths_out: str | None = None, seconds: int = 3,
                              available_now: bool = False, files_a_batch: int = FILES_A_BATCH) -> StreamingQuery:
    """Start the per-interval word count (and optionally words-by-length) stream
    over text files landing in ``folder``."""
    return start_interval_word_counts(stream_files(spark, folder, files_a_batch), "landed_at", checkpoint, counts_out,
                                      lengths_out, seconds, available_now)


def start_interval_word_counts(lines: DataFrame, ts: str, checkpoint: str, counts_out: str,
                               lengths_out: str | None = None, seconds: int = 3,
                               available_now: bool = False) -> StreamingQuery:
    """Per-interval word counts of any line stream with (line, ``ts``) columns.

    One read of the source feeds both outputs: each micro-batch's words are
    counted, the counts persisted, written to every output, then released.  Writes are per batch id and
    replace a retried batch, so the outputs are exactly-once.
    """
    outputs = {counts_out: lambda counts: counts}
    if lengths_out:
        outputs[lengths_out] = lambda counts: counted_words_by_length(counts, ("batch_start",))
    return start_fan_out(tokenized(lines, seconds, ts), outputs, checkpoint, available_now, f"{seconds} seconds",
                         batch_word_counts)


def read_word_counts(spark: SparkSession, counts_out: str) -> DataFrame:
    """Per (batch_start, word) counts, adding up an interval split over micro-batches."""
    rows = read_batches(spark, counts_out, COUNTS_SCHEMA)
    return rows.groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def read_words_by_length(spark: SparkSession, lengths_out: str) -> DataFrame:
    rows = read_batches(spark, lengths_out, LENGTHS_SCHEMA)
    return rows.groupBy("batch_start", "length").agg(
        F.array_sort(F.flatten(F.collect_list("words"))).alias("words"))


def landing_word_counts(spark: SparkSession, folder: str, work: str, seconds: int = 3,
                        with_lengths: bool = False, files_a_batch: int = FILES_A_BATCH) -> tuple[DataFrame, DataFrame | None]:
    """Replay a landed folder to completion and return the published outputs."""
    counts_out, lengths_out = f"{work}/counts", (f"{work}/lengths" if with_lengths else None)
    with session_settings(spark, small_file_settings(spark)):
        query = start_landing_word_counts(spark, folder, f"{work}/checkpoint", counts_out, lengths_out, seconds,
                                          available_now=True, files_a_batch=files_a_batch)
        query.awaitTermination()
    counts = read_word_counts(spark, counts_out)
    lengths = read_words_by_length(spark, lengths_out) if lengths_out else None
    return counts, lengths
