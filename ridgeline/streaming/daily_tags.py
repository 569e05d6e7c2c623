"""Tag counts by the day a post was written, each post counted once.

Posts arrive late, repeatedly and in any order, and the delivery with the
smallest sequence number counts.  Two queries share the work:

1. A state remembers for each post id the delivery that counts so far.  When an
   earlier one turns up, it takes the old tags back and counts the new ones.
   Both go to a table of changes, which is written exactly once.  Ids are dealt
   into ``GROUPS`` states, since a call for every single post takes far longer
   than the work on it.
2. One state per day and tag adds the changes up.

Both resume from their checkpoints, and any cut into batches ends in the same counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from ..functions.parse import utc_date
from .sources import write_batch
from .tags import tags_of, written_posts

CHANGES_SCHEMA = "day int, tags string, change int"
STATE_SCHEMA = "ids array<long>, seqs array<long>, days array<int>, tags array<string>"
GROUPS = 1 << 14


def counted_deliveries(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counts that new deliveries of a group of posts make."""
    best = {post: rest for post, *rest in zip(*state.get)} if state.exists else {}
    old = {}
    for frame in frames:
        for post, *delivery in zip(*(frame[name].tolist() for name in ("id", "seq", "day", "tags"))):
            known = best.get(post)
            if known is None or delivery[0] < known[0]:
                old.setdefault(post, known)
                best[post] = delivery
    if old:
        state.update(tuple(map(list, zip(*((post, *delivery) for post, delivery in best.items())))))
        changes = [(*best[post][1:], 1) for post in old] + [(*known[1:], -1) for known in old.values() if known]
        if changes := [c for c in changes if c[1]]:
            yield pd.DataFrame(changes, columns=["day", "tags", "change"])


def start_counted_posts(posts_stream: DataFrame, work: str, available_now: bool = False,
                        interval: str = "10 seconds") -> StreamingQuery:
    """Write the changes that each batch of deliveries makes to ``work/changes``."""
    # No tag holds a line feed, so it can separate them.
    posts = written_posts(posts_stream).where(F.col("text").isNotNull()).select(
        "id", "seq", F.unix_date(utc_date("created_at")).alias("day"), F.array_join(tags_of("text"), "\n").alias("tags"))
    changes = posts.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).groupBy("group").applyInPandasWithState(
        counted_deliveries, CHANGES_SCHEMA, STATE_SCHEMA, "append", "NoTimeout")
    writer = changes.writeStream.format("parquet").option("path", f"{work}/changes").option(
        "checkpointLocation", f"{work}/posts-checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def start_daily_counts(spark: SparkSession, work: str, available_now: bool = False,
                       interval: str = "10 seconds") -> StreamingQuery:
    """Add up the changes per day and tag; every batch publishes the counts it changed under ``work/counts``."""
    changes = spark.readStream.schema(CHANGES_SCHEMA).parquet(f"{work}/changes")
    counts = (changes.select(F.date_from_unix_date("day").alias("day"), F.explode(F.split("tags", "\n")).alias("tag"),
                             "change").groupBy("day", "tag").agg(F.sum("change").alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/counts", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", f"{work}/counts-checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def count_available(posts_stream: DataFrame, work: str) -> DataFrame:
    """Take in all deliveries there are, then return ``day, tag, n`` from the checkpointed counts.

    Run it again with the same ``work`` folder after more posts have landed.
    """
    spark = posts_stream.sparkSession
    start_counted_posts(posts_stream, work, available_now=True).awaitTermination()
    start_daily_counts(spark, work, available_now=True).awaitTermination()
    state = spark.read.format("statestore").load(f"{work}/counts-checkpoint")
    return state.select("key.day", "key.tag", F.col("value.sum").alias("n")).where("n > 0")
