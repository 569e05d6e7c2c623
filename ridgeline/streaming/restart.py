"""Stopping and resuming the running tag count from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import tags
from .sources import stream_table


def run_tag_count_once(spark: SparkSession, source_root: str, work: str) -> DataFrame:
    """Consume whatever has landed in the ``posts`` table folder, then stop.

    Run it again after more files land: the checkpoint under ``work`` holds
    both the source offsets (which files were read) and the per-tag state, so
    the second run counts only the new files and adds them to the old totals.
    The counts returned are read from the checkpointed state itself.
    """
    query = tags.start_running_tag_count(stream_table(spark, source_root, "posts"), f"{work}/checkpoint",
                                         f"{work}/state", available_now=True)
    query.awaitTermination()
    return tags.read_tag_counts_from_checkpoint(spark, f"{work}/checkpoint")
