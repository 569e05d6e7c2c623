"""Bounded training samples of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A row's fold from the CRC-32 of its id written as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_by_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id`` and label of at most ``per_label`` documents of each label, picked by a hash of the id."""
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    return (rows.select("doc_id", label).dropna().distinct().withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= per_label).drop("place"))
