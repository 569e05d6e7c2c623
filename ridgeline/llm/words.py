"""Column expressions for words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def size_in_bytes(size: str) -> int:
    """Bytes of a size as Spark's settings state it, such as ``64m``, ``1gb`` or ``2048``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def pass_long_texts(spark: SparkSession) -> None:
    """Have the session hand rows to Python at most ``ROWS_PER_BATCH`` and some ``BYTES_PER_BATCH`` at a time.

    Spark's usual batch of 10,000 rows or 64 MB suits short rows; of whole documents
    it takes tens of megabytes, several times over, in each task.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_PER_BATCH:
        spark.conf.set(setting, ROWS_PER_BATCH)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if size_in_bytes(spark.conf.get(setting)) > BYTES_PER_BATCH:
        spark.conf.set(setting, BYTES_PER_BATCH)


def whole_text(text: str | Column) -> Column:
    """The text itself, an empty one for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def words_of(text: Column) -> Column:
    """Array of the text's words, in order; empty for a text without words."""
    return F.array_remove(F.split(text, GAP), "")


def word_count(text: Column) -> Column:
    """Number of words: the parts between gaps, less an empty first and last one."""
    first = F.left(text, F.lit(1)).isin(*WHITE_SPACE)
    last = F.right(text, F.lit(1)).isin("", *WHITE_SPACE)
    return F.size(F.split(text, GAP)) - first.cast("int") - last.cast("int")
