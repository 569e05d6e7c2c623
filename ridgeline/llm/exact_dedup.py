"""Exact deduplication by sorting normalised texts until equal ones lie side by side.

Two texts are equal when they match after all ASCII white space is deleted.
Sampled splitters range-partition the normalised texts, an external sort puts
equal ones next to each other, and neighbours are compared in full.

Splitters compare a short head of the text, its digest and a part number taken
from the document id.  They stay small however long the texts are, and a text
copied into a third of all rows is spread over ``parts`` stretches of the
order instead of filling one task.  What a stretch found (a few numbers) is
then combined per digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .words import whole_text, without_white_space

HEAD_CHARS = 32


def equal_texts(df: DataFrame, doc_id: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """One row per input row, with the row that stays for its text.

    Of equal texts the row with the most characters in its original text
    stays, then the one with the smallest id.  NULL texts, empty texts and
    texts of white space only are all equal.  Rows repeated with the same id
    stay or go together (``kept`` is true for each of them).  An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` (of the
    normalised text).
    """
    spark = df.sparkSession
    parts = parts or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    normal = without_white_space(whole_text(text))
    keyed = (df.select(F.col(doc_id).alias("doc_id"), F.length(whole_text(text)).alias("n_chars"),
                       normal.alias("normal"))
             .withColumns({"head": F.left("normal", F.lit(HEAD_CHARS)), "digest": F.sha2("normal", 256),
                           "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts))}))
    # The range partitioning also serves the window, so the texts move once.
    equal = Window.partitionBy("head", "digest", "normal", "part")
    best_first = equal.orderBy(F.desc("n_chars"), "doc_id")
    compared = (keyed.repartitionByRange("head", "digest", "part")
                .select("doc_id", "digest", "n_chars", F.row_number().over(best_first).alias("place"),
                        F.count(F.lit(1)).over(equal).alias("copies")))
    rows = materialize(compared, "equal-texts")
    groups = (rows.where(F.col("place") == 1).groupBy("digest")
              .agg(F.min(F.struct(-F.col("n_chars"), F.col("doc_id"))).alias("best"),
                   F.sum("copies").alias("group_size")))
    # Stored, so that Spark sees its size and can split the rows of a text with very many copies.
    groups = materialize(groups, "text-groups")
    return (rows.join(groups, "digest")
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def exact_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return equal_texts(read_table(spark, root, "documents"))


#: The same report as DuckDB SQL over ``documents``.
EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
           FROM documents),
g AS (SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
             count(*) OVER (PARTITION BY text_sha256) AS group_size FROM d)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
