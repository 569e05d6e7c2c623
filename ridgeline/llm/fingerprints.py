"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

A sketch is a sorted ``array<bigint>`` of at most ``SKETCH_SIZE`` hashes.  The
sketch of several parts together is the k smallest of their sketches' hashes,
so sketches merge; from two of them follow estimates of resemblance and
containment, and from one the number of distinct shingles.  Everything is
built-in column expressions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import whole_text, words_of

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def sketch(words: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of an array of words; fewer than five words count as one shingle, no words as none."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(F.size(words) > 0, smallest(F.array_distinct(hashes), k)).otherwise(
        F.array().cast("array<bigint>"))


def merged(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts taken together."""
    return smallest(F.array_union(one, other), k)


def resemblance(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated shared share of all distinct shingles; 1 for two empty sketches."""
    both = merged(one, other, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(one, other)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(one: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(one, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(one) < k, F.size(one).cast("double")).otherwise((k - 1) / reach)


def containment(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first part's shingles that the second has; 1 for an empty first part."""
    shared = resemblance(one, other, k) * distinct_shingles(merged(one, other, k), k)
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(one, k)))


def merge_groups(df: DataFrame, keys: list[str], column: str = "sketch", k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of rows; each task passes on the k smallest hashes of a group at most."""
    hashes = df.select(*keys, F.explode(column).alias("hash")).distinct()
    ranked = hashes.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(
        F.col("place") <= k)
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(column))


def as_text(one: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(one, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _stretch(doc_id: Column, splitters: list[int]) -> Column:
    """How many splitters are not above the id, found in two short steps."""
    step = max(1, isqrt(len(splitters)))
    parts = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    heads = F.lit([p[0] for p in parts]).cast("array<bigint>")
    part = F.greatest(F.size(F.filter(heads, lambda s: s <= doc_id)), F.lit(1))
    inside = F.element_at(F.array(*[F.lit(p).cast("array<bigint>") for p in parts]), part)
    return (part - 1) * step + F.size(F.filter(inside, lambda s: s <= doc_id))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next higher ``doc_id`` (after the last: of the first).

    Ids are cut into stretches at ids that exist.  Each stretch also gets the
    first document of the one after it, so that it can be worked on alone.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, cuts = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", F.lit([i / n for i in range(1, n + 1)]), F.lit(100 * n))).first()
    splitters = sorted({c for c in cuts or [] if c > first}) or [first or 0]
    at = _stretch(F.col("doc_id"), splitters)
    places = F.array_compact(F.array(
        F.struct(at.alias("stretch"), F.lit(False).alias("guest")),
        F.when(F.lit(splitters).cast("array<bigint>").getItem(F.greatest(at - 1, F.lit(0))) == F.col("doc_id"),
               F.struct((at - 1).alias("stretch"), F.lit(True).alias("guest"))),
        F.when(F.col("doc_id") == F.lit(first),
               F.struct(F.lit(len(splitters)).alias("stretch"), F.lit(True).alias("guest")))))
    in_order = Window.partitionBy("stretch").orderBy("guest", "doc_id", "text")
    return (docs.select("*", F.inline(places)).withColumns(
        {"next_text": F.lead("text").over(in_order), "place": F.row_number().over(in_order)}))


def edited_fingerprints(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its second half overwritten by the next document.

    Rows with one id follow each other in the order of their texts.  A NULL text is an empty one; two texts without words are alike.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    sketched = (with_next_text(docs)
                .select("doc_id", "stretch", "guest", "place", F.length("text").cast("long").alias("n_chars"),
                        words_of(F.col("text")).alias("words"), F.coalesce(edited, F.lit("")).alias("edited"))
                .withColumn("edited_words", words_of(F.col("edited")))
                .select("doc_id", "stretch", "guest", "place", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        sketch(F.col("words")).alias("own"), sketch(F.col("edited_words")).alias("changed")))
    following = F.lead("own").over(Window.partitionBy("stretch").orderBy("place"))
    return (sketched.withColumn("following", following).where(~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("changed")).alias("edited_fingerprint"),
                    resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                    resemblance(F.col("own"), F.col("following")).alias("near_next"),
                    distinct_shingles(F.col("own")).alias("distinct_shingles")))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, next to that of its edited text."""
    return edited_fingerprints(read_table(spark, root, "documents"))
