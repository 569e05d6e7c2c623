"""Mix sources towards target weights with Efraimidis-Spirakis sampling.

Every document draws an exponential key, -ln(u) / weight, where the weight is
its quality; small keys come first, so better documents tend to be taken
earlier.  A source whose target is q times its size is taken floor(q) times in
full; the rest of its target is filled with the documents of smallest key, up
to the word budget.

The running word count behind the budget is built in two steps, since one
source may hold most rows: sums per slice of the key order, and a running sum
inside each slice.  Slices are even on the logarithm of the key: whatever the
weights, a unit of it holds at most 1/e of a source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .quality import fit_quality, quality_score
from .words import whole_text, word_count

MAX_EPOCHS = 3
SLICE_ROWS = 4096
WEIGHT_CYCLE = 3
LEAST_WEIGHT = 0.05


def quality_weight(docs: DataFrame, labels: DataFrame) -> Column:
    """Sampling weight from 0.05 to 1 for rows of ``docs``: the chance that a text is good, as ``labels.quality`` teaches.

    Without labels of both kinds all texts weigh the same.
    """
    model = fit_quality(docs.select("doc_id", "text", "n_chars"), labels)
    return F.greatest(F.lit(LEAST_WEIGHT), quality_score(F.col("text"), F.col("n_chars"), model))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from ``(source, source_size, rows)``, one row per source.

    Sources in code point order (NULL last) weigh 1, 2, 3, 1, 2, 3, ... and
    share the sum of all sizes.  A target stops at ``max_epochs`` times its
    source's size; what is over goes to the others by weight until none is
    above.  That is ``least(limit, level * weight)`` for one common level: with
    sources in order of limit / weight, the first whose share of what the
    earlier ones leave fits below its limit sets the level.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_room = everything.orderBy("room", "source_key")
    weighed = (sizes.withColumn("source_weight", (F.row_number().over(by_name) - 1) % WEIGHT_CYCLE + 1)
               .withColumn("most", F.col("source_size") * max_epochs)
               .withColumn("room", F.col("most") / F.col("source_weight")))
    spent = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("source_weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", (F.sum("source_size").over(everything) - spent) / weights)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return (levelled.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("source_weight")))
            .select("source_key", "source_size", "rows", "target"))


def mix_sources(df: DataFrame, size: Column, weight: Column, doc_id: str = "doc_id", source: str = "source",
                max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often each document is taken: ``doc_id, size, source_size, target, times, taken``.

    ``size`` is the document's number of words and ``weight`` its sampling
    weight (above 0).  The last document of a budget is taken when at least half of it
    fits, so a source misses its target by half a document at most.  Documents
    of size 0 are taken only with complete epochs and add nothing; NULL is a
    source of its own; the draw depends on id and seed alone, so reruns agree,
    and rows repeated with one id follow each other in the draw.
    """
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = materialize(
        df.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.cast("long").alias("size"),
                  (-F.log(uniform) / weight).alias("key"))
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "mix-keys")
    sizes = drawn.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"),
                                                      F.count(F.lit(1)).alias("rows"))
    targets = materialize(source_targets(sizes, max_epochs), "mix-targets")
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    placed = (drawn.join(targets, "source_key")
              .withColumns({"epochs": F.floor(ratio),
                            "slice": F.floor(F.log("key") * F.ceil(F.col("rows") / SLICE_ROWS))})
              .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    in_order = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed.groupBy("source_key", "slice").agg(F.sum("size").alias("words"))
              .select("source_key", "slice", F.coalesce(F.sum("words").over(in_order), F.lit(0)).alias("earlier")))
    in_slice = (Window.partitionBy("source_key", "slice").orderBy("key", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("earlier") + F.sum("size").over(in_slice) - F.col("size") / 2
    return (placed.join(slices, ["source_key", "slice"])
            .withColumn("times", (F.col("epochs") + F.when((middle <= F.col("budget")) & (F.col("size") > 0), 1)
                                  .otherwise(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target", "times",
                    (F.col("times") * F.col("size")).alias("taken")))


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    docs = read_table(spark, root, "documents")
    weight = quality_weight(docs, read_table(spark, root, "labels"))
    mixed = mix_sources(docs, word_count(whole_text("text")), weight)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times")
