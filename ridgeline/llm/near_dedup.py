"""Near-duplicate detection: MinHash with tensored tables, links confirmed on full shingle sets.

A document is the set of its distinct five-word shingles.  Two small
collections of ``SIDE`` sub-keys, each made of ``DEPTH`` minhashes, are
combined in all pairs into ``SIDE ** 2`` table keys, so 72 minhashes do the
work of 864.  Documents that share a table key, directly or through others,
form a cluster; inside a cluster every pair is compared on full sets, with
overlaps from matrix products.  A pair with similarity 0.85 shares a table
with probability 0.99998.

Documents with equal sets are compared once, through the smallest id.  A large
cluster is cut into blocks.  All its documents are first compared with the one
of the smallest id, and most copies settle there.  Only those that do not are
compared with all others, block by block, each pair of blocks in its own task.  A
task returns only enough links to hold its documents together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from ..sources.tables import read_table
from .hashing import mix, shingle_hashes, text_slices, word_hashes
from .words import pass_long_texts, whole_text

SHINGLE_WORDS = 5
SIDE = 12
DEPTH = 3
BLOCK_ROWS = 1000
#: Distinct shingles that a block holds on average at most.
BLOCK_SHINGLES = 4_000_000
#: Size limit of the bitmap that tells which texts to send: 64 MB.
MAX_BITS = 1 << 29
_random = np.random.Generator(np.random.PCG64(9))
_FLIPS = _random.integers(0, 1 << 63, (2 * SIDE, DEPTH), np.uint64)
_FACTORS = _random.integers(0, 1 << 63, (2 * SIDE, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for first, end, data, offsets in text_slices(texts):
        shingles, bounds = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        for i in range(end - first):
            own = np.sort(shingles[bounds[i]:bounds[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def sub_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``2 * SIDE`` keys per set, each from ``DEPTH`` minhashes; ``starts`` are where the sets begin."""
    keys = np.zeros((len(starts), 2 * SIDE), np.uint64)
    for i in range(2 * SIDE):
        for flip, factor in zip(_FLIPS[i], _FACTORS[i]):
            keys[:, i] = mix(keys[:, i] + np.minimum.reduceat((shingles ^ flip) * factor, starts))
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a digest of the set and its sub-keys (none for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for rows in range(0, len(batch), 500):
                sets = list(shingle_sets(batch["text"].slice(rows, 500)))
                full = [s for s in sets if len(s)]
                own = iter(())
                if full:
                    own = iter(sub_keys(np.concatenate(full), np.cumsum([0] + [len(s) for s in full[:-1]])))
                sizes += [len(s) for s in sets]
                digests += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                keys += [next(own) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "keys"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def table_clusters(sets: DataFrame) -> DataFrame:
    """``(doc_id, cluster)`` of the documents that share a table key with another one."""
    parts = sets.select("doc_id", F.posexplode("keys").alias("place", "key"))
    shared = parts.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored, as the tables are read twice: for their smallest ids and for the links to them.
    sides = materialize(
        parts.join(shared, ["place", "key"]).groupBy("doc_id")
        .agg(F.collect_list(F.when(F.col("place") < SIDE, F.xxhash64("place", "key"))).alias("one"),
             F.collect_list(F.when(F.col("place") >= SIDE, F.xxhash64("place", "key"))).alias("other"))
        .where("size(one) > 0 and size(other) > 0"), "table-sides")
    tables = (sides.select("doc_id", F.explode("one").alias("a"), "other")
              .select("doc_id", "a", F.explode("other").alias("b")))
    leaders = (tables.groupBy("a", "b").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    links = tables.join(leaders, ["a", "b"]).where("doc_id <> leader").select("doc_id", "leader").distinct()
    return connected_components(links, "doc_id", "leader").select(F.col("id").alias("doc_id"),
                                                                  F.col("component").alias("cluster"))


def linked_groups(sets: list[np.ndarray], compared: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it is linked with through any chain, itself included.

    Links count between the ``compared`` sets and any other one.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = copies[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((int(compared.sum()), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[here], column[here] - start] = 1
        overlap += held[compared] @ held.T
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[compared] = 100 * overlap >= percent * (sizes[compared, None] + sizes[None, :] - overlap)
    linked |= linked.T
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] < 0:
            reached = frontier = np.arange(len(sets)) == i
            while frontier.any():
                frontier = linked[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            group[reached] = i
    return group


def possibly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and a few others.

    Only a bitmap of hashed ids is sent to the documents.  Its size is bounded; a
    full one lets more rows through but never loses any.
    """
    bits = min(MAX_BITS, 1 << max(15, (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    bitmaps = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")))
    octet = "conv(hex(substring(bitmap, cast(bit div 8 AS int) + 1, 1)), 16, 10)"
    return (docs.withColumns({"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
            .join(bitmaps.hint("broadcast"), "bucket")
            .where(f"shiftright(cast({octet} AS int), cast(bit % 8 AS int)) & 1 = 1").select(*docs.columns))


def compare(dealt: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links within each ``task`` of ``doc_id, text, compared``; a ``bin`` holds whole tasks."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("task", sort=False):
            group = group.sort_values("doc_id")
            ids = group["doc_id"].to_numpy()
            sets = list(shingle_sets(pa.array(group["text"], pa.string())))
            first = linked_groups(sets, group["compared"].to_numpy(bool), percent)
            found.append(pd.DataFrame({"src": ids, "dst": ids[first]})[ids[first] != ids])
        return pd.concat(found)

    return dealt.groupBy("bin").applyInPandas(run, "src long, dst long")


def confirmed_links(docs: DataFrame, clusters: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(src, dst)`` links that join all documents of a cluster whose full sets are alike.

    ``clusters`` has ``doc_id, cluster, n_shingles``; a cluster is named by its smallest id.
    """
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / block_rows), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = materialize(clusters.groupBy("cluster").agg(blocks.alias("blocks")), "cluster-sizes")
    placed = materialize(clusters.select("doc_id", "cluster").join(sizes, "cluster").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "cluster-blocks")
    bins = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # The smallest id goes to every block; in clusters of one block all are compared.
    is_first = F.col("doc_id") == F.col("cluster")
    first_deal = placed.withColumn("block", F.explode(F.when(
        is_first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))))
    task = F.xxhash64("cluster", "block")
    first_deal = first_deal.select("doc_id", task.alias("task"), (is_first | (F.col("blocks") == 1)).alias("compared"),
                                   F.when(F.col("blocks") == 1, F.pmod(task, F.lit(bins))).otherwise(task).alias("bin"))
    links = materialize(compare(possibly_in(docs, placed).join(first_deal, "doc_id"), percent), "near-links")

    large = placed.where("blocks > 1")
    settled = links.select(F.col("src").alias("doc_id"), F.col("dst").alias("cluster"))
    unsettled = materialize(large.where(~is_first).join(settled, ["doc_id", "cluster"], "left_anti"), "unsettled")
    if unsettled.isEmpty():
        return links
    parts = materialize(unsettled.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts")),
                        "unsettled-parts")
    spread = F.xxhash64("doc_id", F.lit(1))
    searching = (unsettled.join(parts, "cluster").withColumn("part", F.pmod(spread, F.col("parts")).cast("int"))
                 .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("compared", F.lit(True)))
    others = (large.join(parts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("compared", F.lit(False)))
    task = F.xxhash64("cluster", "own", "part")
    second_deal = searching.unionByName(others).select("doc_id", task.alias("task"), "compared", task.alias("bin"))
    in_question = large.join(parts, "cluster", "left_semi")
    more = compare(possibly_in(docs, in_question).join(second_deal, "doc_id"), percent)
    return links.unionByName(materialize(more, "near-links"))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles
    of either; ``component_id`` is the smallest id reachable through links and
    the document with that id is kept.  A document of fewer than five words
    has its whole sequence as its one shingle.  NULL, empty and blank texts
    have none and are linked with nothing.  Rows that repeat an id stay together.
    """
    pass_long_texts(df.sparkSession)
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    signed = materialize(signatures(docs), "shingle-signatures")
    sets = materialize(signed.where("n_shingles > 0").groupBy("digest")
                       .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                            F.first("keys").alias("keys")), "shingle-sets")
    clusters = materialize(table_clusters(sets).join(sets.select("doc_id", "n_shingles"), "doc_id"), "near-clusters")
    components = connected_components(confirmed_links(docs, clusters, percent)).withColumnRenamed("id", "first_id")
    named = sets.select("digest", F.col("doc_id").alias("first_id")).join(components, "first_id", "left")
    found = F.coalesce("component", "first_id", "doc_id")
    return (signed.join(named, "digest", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"), (F.col("doc_id") == found).alias("kept")))


def near_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return near_duplicates(read_table(spark, root, "documents"))
