"""The items whose vectors have the greatest dot products with each user's vector.

Items are ordered by the length of their vectors, longest first, and cut into
parts.  No dot product exceeds the product of both lengths, so what a user finds
among the longest vectors rules out most of the others, often all of them.
Blocks of users meet parts of the items in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, session_settings
from .relational import with_positions

USERS_PER_BLOCK = 2048
ITEMS_PER_PART = 1 << 16
ITEMS_AT_ONCE = 2048
#: Lengths and products are rounded, so a limit must be missed by more than this share to rule anything out.
ROUNDING = 1e-4


def best_in_part(users: np.ndarray, least: np.ndarray, seen: tuple[np.ndarray, np.ndarray], items: np.ndarray, k: int,
                 at_once: int = ITEMS_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """Products and item numbers of each user's ``k`` best items above ``least``; -inf fills up what is missing.

    ``items`` are sorted by length, longest first; ``seen`` holds the user and
    item numbers of the pairs to leave out.
    """
    order = np.argsort(seen[1], kind="stable")
    seen_user, seen_item = seen[0][order], seen[1][order]
    top = np.full((len(users), k), -np.inf, np.float32)
    found = np.zeros((len(users), k), np.int64)
    least = least.astype(np.float32)
    reach = np.linalg.norm(users, axis=1) * (1 + ROUNDING)
    for start in range(0, len(items), at_once):
        part = items[start:start + at_once]
        asking = np.flatnonzero(reach * np.linalg.norm(part[0]) >= least)
        if not len(asking):
            break
        products = users[asking] @ part.T
        here = slice(*np.searchsorted(seen_item, [start, start + len(part)]))
        row = np.full(len(users), -1)
        row[asking] = np.arange(len(asking))
        hidden = row[seen_user[here]]
        products[hidden[hidden >= 0], seen_item[here][hidden >= 0] - start] = -np.inf
        better = np.flatnonzero((products > least[asking, None]).any(axis=1))
        who = asking[better]
        both = np.concatenate([top[who], products[better]], axis=1)
        numbers = np.concatenate([found[who], np.broadcast_to(np.arange(start, start + len(part)), (len(who), len(part)))], 1)
        best = np.argpartition(-both, k - 1, axis=1)[:, :k]
        top[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(numbers, best, 1)
        least[who] = np.maximum(least[who], top[who].min(axis=1))
    return top, found


def products_in_order(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Product of each row pair, summed from first to last entry, so that it doesn't depend on how rows are blocked."""
    total = np.zeros(len(users), np.float32)
    for one, other in zip(users.T, items.T):
        total += one * other
    return total


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """``user, item, rating`` of the best items in each pair of a user block and an item part."""
    def matrix(vectors: pa.Array, rows: int) -> np.ndarray:
        return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(rows, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                users, items = (batch[name].slice(i, 1).flatten() for name in ("users", "items"))
                user, least, vectors, seen = (users.field(name) for name in ("id", "least", "features", "seen"))
                sizes = seen.value_lengths().to_numpy(zero_copy_only=False)
                places = seen.flatten().to_numpy(zero_copy_only=False) - batch["first"][i].as_py()
                owners = np.repeat(np.arange(len(users)), sizes)
                here = (places >= 0) & (places < len(items))
                own, others = matrix(vectors, len(users)), matrix(items.field("features"), len(items))
                top, found = best_in_part(own, least.to_numpy(zero_copy_only=False), (owners[here], places[here]), others, k)
                row, column = np.nonzero(top > -np.inf)
                item = found[row, column]
                yield pa.RecordBatch.from_arrays(
                    [user.take(pa.array(row)), items.field("id").take(pa.array(item)),
                     pa.array(products_in_order(own[row], others[item]))], ["user", "item", "rating"])

    spark = pairs.sparkSession
    # A row holds thousands of vectors, so rows go to Python one by one.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        return materialize(pairs.mapInArrow(run, "user int, item int, rating float"), "top-products")


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def top_products(users: DataFrame, items: DataFrame, seen: DataFrame, k: int, users_per_block: int = USERS_PER_BLOCK,
                 items_per_part: int = ITEMS_PER_PART) -> DataFrame:
    """``user, item, rating``: for each user the ``k`` items with the greatest product that are not in ``seen``.

    ``users`` and ``items`` have columns (id int, features array<float>), no id
    twice, and ``seen`` the pairs (user, item) to leave out.
    """
    spark = users.sparkSession
    placed = materialize(with_positions(items.select("id", "features", _length("features").alias("length")),
                                        [F.desc("length"), F.col("id")], "place")
                         .withColumn("place", F.col("place") - 1), "placed-items")
    part = F.floor(F.col("place") / items_per_part)
    parts = materialize(placed.groupBy(part.alias("part")).agg(
        F.max("length").alias("longest"), F.min("place").alias("first"),
        F.array_sort(F.collect_list(F.struct("place", "id", "features"))).alias("items")), "item-parts")
    hidden = (seen.join(placed.select(F.col("id").alias("item"), "place"), "item").groupBy("user")
              .agg(F.collect_list("place").alias("seen")).withColumnRenamed("user", "id"))
    asking = materialize(users.select("id", "features").join(hidden, "id", "left")
                         .withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>"))), "asking-users")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(rows: DataFrame, among: DataFrame) -> DataFrame:
        blocks = (rows.groupBy(F.floor(F.col("id") / users_per_block).alias("block"))
                  .agg(F.collect_list(F.struct("id", "least", "features", "seen")).alias("users")))
        # Every block meets every part in a task of its own; a broadcast of the blocks would leave one task for all.
        return _search(blocks.repartition(tasks, "block").crossJoin(
            among.select("first", "items").hint("shuffle_replicate_nl")).select("users", "first", "items"), k)

    best = search(asking.withColumn("least", F.lit(float("-inf")).cast("float")), parts.where("part = 0"))
    longest = parts.where("part > 0").agg(F.max("longest")).first()[0]
    if longest is not None:
        least = best.groupBy(F.col("user").alias("id")).agg(
            F.when(F.count(F.lit(1)) == k, F.min("rating")).otherwise(F.lit(float("-inf"))).cast("float").alias("least"))
        unsure = (asking.join(least, "id", "left").fillna(float("-inf"), ["least"])
                  .where(_length("features") * longest * (1 + ROUNDING) >= F.col("least")))
        best = best.unionByName(search(unsure, parts.where("part > 0")))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "item"))
    return best.withColumn("rank", place).where(F.col("rank") <= k)
