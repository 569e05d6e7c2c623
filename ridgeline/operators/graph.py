"""Graph operators on edge tables (DataFrames of ``src``/``dst`` pairs).

Graphs are kept as edge rows, never as one adjacency list per vertex, so a hub
vertex with millions of neighbours is spread over many partitions like any
other key.  Iterative algorithms loop on the driver over DataFrames and cut the
lineage with ``checkpoint()`` (written under the session's checkpoint folder).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import strict_long
from ..functions.tokens import drop_trailing_empty, field_split
from ..session import ensure_checkpoint_dir, materialize, scratch_path
from .relational import with_positions


# --- adjacency text ----------------------------------------------------------

def parse_adjacency_lines(df: DataFrame, text: str = "line", sep: str = "\t", item_sep: str = ",") -> DataFrame:
    """``user<sep>f1<item_sep>f2...`` lines as (id, items array<bigint>).

    Trailing empty fields are dropped first; lines that then do not have exactly
    two fields, or whose user is not an integer, are skipped.  Items are trimmed
    and non-integer or empty items ignored.  One row per line.
    """
    fields = drop_trailing_empty(field_split(text, sep))
    parsed = df.select(fields.alias("f")).where(F.size("f") == 2)
    parsed = parsed.select(strict_long(F.get("f", 0)).alias("id"), F.get("f", 1).alias("items_text"))
    items = F.transform(field_split("items_text", item_sep), lambda x: strict_long(x))
    return (parsed.where(F.col("id").isNotNull())
            .select("id", F.filter(items, lambda x: x.isNotNull()).alias("items")))


def merged_adjacency(lines: DataFrame) -> DataFrame:
    """One row per user: the distinct ids its lines name, ascending.

    Links are exploded to (id, friend) rows and made distinct before grouping,
    so repeated mentions never travel twice.  Users whose lines name nobody keep
    an empty list.
    """
    links = lines.select("id", F.explode_outer("items").alias("friend")).distinct()
    return links.groupBy("id").agg(F.array_sort(F.collect_list("friend")).alias("neighbors"))


def undirected_edges(lines: DataFrame) -> DataFrame:
    """Distinct undirected pairs (a < b) from listed links; self-links dropped."""
    links = lines.select("id", F.explode("items").alias("friend")).where(F.col("id") != F.col("friend"))
    return links.select(F.least("id", "friend").alias("a"), F.greatest("id", "friend").alias("b")).distinct()


def mutual_neighbors(edges: DataFrame) -> DataFrame:
    """For every undirected edge (a, b), a < b, the sorted common neighbours.

    ``edges`` is read several times (degrees, orientation, closing edges), so
    callers should pass a materialized table.

    Common neighbours of an edge are exactly the third corners of the triangles
    through it, so this lists triangles.  Each edge is oriented from the
    endpoint of lower degree to the higher (ties by id); wedges are built only
    at their lowest-ranked corner, pairing two of its *out*-neighbours.  A
    vertex has at most sqrt(2m) out-neighbours under this orientation, so a hub
    never pairs its whole neighbour list (the classic O(m^1.5) bound), and
    every triangle is found exactly once.  The closing edge is checked with an
    equi-join, then each triangle credits its third corner to each of its three
    edges.  Edges without a triangle get an empty list.
    """
    both = edges.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(
        edges.select(F.col("b").alias("v"), F.col("a").alias("w")))
    degree = both.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    ranked = (edges.join(degree.withColumnRenamed("v", "a").withColumnRenamed("deg", "deg_a"), "a")
              .join(degree.withColumnRenamed("v", "b").withColumnRenamed("deg", "deg_b"), "b"))
    a_first = (F.col("deg_a") < F.col("deg_b")) | ((F.col("deg_a") == F.col("deg_b")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"))
    o1 = oriented.select(F.col("lo").alias("c"), F.col("hi").alias("x"))
    o2 = oriented.select(F.col("lo").alias("c"), F.col("hi").alias("y"))
    wedges = o1.join(o2, "c").where(F.col("x") < F.col("y"))
    closing = edges.select(F.col("a").alias("x"), F.col("b").alias("y"))
    tri = wedges.join(closing, ["x", "y"], "left_semi")
    credits = tri.select(
        F.explode(F.array(
            F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.col("c").alias("m")),
            F.struct(F.least("c", "x").alias("a"), F.greatest("c", "x").alias("b"), F.col("y").alias("m")),
            F.struct(F.least("c", "y").alias("a"), F.greatest("c", "y").alias("b"), F.col("x").alias("m")),
        )).alias("t")).select("t.a", "t.b", "t.m")
    lists = credits.groupBy("a", "b").agg(F.array_sort(F.collect_list("m")).alias("mutual"))
    out = edges.join(lists, ["a", "b"], "left")
    return out.select(F.col("a"), F.col("b"),
                      F.coalesce(F.col("mutual"), F.array().cast("array<bigint>")).alias("mutual"))


BLOCK = 65536  # users in a block
PACKS = 64  # rows that hold a block's links
BLOCKS_A_CORE = 8


def _best_per_user(rows: DataFrame, k: int) -> DataFrame:
    """``rank`` of each user's first ``k`` suggestions: the most common friends, then the smallest id."""
    order = Window.partitionBy("user").orderBy(F.desc("common"), "suggested")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _most_counted(counts: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest counts above 0, fewer if there are fewer, ties going to the first."""
    width = len(counts) // 64
    # The k-th of some columns' largest counts is no higher than the k-th count.
    least = max(1, np.partition(counts[:64 * width].reshape(64, width).max(axis=0), -k)[-k]) if width >= k else 1
    above = np.flatnonzero(counts > least)
    if len(above) < k:
        above = np.concatenate([above, np.flatnonzero(counts == least)[:k - len(above)]])
        above.sort()
    return above[np.argsort(-counts[above], kind="stable")[:k]]


def _best_of_block(mine: pd.DataFrame, theirs: pd.DataFrame, k: int) -> pd.DataFrame:
    """``user, suggested, common``: for each user of one block the ``k`` best non-friends of another."""
    if mine.empty or theirs.empty:
        return pd.DataFrame({"user": [], "suggested": [], "common": []}, dtype=np.int64)
    user, friend = np.concatenate(mine["users"].array), np.concatenate(mine["friends"].array)
    other, middle = np.concatenate(theirs["users"].array), np.concatenate(theirs["friends"].array)
    names, place = np.unique(other, return_inverse=True)
    place = place[np.argsort(middle, kind="stable")]
    middles, degrees = np.unique(middle, return_counts=True)
    ends = np.cumsum(degrees)
    order = np.argsort(user, kind="stable")
    friend = friend[order]
    people, friends = np.unique(user, return_counts=True)
    # Where each friend's own friends lie in ``place``, and where the friend does in ``names``.
    at = np.minimum(np.searchsorted(middles, friend), len(middles) - 1)
    met = middles[at] == friend
    first, last = np.where(met, ends[at] - degrees[at], 0).tolist(), np.where(met, ends[at], 0).tolist()
    known = np.minimum(np.searchsorted(names, friend), len(names) - 1)
    known[names[known] != friend] = -1
    own = np.minimum(np.searchsorted(names, people), len(names) - 1)
    own[names[own] != people] = -1
    best, common, begin = [], [], 0
    for i, end in enumerate(np.cumsum(friends).tolist()):
        # The last count takes what isn't in this block.
        counts = np.bincount(np.concatenate([place[a:b] for a, b in zip(first[begin:end], last[begin:end])]),
                             minlength=len(names) + 1)
        counts[known[begin:end]] = counts[own[i]] = 0
        best.append(_most_counted(counts, k))
        common.append(counts[best[-1]])
        begin = end
    return pd.DataFrame({"user": np.repeat(people, [len(x) for x in best]), "suggested": names[np.concatenate(best)],
                         "common": np.concatenate(common)})


def suggest_friends(edges: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``user, rank, suggested, common``: the ``k`` non-friends with the most friends in common.

    ``edges`` are distinct pairs ``a < b``, best from a stored table.  Ties go to
    the smaller id.  A friend in common is a path of two steps, and a hub with d
    friends lies on d * d of them, so paths are counted where they are found and
    never become rows.  Users are dealt into blocks of about ``block``; each pair
    of blocks meets in one task, which counts the paths of one user at a time and
    passes on that user's best.  What is shuffled is each link once per block.
    """
    spark = edges.sparkSession
    links = edges.select(F.col("a").alias("user"), F.col("b").alias("friend")).unionByName(
        edges.select(F.col("b").alias("user"), F.col("a").alias("friend")))
    users = links.select("user").distinct().count()
    blocks = max(-(-users // block), math.isqrt(BLOCKS_A_CORE * spark.sparkContext.defaultParallelism))
    packs = materialize(
        links.groupBy(F.pmod(F.xxhash64("user"), F.lit(blocks)).alias("block"), F.pmod(F.xxhash64("friend"), F.lit(PACKS)))
        .agg(F.collect_list(F.struct("user", "friend")).alias("links"))
        .select("block", F.col("links.user").alias("users"), F.col("links.friend").alias("friends")), "packed-links")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    one = packs.select(F.col("block").alias("mine"), every.alias("theirs"), "users", "friends")
    other = packs.select(every.alias("mine"), F.col("block").alias("theirs"), "users", "friends")
    # A few rows make many paths, so their partitions must not be merged by size.
    one, other = (side.repartition(blocks * blocks, "mine", "theirs").groupBy("mine", "theirs") for side in (one, other))
    best = one.cogroup(other).applyInPandas(lambda mine, theirs: _best_of_block(mine, theirs, k),
                                            "user long, suggested long, common long")
    return _best_per_user(best, k).select("user", F.col("rank").cast("int").alias("rank"), "suggested", "common")


# Friendships of a block, each counted at both ends: a few MB packed.
LINKS_A_BLOCK = 1 << 19
UNKNOWN = np.iinfo(np.int32).max


def _packed(values: np.ndarray) -> bytes:
    return values.astype(np.int32).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int32).astype(np.int64)


def _pack_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's links as arrays: its users' friends, and which users each block needs to know of.

    Friends are numbered by block, then id.  As friendship is mutual, the friends from a block are the very users
    that it sends here, in the same order, so that strengths travel without ids.
    """
    rows = rows.sort_values(["user", "other", "friend"])
    users, user = np.unique(rows["user"].to_numpy(), return_inverse=True)
    near = rows.groupby(["other", "friend"], sort=True).ngroup().to_numpy()
    heard = rows[["other", "friend"]].drop_duplicates()["other"]
    sent = pd.DataFrame({"other": rows["other"].to_numpy(), "user": user}).drop_duplicates().sort_values(["other", "user"])
    others, counts = np.unique(sent["other"].to_numpy(), return_counts=True)
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "users": [users.astype(np.int64).tobytes()],
                         "sizes": [_packed(np.bincount(user))], "friends": [_packed(near)],
                         "sent": [_packed(sent["user"].to_numpy())], "others": [_packed(others)], "counts": [_packed(counts)],
                         "heard": [_packed(np.unique(heard, return_counts=True)[1])]})


def _lists_of(starts: np.ndarray, sizes: np.ndarray, users: np.ndarray) -> np.ndarray:
    """Where the friends of ``users`` stand, one user after the other."""
    own = sizes[users]
    return np.arange(own.sum()) + np.repeat(starts[users] - (np.cumsum(own) - own), own)


def _settle(strength: np.ndarray, near: np.ndarray, sizes: np.ndarray, friends: np.ndarray, inside: np.ndarray,
            first: int) -> None:
    """Lower a block's strengths until each user has as many friends of that strength.

    ``near`` has the strengths of all friends; those of the block's own users ``inside`` begin at ``first``.
    """
    starts = np.cumsum(sizes) - sizes
    place = np.full(len(strength), -1)
    place[inside] = np.arange(first, first + len(inside))
    users = np.arange(len(strength))
    while len(users):
        own = sizes[users]
        values = near[friends[_lists_of(starts, sizes, users)]]
        enough = np.add.reduceat(values >= np.repeat(strength[users], own), np.cumsum(own) - own, dtype=np.int64)
        weak = enough < strength[users]
        values, users, own = values[np.repeat(weak, own)], users[weak], own[weak]
        if not len(users):
            return
        # Strongest friends first: the n-th one shows that n friends have its strength.
        begins = np.cumsum(own) - own
        owner = np.repeat(np.arange(len(users)) << 32, own)
        values = owner - np.sort(owner - values)
        nth = np.arange(1, len(values) + 1) - np.repeat(begins, own)
        strength[users] = np.maximum.reduceat(np.minimum(values, nth), begins)
        users = users[place[users] >= 0]
        near[place[users]] = strength[users]
        touched = friends[_lists_of(starts, sizes, users)] - first
        users = np.unique(inside[touched[(touched >= 0) & (touched < len(inside))]])


def _settle_block(links: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """One block's next strengths, from its last ones and those that other blocks sent, and what it sends them."""
    row, block = links.iloc[0], links["block"].iloc[0]
    sizes, friends, sent, others, counts, heard = (
        _unpacked(row[c]) for c in ("sizes", "friends", "sent", "others", "counts", "heard"))
    cuts = dict(zip(others.tolist(), np.split(sent, np.cumsum(counts)[:-1])))
    inside, first = cuts.pop(block, sent[:0]), int(heard[others < block].sum())
    got = {source: _unpacked(values) for source, values in zip(known["source"], known["strengths"])}
    before = got.get(block, np.full(len(sizes), UNKNOWN, np.int64))
    got[block] = before[inside]
    near = np.concatenate([got.get(other, np.full(n, UNKNOWN, np.int64)) for other, n in zip(others.tolist(), heard)])
    strength = before.copy()
    _settle(strength, near, sizes, friends, inside, first)
    out = [(block, block, _packed(strength), bool(cuts) and bool((strength < before).any()))]
    out += [(other, block, _packed(strength[users]), False) for other, users in cuts.items()]
    return pd.DataFrame(out, columns=["block", "source", "strengths", "fell"])


def core_numbers(edges: DataFrame, links_a_block: int = LINKS_A_BLOCK) -> DataFrame:
    """``user, strength``: the greatest k such that the user is in a group where all have k friends within it.

    ``edges`` are distinct pairs ``a < b``, best from a stored table.  Everyone
    starts with their number of friends and then takes the greatest k for which
    k friends still have k or more.  Nobody falls below their strength, and when
    nobody falls any more, all have reached it.  Users are dealt into blocks.  In
    each round a block settles its own users, given what it last heard of their
    friends elsewhere, and sends the others' blocks a packed list of strengths.
    The rounds grow with the longest chain of blocks that fall one after the other.
    """
    blocks = max(1, math.ceil(2 * edges.count() / links_a_block))
    both = edges.select(F.col("a").alias("user"), F.col("b").alias("friend")).unionByName(
        edges.select(F.col("b").alias("user"), F.col("a").alias("friend")))
    home = {name: F.pmod(F.xxhash64(of), F.lit(blocks)) for name, of in (("block", "user"), ("other", "friend"))}
    links = materialize(both.withColumns(home).groupBy("block").applyInPandas(
        _pack_block, "block long, users binary, sizes binary, friends binary, sent binary, others binary, counts binary, "
        "heard binary"), "friend-blocks")
    now = edges.sparkSession.createDataFrame([], "block long, source long, strengths binary, fell boolean")
    going = True
    while going:
        now = materialize(links.drop("users").groupBy("block").cogroup(now.groupBy("block")).applyInPandas(
            _settle_block, now.schema), "strengths")
        going = not now.where("fell").isEmpty()

    def unpack(batches):
        for batch in batches:
            for users, strengths in zip(batch["users"], batch["strengths"]):
                yield pd.DataFrame({"user": np.frombuffer(users, np.int64), "strength": _unpacked(strengths)})

    return links.select("block", "users").join(now.where("block = source"), "block").select("users", "strengths").mapInPandas(
        unpack, "user long, strength long")


def _spread(values: DataFrame, links: DataFrame) -> DataFrame:
    """``id, value``: the smallest value that reaches each vertex along links ``src`` to ``dst``.

    Only vertices whose value fell pass it on in the next round.
    """
    values = materialize(values.withColumn("fell", F.lit(True)), "spread")
    while not (fell := values.where("fell")).isEmpty():
        passed = (links.join(fell.select(F.col("id").alias("src"), "value"), "src").groupBy(F.col("dst").alias("id"))
                  .agg(F.min("value").alias("passed")))
        lower = F.coalesce(F.col("passed") < F.col("value"), F.lit(False))
        values = materialize(values.join(passed, "id", "left").select(
            "id", F.when(lower, F.col("passed")).otherwise(F.col("value")).alias("value"), lower.alias("fell")), "spread")
    return values.drop("fell")


def strongly_connected(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, size``: each vertex's strongly connected component, named by its smallest vertex.

    Each round first sets aside vertices that no link enters or none leaves,
    which are alone.  Every other one then learns the first vertex, in an order
    by hash, that reaches it.  Vertices that in turn reach their first one, over
    others with the same, are its component.  What is left goes on without them
    and without links between vertices that have different ones, as no loop uses
    those.  The hashes cut long chains at random places, so rounds stay few; the
    steps within a round grow with the longest path.  Vertices go by their number
    in the order by hash, since every step stores and sends their names.
    """
    numbers = materialize(with_positions(vertices.select("id").distinct(), [F.xxhash64("id"), F.col("id")], "number"),
                          "vertex-numbers")
    left = numbers.select(F.col("number").alias("id"))
    links = materialize(
        edges.select("src", "dst").where("src <> dst").distinct()
        .join(numbers.select(F.col("id").alias("src"), F.col("number").alias("from")), "src")
        .join(numbers.select(F.col("id").alias("dst"), F.col("number").alias("to")), "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst")), "links")
    done = []
    while not left.isEmpty():
        through = links.select(F.col("src").alias("id")).intersect(links.select(F.col("dst").alias("id")))
        alone = materialize(left.join(through, "id", "left_anti").withColumn("component", F.col("id")), "alone")
        reached = _spread(left.join(through, "id", "left_semi").withColumn("value", F.col("id")), links)
        colour = reached.select("id", F.col("value").alias("of"))
        same = materialize(
            links.join(colour.withColumnsRenamed({"id": "src"}), "src")
            .join(colour.withColumnsRenamed({"id": "dst", "of": "of_dst"}), "dst").where("of = of_dst")
            .select("src", "dst"), "links")
        # Backwards from the first vertices: 0 stands for a vertex that reaches its own.
        start = colour.select("id", F.when(F.col("id") == F.col("of"), 0).otherwise(1).alias("value"))
        back = _spread(start, same.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where("value = 0")
        loops = materialize(colour.join(back, "id", "left_semi").withColumnRenamed("of", "component"), "loops")
        done += [alone, loops]
        left = materialize(left.join(alone.unionByName(loops), "id", "left_anti"), "vertices")
        links = materialize(same.join(left.withColumnRenamed("id", "src"), "src", "left_semi")
                            .join(left.withColumnRenamed("id", "dst"), "dst", "left_semi"), "links")
    found = numbers.select("number", F.col("number").alias("component")).limit(0)
    for part in done:
        found = found.unionByName(part.withColumnRenamed("id", "number"))
    found = materialize(found.join(numbers, "number").select("id", "component"), "found")
    # Stored, so that Spark can split the rows of a very large component.
    sizes = materialize(found.groupBy("component").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("size")), "sizes")
    return found.join(sizes, "component").select("id", F.col("name").alias("component"), "size")


# --- word graphs ---------------------------------------------------------------

def build_graph(records: DataFrame, src: str, dst: str, attrs: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Vertices (distinct non-null endpoints) and distinct edges (src, dst, attrs).

    Edges with a NULL destination are not edges, but their source is still a
    vertex.  Edges that differ only in an attribute stay parallel.
    """
    ends = records.select(F.col(src).alias("id")).unionByName(records.select(F.col(dst).alias("id")))
    vertices = ends.where(F.col("id").isNotNull()).distinct()
    edges = (records.where(F.col(dst).isNotNull())
             .select(F.col(src).alias("src"), F.col(dst).alias("dst"), *attrs).distinct())
    return vertices, edges


def edge_weights(edges: DataFrame) -> DataFrame:
    """Each edge weighted by 1 / out-degree of its source (parallel edges count)."""
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    return edges.join(out_degree, "src").withColumn("weight", 1.0 / F.col("__deg")).drop("__deg")


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 1, reset: float = 0.15,
             checkpoint_every: int = 5) -> DataFrame:
    """Fixed-iteration PageRank, then ranks rescaled to sum to the vertex count.

    Every vertex starts at 1.  One iteration sets
    ``rank(v) = reset + (1 - reset) * sum over edges u->v of rank(u) / out_degree(u)``.
    Contributions are summed with a partial aggregate per partition before the
    shuffle on the destination, so a vertex with a huge in-degree costs one row
    per partition.  The lineage is checkpointed every ``checkpoint_every``
    iterations.  The final scale factor is a one-row aggregate.
    """
    weighted = edge_weights(edges.select("src", "dst")).select("src", "dst", "weight")
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    for i in range(iterations):
        contrib = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("weight")).alias("s")))
        ranks = (vertices.join(contrib, "id", "left")
                 .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")))
        if checkpoint_every and (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ensure_checkpoint_dir(ranks.sparkSession)
            ranks = ranks.checkpoint()
    # Read twice: for the total and as the result.
    ranks = materialize(ranks, "ranks")
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total")).first()
    if not totals or not totals["n"]:
        return ranks
    factor = float(totals["n"]) / float(totals["total"])
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))


class NotConverged(RuntimeError):
    """Raised when an iteration has not met its tolerance within its iteration limit."""


def pagerank_until(vertices: DataFrame, edges: DataFrame, tolerance: float = 1e-6, reset: float = 0.15,
                   max_iterations: int = 200, check_every: int = 5) -> tuple[DataFrame, int]:
    """PageRank iterated until no rank moves by more than ``tolerance`` in one iteration.

    Same update and final rescaling as :func:`pagerank`.  Every
    ``check_every`` iterations the previous and the new ranks are checkpointed
    (lineage never grows past that many steps, and a lost executor never
    replays older iterations) and the largest change between them, a one-row
    aggregate, decides whether to stop.  The iterations in between run as one
    pipelined job.  Returns (ranks, iterations); raises :class:`NotConverged`
    if ``max_iterations`` pass without convergence.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    weighted = edge_weights(edges.select("src", "dst")).select("src", "dst", "weight").checkpoint()
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))

    def step(current: DataFrame) -> DataFrame:
        contrib = (weighted.join(current.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("weight")).alias("s")))
        return (vertices.join(contrib, "id", "left")
                .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")))

    for i in range(1, max_iterations + 1):
        check = i % check_every == 0
        if check:
            ranks = ranks.checkpoint()
        new = step(ranks)
        if check:
            new = new.checkpoint()
            change = (new.join(ranks.withColumnRenamed("rank", "old"), "id")
                      .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("d")).first()["d"])
            if change is None or change <= tolerance:
                totals = new.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total")).first()
                factor = float(totals["n"]) / float(totals["total"]) if totals["n"] else 1.0
                return new.select("id", (F.col("rank") * F.lit(factor)).alias("rank")), i
        ranks = new
    raise NotConverged(f"ranks still moving after {max_iterations} iterations")


class RoundLimitReached(RuntimeError):
    """Raised when a frontier search still finds new vertices at its round limit."""


def reachable(edges: DataFrame, starts: DataFrame, max_rounds: int = 10_000, work: str | None = None) -> DataFrame:
    """Breadth-first reachability from each start: rows (start, id, hops).

    ``starts`` has one column ``start``.  Each round joins the current frontier
    to the edges, drops pairs already visited (left-anti join against every
    earlier round) and keeps the distinct new pairs, which are exactly the
    vertices at the next hop count, so cycles never repeat a row.  Every round
    is written as its own table ``hops=<k>`` under ``work`` (a fresh folder
    under the checkpoint root by default) and read back, so plans stay the same
    size whatever the depth and a lost executor never replays earlier rounds.
    The loop stops when a round finds nothing and raises
    :class:`RoundLimitReached` if new vertices still appear after
    ``max_rounds``.
    """
    spark = edges.sparkSession
    work = work or scratch_path(spark, "reachable")
    visited_path = f"{work}/visited"
    pair_schema = "start string, id string"
    links_path = f"{work}/links"
    edges.select("src", "dst").distinct().write.parquet(links_path)
    links = spark.read.parquet(links_path)
    starts.select("start", F.col("start").alias("id")).distinct().write.parquet(f"{visited_path}/hops=0")
    hop = 0
    while True:
        frontier = spark.read.schema(pair_schema).parquet(f"{visited_path}/hops={hop}")
        if frontier.isEmpty():
            break
        if hop >= max_rounds:
            raise RoundLimitReached(f"still finding vertices after {max_rounds} rounds")
        seen = spark.read.schema(pair_schema).parquet(visited_path).select("start", "id")
        step = (frontier.join(links, frontier["id"] == links["src"])
                .select("start", F.col("dst").alias("id")).distinct())
        new = step.join(seen, ["start", "id"], "left_anti")
        hop += 1
        new.write.parquet(f"{visited_path}/hops={hop}")
    result = spark.read.schema(pair_schema + ", hops int").parquet(visited_path)
    return result.select("start", "id", F.col("hops").cast("int").alias("hops"))


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """``(id, component)`` for every vertex of ``edges``; the component is its smallest vertex.

    Each round hangs every vertex's larger neighbours, then its smaller ones,
    on its smallest neighbour, until all edges point straight at the smallest
    vertex.  The rounds grow with the logarithm of the longest chain.  Minima
    are aggregated before they are shuffled, so a vertex with very many
    neighbours costs little, and every round is stored, which keeps plans short.
    Edges with a NULL end are left out; an edge from a vertex to itself keeps that vertex.
    """
    def hang(rows: DataFrame) -> DataFrame:
        # Stored, so that Spark sees its size and can split the rows of a vertex with very many neighbours.
        nearest = materialize(rows.groupBy("u").agg(F.min("v").alias("m")), "nearest")
        return rows.join(nearest.withColumn("m", F.least("u", "m")), "u")

    pairs = materialize(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna().distinct(), "edges")
    loops = pairs.where(F.col("u") == F.col("v")).select("u", F.col("u").alias("m")).distinct()
    current, before = pairs.where(F.col("u") != F.col("v")), None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (hang(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct())
        hung = hang(larger)
        smaller = (hung.select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(hung.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct())
        current = materialize(smaller, "components")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    found = members.unionByName(roots)
    alone = loops.select(F.col("u").alias("id"), F.col("m").alias("component")).join(found, "id", "left_anti")
    return found.unionByName(alone)
