"""Repair the turn order of conversations at the lowest cost and render them for training.

A legal conversation has at most one system message, at its start, and then
user and assistant messages in turn, beginning with the user.  Dynamic
programming over the last message's role decides, for every turn, whether it
joins the message before it, keeps or changes its role, or needs an empty
message in front of it.

The cost of a stretch of turns, from each role before it to each role after
it, is a small matrix.  Conversations are cut into stretches of at most
``STRETCH`` turn numbers, and these into pieces of as many rows where numbers
repeat or are missing: their matrices are found first, the best roles at the
cuts follow from them, and every piece is then repaired alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import with_positions
from ..session import materialize
from ..sources.tables import read_table

ROLES = ["system", "user", "assistant"]
JOIN, INSERT, RELABEL = 1, 2, 4
STRETCH = 512
#: State 0 is the start of a conversation, state i + 1 a last message by ROLES[i].
STATES = len(ROLES) + 1
_FIRST = -(1 << 62)


def _steps() -> tuple[np.ndarray, dict]:
    """Cost of each (turn's role, state before, state after) and what it takes: joined, and the role put in between."""
    costs = np.full((STATES, STATES, STATES), np.inf)
    deeds = {}
    for given in range(STATES):  # 0: no role, or one that is not known; it takes any role at no cost
        for before in range(STATES):
            for after in range(1, STATES):
                options = []
                if before == after:
                    options.append((JOIN, True, 0))
                if (before, after) in [(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)]:
                    options.append((0, False, 0))
                if (before, after) in [(0, 3), (1, 3), (3, 3)]:
                    options.append((INSERT, False, 2))
                if (before, after) == (2, 2):
                    options.append((INSERT, False, 3))
                if options:
                    cost, *deed = min(options)
                    costs[given, before, after] = cost + (RELABEL if given not in (0, after) else 0)
                    deeds[before, after] = deed
    return costs, deeds


STEP_COSTS, DEEDS = _steps()


def stretch_costs(roles: np.ndarray) -> np.ndarray:
    """Lowest cost of repairing a stretch, from each state before it to each state after it."""
    total = np.where(np.eye(STATES, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEP_COSTS[role][None]).min(axis=1)
    return total


def best_states(costs: list[np.ndarray], start: int, end: int | None = None) -> list[int]:
    """States between consecutive cost matrices on the cheapest way; ties go to the earlier role."""
    reached = [np.where(np.arange(STATES) == start, 0.0, np.inf)]
    for cost in costs:
        reached.append((reached[-1][:, None] + cost).min(axis=0))
    states = [int(np.argmin(reached[-1])) if end is None else end]
    for cost, before in zip(reversed(costs), reversed(reached[:-1])):
        states.append(int(np.argmin(before + cost[:, states[-1]])))
    return states[::-1]


def _role_numbers(roles: pd.Series) -> np.ndarray:
    return roles.map({role: i + 1 for i, role in enumerate(ROLES)}).fillna(0).astype(int).to_numpy()


def _bounds(rows: pd.DataFrame, *keys: str) -> np.ndarray:
    """Where each run of rows with equal keys begins, and the number of rows."""
    changes = [rows[k].to_numpy()[1:] != rows[k].to_numpy()[:-1] for k in keys]
    return np.concatenate([[0], np.flatnonzero(np.any(changes, axis=0)) + 1, [len(rows)]])


def _render(text: str | None, joined: bool, between: str, role: str, first: bool, last: bool) -> str:
    close = "" if first else "<|end|>\n"
    head = "\n\n" if joined else close + (f"<|{between}|>\n<|end|>\n" if between else "") + f"<|{role}|>\n"
    return head + (text or "").replace("<|", "< |") + ("<|end|>\n" if last else "")


def in_pieces(rows: DataFrame, size: int) -> DataFrame:
    """Rows with the ``piece`` of their stretch they belong to; no piece has more than ``size`` rows.

    Only stretches with more rows than that are sorted and numbered as a whole.
    """
    keys = ["key", "stretch"]
    # Both small tables are stored, so Spark knows their size and can split a crowded stretch in the joins.
    crowded = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size).drop("n"),
                          "crowded-stretches")
    # The row id spreads equal rows over several partitions.
    order = [F.col(c).asc_nulls_last() for c in [*keys, "number", "known", "role", "text", "row"]]
    placed = with_positions(rows.join(crowded, keys).withColumn("row", F.monotonically_increasing_id()), order)
    starts = materialize(placed.groupBy(*keys).agg(F.min("pos").alias("start")), "crowded-starts")
    piece = F.floor((F.col("pos") - F.col("start")) / F.lit(size)).cast("long")
    return (rows.join(crowded, keys, "left_anti").withColumn("piece", F.lit(0).cast("long"))
            .unionByName(placed.join(starts, keys).withColumn("piece", piece).select(*rows.columns, "piece")))


def repair_turns(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every turn with its repaired role and its piece of the rendered conversation.

    Takes ``conv_id, turn, role, text``; returns them with ``position`` (its
    order within its conversation), ``new_role``, ``joined`` (it continues the
    message before), ``inserted`` (role of an empty message put before it, or
    NULL) and ``rendered``.  The pieces of a conversation in order are its
    rendered text.  A conversation may end with either side.

    Turns without a number come first; turns with the same number are ordered
    by role and text.  A missing or unknown role may become any role at no
    cost, a missing text is an empty one, and rows without ``conv_id`` are one
    conversation.  "<|" inside a text is written "< |".
    """
    order = F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST))
    role = F.lower(F.trim("role"))
    rows = (turns.select(F.col("conv_id").cast("string").alias("conv"), order.alias("number"), role.alias("known"),
                         F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
            .withColumn("key", F.xxhash64("conv"))
            .withColumn("stretch", F.floor(F.col("number") / F.lit(stretch)).cast("long")))
    rows = in_pieces(rows, stretch)
    bins = 4 * int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_stretch = F.pmod(F.xxhash64("key", "stretch", "piece"), F.lit(bins))

    def measure(group: pd.DataFrame) -> pd.DataFrame:
        own = group.sort_values(["key", "stretch", "piece", "number", "known"])
        given, bounds = _role_numbers(own["known"]), _bounds(own, "key", "stretch", "piece")
        heads = own.iloc[bounds[:-1]]
        return pd.DataFrame({"key": heads["key"], "stretch": heads["stretch"], "piece": heads["piece"], "costs": [
            stretch_costs(given[begin:end]).ravel() for begin, end in zip(bounds, bounds[1:])]})

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        own = group.sort_values(["key", "stretch", "piece"])
        costs, bounds = [np.reshape(c, (STATES, STATES)) for c in own["costs"]], _bounds(own, "key")
        states = [best_states(costs[begin:end], 0) for begin, end in zip(bounds, bounds[1:])]
        return pd.DataFrame({"key": own["key"], "stretch": own["stretch"], "piece": own["piece"],
                             "before": [s for way in states for s in way[:-1]],
                             "after": [s for way in states for s in way[1:]],
                             "closing": np.isin(np.arange(len(own)) + 1, bounds)})

    def repair(group: pd.DataFrame) -> pd.DataFrame:
        own = group.sort_values(["key", "stretch", "piece", "number", "known", "role", "text"])
        bounds = _bounds(own, "key", "stretch", "piece")
        costs = [STEP_COSTS[r] for r in _role_numbers(own["known"])]
        before, after = own["before"].to_numpy(), own["after"].to_numpy()
        steps = []
        for begin, end in zip(bounds, bounds[1:]):
            states = best_states(costs[begin:end], int(before[begin]), int(after[begin]))
            steps += zip(states[:-1], states[1:])
        joined, between = zip(*(DEEDS[step] for step in steps))
        names = [ROLES[s - 1] for _, s in steps]
        between = [ROLES[put - 1] if put else None for put in between]
        last = own["closing"].to_numpy() & np.isin(np.arange(len(own)) + 1, bounds)
        return pd.DataFrame({
            "conv": own["conv"], "number": own["number"],
            "place": own["piece"] * stretch + np.arange(len(own)) - np.repeat(bounds[:-1], np.diff(bounds)),
            "role": own["role"],
            "text": own["text"], "new_role": names, "joined": joined, "inserted": between, "rendered": [
                _render(text, join, put, name, state == 0, end_here) for text, join, put, name, (state, _), end_here
                in zip(own["text"], joined, between, names, steps, last)]})

    costs = (rows.select("key", "stretch", "piece", "number", "known").groupBy(by_stretch.alias("bin"))
             .applyInPandas(measure, "key long, stretch long, piece long, costs array<double>"))
    cuts = costs.groupBy(F.pmod("key", F.lit(bins)).alias("bin")).applyInPandas(
        chain, "key long, stretch long, piece long, before int, after int, closing boolean")
    repaired = rows.join(cuts, ["key", "stretch", "piece"]).groupBy(by_stretch.alias("bin")).applyInPandas(
        repair, "conv string, number long, place long, role string, text string, new_role string, joined boolean, "
                "inserted string, rendered string")
    return repaired.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"),
                           F.when(F.col("number") != _FIRST, F.col("number")).alias("turn"), "role", "text",
                           F.struct("number", "place").alias("position"), "new_role", "joined", "inserted", "rendered")


def whole_conversations(repaired: DataFrame) -> DataFrame:
    """One row per conversation with its rendered text, for conversations that fit a row."""
    pieces = F.array_sort(F.collect_list(F.struct("position", "rendered")))
    return repaired.groupBy("conv_id").agg(F.array_join(F.transform(pieces, lambda p: p["rendered"]), "")
                                           .alias("rendered"))


def chat_report(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered."""
    return repair_turns(read_table(spark, root, "conversations"))
