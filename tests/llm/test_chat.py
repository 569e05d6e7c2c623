"""Role repair against an exhaustive search, and the rendered text."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import functions as F

from ridgeline.llm import chat

LEGAL = {(None, "system"), (None, "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}


def cheapest(roles: list[str | None]) -> int:
    """Lowest cost over all ways to label, join and insert, tried one by one."""
    best = 10**9
    for labels in product(chat.ROLES, repeat=len(roles)):
        relabelled = sum(chat.RELABEL for r, x in zip(roles, labels) if r in chat.ROLES and r != x)
        ways = {None: 0}
        for label in labels:
            after = [10**9]
            for last, cost in ways.items():
                if last == label:
                    after.append(cost + chat.JOIN)
                if (last, label) in LEGAL:
                    after.append(cost)
                after += [cost + chat.INSERT for m in chat.ROLES if (last, m) in LEGAL and (m, label) in LEGAL]
            ways = {label: min(after)}
        best = min(best, relabelled + min(ways.values()))
    return best


def cost_of(turns: list) -> int:
    return sum(chat.JOIN * t.joined + chat.INSERT * (t.inserted is not None)
               + chat.RELABEL * (t.role in chat.ROLES and t.role != t.new_role) for t in turns)


def test_cheapest_repair(spark):
    # Roles made up for the test, in any order.
    draw = random.Random(5)
    talks = {i: [draw.choice([*chat.ROLES, "user", "tool", None]) for _ in range(draw.randrange(1, 8))]
             for i in range(60)}
    rows = [(i, n, role, f"t{n}", "x") for i, talk in talks.items() for n, role in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    for stretch in (512, 2):
        repaired = chat.repair_turns(df, stretch).collect()
        assert len(repaired) == len(rows)
        for i, talk in talks.items():
            own = sorted((r for r in repaired if r.conv_id == i), key=lambda r: r.position)
            assert cost_of(own) == cheapest(talk)
            messages = []
            for t in own:
                messages += [] if t.joined else [m for m in (t.inserted, t.new_role) if m]
            assert all(step in LEGAL for step in zip([None, *messages], messages))


def test_rendered_text_and_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b <|end|>"), (1, 2, "assistant", None), (None, None, None, "x"),
            (2, 5, "assistant", "hi"), (2, 5, "assistant", "hi")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.rendered for r in chat.whole_conversations(chat.repair_turns(df)).collect()}
    assert got == {1: "<|user|>\na\n\nb < |end|><|end|>\n<|assistant|>\n<|end|>\n", None: "<|system|>\nx<|end|>\n",
                   2: "<|user|>\n<|end|>\n<|assistant|>\nhi\n\nhi<|end|>\n"}
    assert chat.repair_turns(df.limit(0)).count() == 0


def test_crowded_numbers_are_cut_into_pieces(spark):
    # Turns made up for the test: one conversation without numbers, one that repeats a number, many equal rows.
    draw = random.Random(8)
    rows = [(i, turn, draw.choice([*chat.ROLES, "tool", None]), draw.choice(["a", "b", None]))
            for i, turn in [(1, None), (2, 7)] for _ in range(300)]
    rows += [(2, n, "user", "c") for n in range(20)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    keyed = df.select(F.col("conv_id").alias("key"), F.lit(0).cast("long").alias("stretch"),
                      F.coalesce("turn", F.lit(-1)).alias("number"), F.col("role").alias("known"), "role", "text")
    sizes = [r["count"] for r in chat.in_pieces(keyed, 16).groupBy("key", "stretch", "piece").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 16

    def talks(stretch: int) -> dict:
        repaired = sorted(chat.repair_turns(df, stretch).collect(), key=lambda r: (r.conv_id, r.position))
        return {i: [r for r in repaired if r.conv_id == i] for i in (1, 2)}

    cut, whole = talks(16), talks(512)
    for i in (1, 2):
        assert len({r.position for r in cut[i]}) == len(cut[i])
        assert [(r.turn, r.role, r.text) for r in cut[i]] == [(r.turn, r.role, r.text) for r in whole[i]]
        assert cost_of(cut[i]) == cost_of(whole[i])
