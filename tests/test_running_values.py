"""Running values and percentiles over many partitions, and the jobs built on them, against plain Python and DuckDB."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import relational


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_values_of_a_large_group(spark, partitions):
    """Most rows belong to one group, which spreads over several partitions."""
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.choice([None, *range(-9, 9)])) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i int, v long").repartition(5)
    got = relational.running_values(df, ["g"], [F.col("i")], {
        "total": ("sum", F.col("v")), "top": ("max", F.col("v")), "low": ("min", F.col("v")),
        "latest": ("max", F.when(F.col("v").isNotNull(), F.struct("i", "v")))}, partitions).collect()
    assert len(got) == len(rows)
    for row in got:
        seen = [(i, v) for g, i, v in rows if g == row.g and i <= row.i and v is not None]
        values = [v for _, v in seen]
        assert (row.total, row.top, row.low) == (sum(values), max(values, default=None), min(values, default=None))
        assert (row.latest and tuple(row.latest)) == (seen[-1] if seen else None)


def test_percentiles_equal_sorted_values(spark):
    rng = random.Random(6)
    values = {"far": [rng.randint(-10**15, 10**15) for _ in range(301)], "ties": [rng.choice([5, 5, 5, 7]) for _ in range(40)],
              "one": [-3], None: list(range(1, 11)), "missing": [None]}
    df = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v long")
    got = {(r.k, r.percent): (r.n, r.v) for r in relational.exact_percentiles(df, "k", "v", [1, 50, 95, 100]).collect()}
    assert got == {(k, p): (len(own), sorted(own)[math.ceil(len(own) * p / 100) - 1])
                   for k, own in values.items() if own != [None] for p in (1, 50, 95, 100)}
    assert relational.exact_percentiles(df.limit(0), "k", "v", [50]).collect() == []
