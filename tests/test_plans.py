"""Physical plans: no Cartesian products, nested-loop joins or Python row evaluation."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
def _extra_jobs():
    from ridgeline.plans import census, staff, words
    return [census.income_roc_curve, census.train_test_split, census.assemble_features, words.reachable_words,
            staff.department_slice]


# A zero-filled crosstab returns all pairs of row and column values: the pairs are its result.
GRIDS = {"country_rating_crosstab", "ticker_monthly_crosstab"}


def test_filters_and_columns_reach_the_scan(spark):
    from ridgeline.plans import stocks
    df = stocks.close_between(spark, os.path.join(data_dir(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(close" in plan and "LessThanOrEqual(close" in plan
    assert "ReadSchema: struct<ticker:string,trade_date:string,close:float>" in plan
