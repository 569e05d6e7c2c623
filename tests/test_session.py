"""Session helpers: scratch space under the checkpoint root and working databases."""

from __future__ import annotations

from ridgeline import session


def test_scratch_paths_are_fresh_and_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_round_trips(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    back = session.materialize(df, "numbers")
    assert sorted(r[0] for r in back.collect()) == [0, 1, 2, 3, 4]


def test_work_database_lives_under_the_checkpoint_root(spark):
    name = session.work_database(spark, "ridgeline_session_check")
    location = spark.sql(f"DESCRIBE DATABASE `{name}`").where("info_name = 'Location'").first()["info_value"]
    assert session.checkpoint_root(spark).split(":")[-1] in location
