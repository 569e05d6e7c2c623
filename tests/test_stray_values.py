"""Values that used to slip through: line breaks inside CSV values, classes that don't exist, large positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridgeline.operators import relational
from ridgeline.plans import census, stocks
from ridgeline.session import work_database


def test_line_break_inside_a_csv_value(spark, tmp_dir):
    rows = [("1", "two\nlines"), ("2", 'a "quoted" one'), ("3", "?")]
    spark.createDataFrame(rows, "person_id string, note string").coalesce(1).write.options(
        header=True, escape='"', quoteAll=True).csv(f"{tmp_dir}/extract")
    found = {r.column_name: tuple(r)[1:] for r in census.profile_census_csv(spark, f"{tmp_dir}/extract", f"{tmp_dir}/typed").collect()}
    assert found == {"person_id": ("bigint", 0, 3), "note": ("string", 1, 2)}
    assert {(r.person_id, r.note) for r in spark.read.parquet(f"{tmp_dir}/typed").collect()} == {
        (1, "two\nlines"), (2, 'a "quoted" one'), (3, None)}


def test_classes_beyond_the_last_level_are_left_out(spark, tmp_dir, sf001):
    people = spark.read.parquet(f"{sf001}/census_people.parquet")
    stray = people.limit(1).withColumn("education_num", F.lit("400"))
    people.unionByName(stray).write.parquet(f"{tmp_dir}/census_people.parquet")
    got = {r["class"] for r in census.census_multinomial_regression(spark, tmp_dir).collect()}
    assert got == {r["class"] for r in census.census_multinomial_regression(spark, sf001).collect()} and max(got) <= 15


def test_positions_are_long(spark):
    assert dict(relational.with_positions(spark.range(3), [F.col("id")]).dtypes)["pos"] == "bigint"


def test_export_reports_violations_and_reads_in_parts(spark, sf001):
    url, name = stocks.private_database_url("quotes"), "quotes_with_report"
    violations, back = stocks.export_quotes(spark, stocks.quotes(spark, sf001), url, "STOCK_DAYS", stocks.DERBY_DRIVER, name)
    assert violations.count() == spark.table(f"{work_database(spark)}.{name}_violations").count() > 0
    assert {r.problem for r in violations.select("problem").distinct().collect()} == {"duplicate_key", "null_value"}
    assert back.rdd.getNumPartitions() > 4
