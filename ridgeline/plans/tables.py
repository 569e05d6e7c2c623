"""Catalog jobs: register the project's tables and describe them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources import catalog
from ..sources.tables import table_path

PROJECT_TABLES = ["posts", "log_lines", "video_lines", "restaurants", "friend_lines", "word_pairs", "movies",
                  "viewers", "movie_ratings", "stock_days", "staff_entries", "census_people"]


def register_tables(spark: SparkSession, root: str, database: str, names=tuple(PROJECT_TABLES)) -> None:
    """Register each table in ``database`` under its own name, over its files.

    The tables are external: the catalog points at the existing Parquet data
    and nothing is copied.  A table that exists already is an error; none is dropped.
    """
    if not spark.catalog.databaseExists(database):
        catalog.create_database(spark, database, scratch_path(spark, f"db-{database}"))
    for name in names:
        full = f"`{database}`.`{name}`"
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{table_path(root, name)}'")


def describe_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Each registered table's top-level columns with position and SQL type; by default in a new database."""
    database = database or f"ridgeline_tables_{uuid4().hex}"
    register_tables(spark, root, database)
    return catalog.describe_tables(spark, database)
