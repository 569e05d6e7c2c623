"""Named Parquet tables stored one folder (or file) per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    Projections and filters written after this call reach the Parquet scan
    (column pruning and predicate pushdown), so callers select only what they use.
    """
    return spark.read.parquet(table_path(root, name))
