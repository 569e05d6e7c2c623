"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ridgeline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs never depend on the session time zone for their results, but UTC
    keeps printed timestamps readable.  On a cluster leave ``master`` unset so
    the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold some session settings for the length of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs that must cut lineage or stage intermediate tables write below it, so
    the data survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ridgeline-{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_database(spark: SparkSession, name: str = "ridgeline_work") -> str:
    """A catalog database whose files live under the shared checkpoint root.

    Jobs that build their own working tables use it, so the tables land on
    shared storage whatever the session's default warehouse is.
    """
    if not spark.catalog.databaseExists(name):
        where = scratch_path(spark, f"db-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{where}'")
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Used for intermediate tables that later steps read several times: the work
    is done once, the lineage is cut, and a lost executor re-reads the table
    instead of recomputing it.  Each call writes a fresh folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
