"""Session settings the loader relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every loader session needs: UTC clock, adaptive execution with
# skew handling, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the loader."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and loader output.

    It is the cluster's ``spark.checkpoint.dir``. Where that is unset, a
    folder under the session's warehouse directory is used and registered as
    the checkpoint directory, so ``checkpoint()`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_sluice_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work root for one job's output."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared
    work folder. Used for the small, reused planning tables (the manifest of
    files and their verdicts), so each is computed once per job and later
    steps plan against a plain scan instead of the whole derivation."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, partition_by: str | None = None) -> str:
    """Write a DataFrame once as Parquet into the shared work folder, for content that
    several steps read; returns its path. With ``partition_by``, each value of that column
    gets a folder of its own, in few files of even size."""
    path = fresh_folder(df.sparkSession, "stored")
    if partition_by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by).parquet(path)
    return path
