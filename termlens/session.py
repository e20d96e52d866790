"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "termlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext
    checkpoint dir). Only a local-mode session without one gets a fresh
    private folder; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running termlens jobs")
            root = tempfile.mkdtemp(prefix="termlens-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same for every session that shares the setting.

    A session without the setting has only its own checkpoint folder.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or checkpoint_root(spark))


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for one job's outputs.

    With ``fresh`` a unique run id is appended so that concurrent or repeated
    runs never share (or need to delete) each other's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    pieces = [root, "termlens", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(p.strip("/") if i else p for i, p in enumerate(pieces))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-file tools can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the saved copy.

    Used where several later steps read the same intermediate table: it is
    computed once, and a lost executor does not force a recomputation of
    everything before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df):
    """Like :func:`materialize`, but as compressed Parquet, for tables of many rows."""
    spark = df.sparkSession
    path = work_path(spark, "tables")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_by_value(df, column: str, values: list) -> list:
    """The rows of ``df`` that have each of ``values`` in ``column``, one table for each value.

    For several values, ``df`` is read once and saved in one part for each of
    them, so that a job that takes them one by one doesn't search all rows every time.
    """
    if len(values) < 2:
        return [df.where(F.col(column) == value) for value in values]
    spark = df.sparkSession
    path = work_path(spark, "tables")
    numbered = df.withColumn("part", F.array_position(F.array(*map(F.lit, values)), F.col(column))).where("part > 0")
    numbered.write.option("compression", "zstd").partitionBy("part").parquet(path)
    return [spark.read.schema(df.schema).parquet(f"{path}/part={i}") for i in range(1, len(values) + 1)]
