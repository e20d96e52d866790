"""Outputs and job state that keep their place from run to run.

An output is written beside its place and then moved there, so readers see
either the old or the new one, whole, and a run that fails changes nothing.
Nothing is deleted: what stood there before is moved aside, to a hidden
neighbour named ``.<name>.replaced-<id>``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.session import shared_root

FILE_COLUMNS = ["path", "modificationTime", "length"]


def output_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """The place of an output of the jobs that read ``folder``, the same in every run.

    It lies under ``spark.checkpoint.dir``, apart from the outputs made from other folders.
    """
    folder = folder.rstrip("/")
    own = f"{folder.rsplit('/', 1)[-1]}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    return "/".join([shared_root(spark).rstrip("/"), "termlens", own, *parts])


def _file_system(spark: SparkSession, path: str):
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path, to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _beside(path: str, what: str) -> str:
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/.{name}.{what}-{uuid.uuid4().hex[:12]}"


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Put what ``write(path)`` writes in the place of whatever ``path`` holds."""
    to_path, files = _file_system(spark, path)
    new = _beside(path, "new")
    write(new)
    if files.exists(to_path(path)) and not files.rename(to_path(path), to_path(_beside(path, "replaced"))):
        raise OSError(f"cannot move the earlier output at {path} aside")
    if not files.rename(to_path(new), to_path(path)):
        raise OSError(f"cannot move {new} to {path}")
    spark.catalog.refreshByPath(path)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Like :func:`replace_output`, but an output that is already there stays, as the same work gave it."""
    to_path, files = _file_system(spark, path)
    if not files.exists(to_path(path)):
        replace_output(spark, path, write)


def source_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``path, modificationTime, length`` of the files of some tables; their content is not read."""
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p).select(*FILE_COLUMNS) for p in paths]
    return reduce(DataFrame.unionByName, listed)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def resumable_state(spark: SparkSession, base: str, *sources: str) -> str:
    """The state folder under ``base`` of a job that reads the tables at ``sources`` bit by bit.

    It stays the same while files are only added, so a restarted job goes on
    where it stopped. Once a file that it has seen is changed or gone, the state
    no longer describes the source, and the job starts anew in another folder.
    """
    now, seen = source_files(spark, *sources), read_if_written(spark, f"{base}/seen")
    generation = 1
    if seen is not None:
        generation = seen.agg(F.max("generation")).first()[0]
        known = seen.where(F.col("generation") == generation)
        if known.join(now, FILE_COLUMNS, "left_anti").isEmpty():
            now = now.join(known, FILE_COLUMNS, "left_anti")
        else:
            generation += 1
    if not now.isEmpty():
        now.withColumn("generation", F.lit(generation)).write.mode("append").parquet(f"{base}/seen")
    return f"{base}/state-{generation}"
