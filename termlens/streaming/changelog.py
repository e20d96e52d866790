"""Keyed change logs written by ``foreachBatch``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.sources.outputs import write_once


def batch_writer(path: str, transform=None):
    """A ``foreachBatch`` function writing each batch under ``path/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        log_batch(out, path, batch_id)
    return write


def log_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to the log at ``path``.

    A batch may be replayed after a stop. One that was logged, always whole,
    is left as it is, so that a replay neither loses nor doubles rows.
    """
    write_once(rows.sparkSession, f"{path}/batch_id={batch_id}", rows.write.parquet)


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches of a change log with their ``batch_id`` (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_by_key(log: DataFrame, key: list[str], order: str = "batch_id") -> DataFrame:
    """For each key, the row from the greatest ``order`` value."""
    others = [c for c in log.columns if c not in key]
    packed = F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others if c != order])
    best = log.groupBy(*key).agg(F.max(packed).alias("__b"))
    return best.select(*key, *[F.col(f"__b.{c}").alias(c) for c in others if c != order])
