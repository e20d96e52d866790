"""Typed checkpoints: save a table with its schema and reload it in a later job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.outputs import replace_output


def write_checkpoint(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet in the place of whatever ``path`` holds."""
    writer = df.write.option("compression", "zstd")
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    replace_output(df.sparkSession, path, writer.parquet)


def read_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """Reload a checkpoint written by :func:`write_checkpoint`."""
    return spark.read.parquet(path)
