"""Writing bounded reports as headed CSV and reading them back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.sources.csv import read_csv_strings, write_csv


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a bounded report as one headed CSV file in its place and return it read back.

    Values come back with their original types; doubles survive exactly
    because they are written in shortest round-trip form.
    """
    write_csv(df, path, single_file=True)
    back = read_csv_strings(df.sparkSession, path, df.columns)
    return back.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
