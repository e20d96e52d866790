"""Headed CSV in and out.

Writing keeps every value byte for byte: quotes are doubled, fields with new
lines are quoted, surrounding white space is kept, nulls are written as
``NA`` and timestamps as ISO 8601 UTC with six fraction digits and a ``Z``.
Reading with a fixed all-text schema gives those values back; the only loss
is that an empty value or one that is exactly ``NA`` reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlens.sources.outputs import replace_output

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_COMMON = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "NA",
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write ``df`` as headed CSV in the place of whatever ``path`` holds.

    ``single_file`` coalesces to one part; use it only for bounded reports.
    ``compression`` may be ``gzip``, which every reader of this module takes too.
    """
    out = df.coalesce(1) if single_file else df
    writer = (out.write.options(**_COMMON)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("quoteAll", "false")
              .option("compression", compression)
              .option("emptyValue", '""'))
    replace_output(df.sparkSession, path, writer.csv)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str], nulls: bool = True) -> DataFrame:
    """Read headed CSV with every column as text; nothing is trimmed.

    Empty fields and ``NA`` become null, or without ``nulls`` stay as written.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.options(**_COMMON)
          .option("multiLine", "true")
          .option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "NA" if nulls else "\x00")
          .schema(schema)
          .csv(path))
    if not nulls:
        return df.select([F.coalesce(c, F.lit("")).alias(c) for c in columns])
    return df.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed dimension CSV, trimming fields and inferring column types.

    A column is a date only when every non-null value is a valid
    ``YYYY-MM-DD`` date; every other column stays text. Integers and
    decimals are not inferred, so codes such as ``007`` keep their zeros.
    """
    raw = (spark.read.options(**_COMMON)
           .option("multiLine", "true")
           .option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "true")
           .option("ignoreTrailingWhiteSpace", "true")
           .csv(path))
    trimmed = raw.select([
        F.when(F.regexp_replace(F.col(f"`{c}`"), r"^\s+|\s+$", "").isin("", "NA"), F.lit(None))
         .otherwise(F.regexp_replace(F.col(f"`{c}`"), r"^\s+|\s+$", "")).alias(c)
        for c in raw.columns
    ])
    date_re = r"^\d{4}-\d{2}-\d{2}$"
    checks = trimmed.agg(*[
        F.bool_and(F.col(f"`{c}`").isNull()
                   | (F.col(f"`{c}`").rlike(date_re)
                      & F.try_to_date(F.col(f"`{c}`"), "yyyy-MM-dd").isNotNull())).alias(c)
        for c in trimmed.columns
    ]).first()
    return trimmed.select([
        (F.to_date(F.col(f"`{c}`"), "yyyy-MM-dd") if checks[c] and _any_value(trimmed, c) else F.col(f"`{c}`")).alias(c)
        for c in trimmed.columns
    ])


def _any_value(df: DataFrame, column: str) -> bool:
    return df.where(F.col(f"`{column}`").isNotNull()).limit(1).count() > 0
