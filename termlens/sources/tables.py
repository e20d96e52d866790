"""Named Parquet tables in a folder, and the raw posts schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw export schema: one row per post per daily export.
POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("party_affiliation", T.StringType()),
    T.StructField("date_assumed_office", T.StringType()),
    T.StructField("office_title", T.StringType()),
])
POSTS_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

ROSTER_SCHEMA = T.StructType([
    T.StructField("state_abbrev", T.StringType()),
    T.StructField("governor", T.StringType()),
    T.StructField("party_affiliation", T.StringType()),
    T.StructField("date_assumed_office", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
