"""Removal of lines that several documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.texts import ascii_lower, let
from termlens.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the smallest id.

    Lines count as equal when they differ only in the case of A-Z and in white
    space around them; shorter ones than ``min_chars`` always stay. Adds
    ``n_lines`` (before dropping) and ``n_dropped``. A null text is one empty
    line. Rows without an id keep all lines and don't count as documents.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    places = (docs.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.posexplode(lines).alias("at", "line"))
              .select("id", "at", F.btrim(ascii_lower(F.col("line")), F.lit(WHITE_SPACE)).alias("key"))
              .where(F.length("key") >= min_chars)
              .select("id", "at", F.xxhash64("key").alias("key"), F.xxhash64(F.lit(1), "key").alias("check")))
    holders = F.count_distinct("id") if min_docs > 2 else F.when(F.min("id") < F.max("id"), 2).otherwise(1)
    shared = (places.groupBy("key", "check").agg(F.min("id").alias("keeper"), holders.alias("holders"))
              .where(F.col("holders") >= min_docs).drop("holders"))
    dropped = (places.join(shared, ["key", "check"]).where("id > keeper")
               .groupBy("id").agg(F.collect_set("at").alias("__dropped")))
    out = docs.join(dropped.withColumnRenamed("id", "__id"), F.col(id_col) == F.col("__id"), "left")
    kept = let(lines, lambda each: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(each) - 1), F.col("__dropped")), lambda i: F.get(each, i)))
    return (out.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
        "__text": F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
    }).withColumn("n_dropped", F.greatest("n_dropped", F.lit(0)))
        .withColumn(text_col, F.col("__text")).drop("__text", "__dropped", "__id"))


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and the digest of what stays of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
