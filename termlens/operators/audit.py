"""Data-quality audits and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.operators.joins import checked_broadcast


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: name, 1-based position, Spark type,
    row count and null count, from a single aggregate pass."""
    fields = df.schema.fields
    aggs = [F.count("*").alias("__rows")] + [
        F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"__n{i}") for i, f in enumerate(fields)]
    stats = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").alias("row_count"), F.col(f"__n{i}").alias("null_count"))
        for i, f in enumerate(fields)])
    return stats.select(F.inline(entries)).select(
        "column_name", F.col("position").cast("int"), "data_type",
        F.col("row_count").cast("long"), F.col("null_count").cast("long"))


def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key value (null is a group of its own)."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def missing_party_counts(current: DataFrame) -> DataFrame:
    """Current posts whose own party is null, per state (empty strings are not null)."""
    return count_by(current.where(F.col("party_affiliation").isNull()), ["state"])


def party_conflicts(current: DataFrame, officials: DataFrame) -> DataFrame:
    """Post-roster pairs on the same code whose non-null parties differ exactly."""
    r = checked_broadcast(officials.select(F.col("state_abbrev").alias("__code"),
                                           F.col("party_affiliation").alias("roster_party"), "governor"))
    joined = current.join(r, current["abbreviation"] == F.col("__code"), "inner")
    return (joined.where(F.col("party_affiliation").isNotNull() & F.col("roster_party").isNotNull()
                         & (F.col("party_affiliation") != F.col("roster_party")))
            .select("post_id", "abbreviation", F.col("party_affiliation").alias("post_party"),
                    "roster_party", "governor"))


def unmatched_codes(current: DataFrame, officials: DataFrame) -> DataFrame:
    """Current posts whose code matches no roster code exactly, per code as written."""
    codes = checked_broadcast(officials.select(F.col("state_abbrev").alias("__code")).distinct())
    unmatched = current.join(codes, current["abbreviation"] == F.col("__code"), "left_anti")
    return count_by(unmatched, ["abbreviation"])


def roster_fanout(current: DataFrame, officials: DataFrame) -> DataFrame:
    """Roster codes listed more than once, the posts they match and the rows the join adds."""
    repeated = (officials.groupBy("state_abbrev").agg(F.count("*").alias("roster_rows"))
                .where(F.col("roster_rows") >= 2))
    posts = (current.join(checked_broadcast(repeated.select(F.col("state_abbrev").alias("__code"))),
                          current["abbreviation"] == F.col("__code"), "inner")
             .groupBy("__code").agg(F.count("*").alias("posts")))
    out = repeated.join(posts, repeated["state_abbrev"] == posts["__code"], "left")
    posts_n = F.coalesce(F.col("posts"), F.lit(0)).cast("long")
    return out.select("state_abbrev", F.col("roster_rows").cast("long"), posts_n.alias("posts"),
                      (posts_n * (F.col("roster_rows") - 1)).cast("long").alias("extra_rows"))
