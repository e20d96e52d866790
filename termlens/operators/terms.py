"""Term counts, group totals and TF-IDF weights.

A TF-IDF document is a whole group (an author's or a party's posts):
``tf = n / (sum of n over the group's cleaned rows)``,
``idf = ln(groups / groups having the term)``, unsmoothed, so a term every
group uses scores 0. ``total`` carries the group's token count *before*
exclusion and is reported beside the weights, but ``tf`` divides by the
cleaned sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.operators.joins import checked_broadcast, null_safe_join
from termlens.session import materialize


def term_counts(rows: DataFrame, group: list[str], terms: list[str]) -> DataFrame:
    """Occurrences per group and term (partial aggregation before the shuffle)."""
    return rows.groupBy(*group, *terms).agg(F.count("*").alias("n"))


def summed_counts(counts: DataFrame, group: list[str], terms: list[str]) -> DataFrame:
    """Occurrences per group and term, from counts by finer groups."""
    return counts.groupBy(*group, *terms).agg(F.sum("n").alias("n"))


def group_totals(counts: DataFrame, group: list[str], name: str = "total") -> DataFrame:
    """The sum of ``n`` per group, from already aggregated counts."""
    return counts.groupBy(*group).agg(F.sum("n").alias(name))


def attach_totals(counts: DataFrame, totals: DataFrame, group: list[str]) -> DataFrame:
    """Put the group's total on every term row; null groups match null groups."""
    return null_safe_join(counts, checked_broadcast(materialize(totals)), group, "left")


def tf_idf(counts: DataFrame, group: list[str], term: str, within: list[str] | None = None) -> DataFrame:
    """Add ``tf``, ``idf`` and ``tf_idf`` over cleaned counts; rows of a null group are dropped.

    With ``within``, each value of those columns is a corpus of its own.

    The number of groups holding a term comes from a window partitioned by
    the term, whose partitions hold at most one row per group; per-group
    sums come from an aggregate joined back, not from a window over a
    possibly huge group.
    """
    not_null = F.lit(True)
    for g in group:
        not_null = not_null & F.col(g).isNotNull()
    kept = counts.where(not_null)
    within = within or []
    sums = materialize(kept.groupBy(*within, *group).agg(F.sum("n").alias("__sum")))
    if within:
        sums = sums.join(sums.groupBy(*within).agg(F.count("*").cast("double").alias("__groups")), within)
        n_groups = F.col("__groups")
    else:
        n_groups = sums.select(F.count("*").cast("double")).scalar()
    weighted = kept.join(checked_broadcast(sums), [*within, *group], "inner")
    df = F.count("*").over(Window.partitionBy(*within, term))
    return (weighted
            .withColumn("tf", F.col("n") / F.col("__sum"))
            .withColumn("idf", F.log(n_groups / df))
            .withColumn("tf_idf", F.col("tf") * F.col("idf"))
            .drop("__sum", "__groups"))
