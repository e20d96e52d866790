"""Per-group top-k selections, chart positions and a distributed global rank.

*Count order* is ``n`` descending, then the term in Unicode Collation
Algorithm root order, then by code points. Per-group limits are written as
``row_number() <= k`` filters, which Spark turns into a partial group limit
before the shuffle, so a huge group never travels whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.operators.joins import checked_broadcast
from termlens.session import materialize


def collation_order(term: str) -> list[Column]:
    """Unicode root collation, then code points."""
    return [F.collate(F.col(term), "UNICODE"), F.col(term)]


def count_order(term: str, count: str = "n") -> list[Column]:
    return [F.col(count).desc(), *collation_order(term)]


def first_n(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "__rn") -> DataFrame:
    """At most ``k`` rows per group, the first in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).drop(name)


def top_by_count(counts: DataFrame, group: list[str], term: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows of each group in count order.

    Rows with too small a count go first, by the count alone; collation, which
    costs far more, then orders only the few that are left.
    """
    w = Window.partitionBy(*group).orderBy(F.col("n").desc())
    candidates = counts.withColumn("__place", F.rank().over(w)).where(F.col("__place") <= k).drop("__place")
    return first_n(candidates, group, count_order(term), k)


def score_pool(weighted: DataFrame, group: list[str], score: str = "tf_idf", pool: int = 15) -> DataFrame:
    """Rows whose score is exceeded by fewer than ``pool`` rows of their group.

    That is every row scoring at least the group's ``pool``-th best score
    (counted with repeats), so ties at the cut are all kept. The cut comes
    from a bounded top-``pool`` per group and is joined back, so a group
    with many tied scores never has to be ranked whole.
    """
    best = first_n(weighted.select(*group, score), group, [F.col(score).desc()], pool)
    cut = materialize(best.groupBy(*group).agg(F.min(score).alias("__cut")))
    return weighted.join(checked_broadcast(cut), group, "inner").where(F.col(score) >= F.col("__cut")).drop("__cut")


def top_by_score(weighted: DataFrame, group: list[str], term: str, pool: int = 15, k: int = 10) -> DataFrame:
    """The two-stage TF-IDF report: a pool of the ``pool`` best scores with ties,
    then the first ``k`` of the pool in count order."""
    return top_by_count(score_pool(weighted, group, "tf_idf", pool), group, term, k)


def chart_positions(selected: DataFrame, group: str, term: str, score: str = "tf_idf") -> DataFrame:
    """Add ``facet`` (dense rank of the group, root collation then code points)
    and ``position`` (place within the group by score descending, then term).

    Runs on a bounded selection (at most k rows per group); the facet rank
    ranks the distinct groups only.
    """
    groups = selected.select(group).distinct()
    facets = groups.withColumn("facet", F.dense_rank().over(Window.orderBy(*collation_order(group))).cast("int"))
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), *collation_order(term))
    placed = selected.withColumn("position", F.row_number().over(w).cast("int"))
    return placed.join(F.broadcast(facets), group, "inner")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` giving each row's position in one global ``order``.

    The sort is range-partitioned across tasks (no single-partition window):
    each sorted partition is tagged with its id and row index, checkpointed
    to the shared checkpoint folder so that a lost task cannot reshuffle the
    order, and the partition sizes (one row per partition) are turned into
    offsets.
    """
    from termlens.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("__pid").agg(F.count("*").alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__size").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__pid", "__offset")
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__offset") + local + 1).cast("long"))
            .drop("__pid", "__mid", "__offset"))


def with_tie_score(df: DataFrame, score: str, name: str = "tie_score", tolerance: float = 1e-12,
                   rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``name``, equal for all scores that are tied, and otherwise in the order of ``score``.

    Scores tie if the next greater one is within the relative ``tolerance``,
    or tied to one that is. They get the greatest score of their chain.
    """
    placed = global_rank(df.select(F.col(score).alias("value")).distinct(), [F.desc("value")], "at")
    above = placed.select((F.col("at") + 1).alias("at"), F.col("value").alias("higher"))
    starts = (placed.join(above, "at", "left").withColumn("block", F.floor(F.col("at") / rows_per_block))
              .withColumn("start", F.when(F.col("higher").isNull() | (F.col("higher") - F.col("value") > tolerance * F.abs("higher")), F.col("value"))))
    # A chain may run on from the block before: the last start of each block is known to the next ones.
    last = lambda column, window: F.last(column, ignorenulls=True).over(window)
    blocks = starts.groupBy("block").agg(F.min("start").alias("last_start")).withColumn(
        "before", last("last_start", Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))).drop("last_start")
    tied = (starts.withColumn("start", last("start", Window.partitionBy("block").orderBy("at")))
            .join(F.broadcast(blocks), "block").select("value", F.coalesce("start", "before").alias(name)))
    return df.join(tied, df[score] == tied["value"]).drop("value")
