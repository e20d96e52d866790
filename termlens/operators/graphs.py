"""Graph and similarity building blocks: Gram matrices between groups,
connected components and PageRank, all as distributed iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.operators.joins import checked_broadcast
from termlens.operators.ranking import global_rank
from termlens.session import materialize


def gram(rows: DataFrame, group: str, term: str, value: str) -> DataFrame:
    """Dot products between groups' term vectors: ``group_a``, ``group_b`` (a < b) and ``dot``, plus the
    diagonal as ``group_a == group_b``.

    The group x term matrix is multiplied by its transpose as a distributed
    block matrix, so no pair of groups is ever listed per term.
    """
    from pyspark.mllib.linalg.distributed import CoordinateMatrix, MatrixEntry

    spark = rows.sparkSession
    groups = global_rank(rows.select(group).distinct(), [F.col(group)], "__gi")
    gidx = checked_broadcast(groups.withColumn("__gi", F.col("__gi") - 1))
    terms = global_rank(rows.select(term).distinct(), [F.col(term)], "__ti")
    n_terms = terms.count()
    n_groups = gidx.count()
    entries = (rows.join(gidx, group).join(terms, term)
               .select((F.col("__ti") - 1).alias("i"), F.col("__gi").alias("j"), F.col(value).cast("double").alias("v")))
    matrix = CoordinateMatrix(entries.rdd.map(lambda r: MatrixEntry(r[0], r[1], r[2])), n_terms, n_groups)
    blocks = matrix.toBlockMatrix(rowsPerBlock=4096, colsPerBlock=int(min(n_groups, 1024)) or 1)
    product = blocks.transpose().multiply(blocks).toCoordinateMatrix().entries
    dots = spark.createDataFrame(product.map(lambda e: (int(e.i), int(e.j), float(e.value))), "a long, b long, dot double")
    names_a = gidx.select(F.col("__gi").alias("a"), F.col(group).alias("group_a"))
    names_b = gidx.select(F.col("__gi").alias("b"), F.col(group).alias("group_b"))
    return materialize(dots.where(F.col("a") <= F.col("b")).join(names_a, "a").join(names_b, "b")
                       .select("group_a", "group_b", "dot"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex``, ``component``: each vertex labelled with the smallest vertex of its component.

    ``edges`` (``src``, ``dst``) are undirected. Each pass links every vertex's
    larger neighbours, then its smaller ones, to the smallest it knows, until
    all components are stars. The number of passes grows with the logarithm of
    the longest chain, and each pass is checkpointed to cut lineage.
    """
    def linked(pairs: DataFrame, low) -> DataFrame:
        return pairs.select("hi", low.alias("lo")).where("hi > lo").distinct()

    def fingerprint(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()

    stars = materialize(linked(edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")),
                               F.col("lo")))
    before, now = None, fingerprint(stars)
    while now != before:
        both = stars.select(F.col("hi").alias("at"), F.col("lo").alias("near")).unionByName(
            stars.select(F.col("lo").alias("at"), F.col("hi").alias("near")))
        lowest = both.groupBy("at").agg(F.min("near").alias("low"))
        larger = linked(both.join(lowest, "at").where("near > at").withColumnRenamed("near", "hi"),
                        F.least("at", "low"))
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = larger.join(lowest, "hi")
        stars = materialize(linked(smaller.select("hi", "low").unionByName(
            smaller.select(F.col("lo").alias("hi"), "low")), F.col("low")))
        before, now = now, fingerprint(stars)
    return vertices.join(stars.withColumnRenamed("hi", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("lo", "vertex").alias("component"))


def pagerank(edges: DataFrame, group: str, damping: float = 0.85, tolerance: float = 1e-10,
             check_every: int = 5, max_iterations: int = 2000, nodes: DataFrame | None = None) -> DataFrame:
    """PageRank per ``group`` over weighted directed edges (``src``, ``dst``, ``weight``).

    Teleport is uniform over each group's nodes; transitions are proportional
    to edge weight. ``nodes`` (``group``, ``node``) lists all nodes where some
    have no out-edge: these pass their score evenly to all nodes. Iterates until
    no score changes by more than ``tolerance`` between two iterations,
    checking (and checkpointing) every ``check_every`` iterations.
    Returns ``group``, ``node``, ``score``.
    """
    out_w = edges.groupBy(group, "src").agg(F.sum("weight").alias("__out"))
    links = materialize(edges.join(out_w, [group, "src"]).select(
        group, "src", "dst", (F.col("weight") / F.col("__out")).alias("__p")))
    sinks = nodes is not None
    nodes = nodes.distinct() if sinks else links.select(group, F.col("src").alias("node")).distinct()
    sizes = nodes.groupBy(group).agg(F.count("*").alias("__n"))
    ranks = materialize(nodes.join(sizes, group).select(group, "node", (1.0 / F.col("__n")).alias("score"), "__n"))
    done = 0
    while done < max_iterations:
        current = ranks
        for _ in range(check_every):
            previous = current.select(group, "node", F.col("score").alias("__prev"), "__n")
            contrib = (links.join(previous.select(group, F.col("node").alias("src"), "__prev"), [group, "src"])
                       .groupBy(group, F.col("dst").alias("node")).agg(F.sum(F.col("__prev") * F.col("__p")).alias("__in")))
            current = (previous.join(contrib, [group, "node"], "left")
                       .select(group, "node", "__n", "__prev",
                               ((1 - damping) / F.col("__n") + damping * F.coalesce("__in", F.lit(0.0))).alias("score")))
        current = materialize(current)
        done += check_every
        delta = current.agg(F.max(F.abs(F.col("score") - F.col("__prev")))).first()[0]
        ranks = current.select(group, "node", "score", "__n")
        if delta is None or delta <= tolerance:
            if not sinks:
                return ranks.select(group, "node", "score")
            # What sinks hold back would reach all nodes alike, as teleport does. So it only
            # scales the scores, which sum to 1 again after division by what is left.
            left = ranks.groupBy(group).agg(F.sum("score").alias("__left"))
            return ranks.join(F.broadcast(left), group).select(group, "node", (F.col("score") / F.col("__left")).alias("score"))
    raise RuntimeError("PageRank did not converge")
