"""Word and bigram rows.

A group's original posts, in post order, form one word sequence, so by
default a bigram also joins the last word of a post to the first word of the
group's next post that has words. Pairs inside a post come straight from the
post's word array. Pairs between posts need each post's successor within its
group: that is a window over posts (two words each, never over individual
words), partitioned by group *and* by a contiguous range of the order key,
followed by a second, tiny window over the range ends. A group holding a
third of all posts is therefore spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.text import word_tokens

# Posts per (group, range) partition of the successor window.
ROWS_PER_RANGE = 2_000_000
# At most this many ranges per group.
MAX_RANGES = 4096


def tokenize_posts(posts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``tokens`` (the words of ``text``) and ``n_words`` to ``posts``."""
    keep = keep if keep is not None else [c for c in posts.columns if c != text]
    tokens = word_tokens(F.col(text))
    return (posts.select(*keep, tokens.alias("tokens"))
                 .withColumn("n_words", F.size("tokens")))


def explode_words(tokenized: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return tokenized.select(*keep, F.posexplode_outer("tokens").alias("pos", "word")).where(F.col("word").isNotNull())


def range_cuts(df: DataFrame, order: str, rows_per_range: int = ROWS_PER_RANGE,
               max_ranges: int = MAX_RANGES) -> list[float]:
    """Boundaries that split ``order`` into contiguous ranges of about ``rows_per_range`` rows.

    A count decides whether any cut is needed; only then one aggregate
    finds approximate quantiles of ``order`` (only that column is read).
    """
    n = df.select(order).count()
    if n <= rows_per_range:
        return []
    ranges = min(max_ranges, math.ceil(n / rows_per_range))
    probs = [k / ranges for k in range(1, ranges)]
    q = df.select(F.percentile_approx(order, probs, 20 * ranges).alias("q")).first()["q"]
    return sorted({float(v) for v in q})


def assign_ranges(df: DataFrame, order: str, cuts: list[float]) -> DataFrame:
    """Add ``__range``, the index of the contiguous ``order`` range of each row."""
    if not cuts:
        return df.withColumn("__range", F.lit(0))
    from pyspark.ml.feature import Bucketizer
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="__order_d", outputCol="__range_d")
    with_d = df.withColumn("__order_d", F.col(order).cast("double"))
    return (bucketizer.transform(with_d)
            .withColumn("__range", F.col("__range_d").cast("int"))
            .drop("__order_d", "__range_d"))


def _ends(tokenized: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    return (tokenized.where(F.col("n_words") > 0)
            .select(*group, *order, "n_words",
                    F.get("tokens", 0).alias("__first"),
                    F.get("tokens", F.col("n_words") - 1).alias("__last")))


def successor_links(tokenized: DataFrame, group: list[str], order: list[str],
                    rows_per_range: int = ROWS_PER_RANGE, with_offsets: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Pairs joining each post's last word to the first word of the group's next post.

    Returns ``(links, offsets)``: ``links`` has the group columns, ``word1``,
    ``word2`` and, with ``with_offsets``, ``seq`` (the pair's index in the
    group's word sequence); ``offsets`` then gives each post's first word
    index in that sequence (``__offset``), keyed by group and order columns.
    """
    cuts = range_cuts(tokenized, order[0], rows_per_range)
    ends = assign_ranges(_ends(tokenized, group, order), order[0], cuts)
    key = F.struct(*[F.col(c) for c in order])
    w_local = Window.partitionBy(*group, "__range").orderBy(*order)
    ends = ends.withColumn("__next", F.lead("__first").over(w_local))
    if with_offsets:
        ends = ends.withColumn("__local", F.coalesce(
            F.sum("n_words").over(w_local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_range = ends.groupBy(*group, "__range").agg(
        F.min_by("__first", key).alias("__r_first"),
        F.max_by("__last", key).alias("__r_last"),
        F.sum("n_words").alias("__r_words"),
    )
    w_ranges = Window.partitionBy(*group).orderBy("__range")
    per_range = per_range.withColumn("__r_next", F.lead("__r_first").over(w_ranges))
    if with_offsets:
        per_range = per_range.withColumn("__r_offset", F.coalesce(
            F.sum("__r_words").over(w_ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = ends.where(F.col("__next").isNotNull())
    edge = per_range.where(F.col("__r_next").isNotNull())
    if not with_offsets:
        return (inner.select(*group, F.col("__last").alias("word1"), F.col("__next").alias("word2"))
                .unionByName(edge.select(*group, F.col("__r_last").alias("word1"), F.col("__r_next").alias("word2"))),
                None)
    from termlens.operators.joins import null_safe_join
    offsets = null_safe_join(ends.select(*group, *order, "__range", "__local", "n_words", "__last", "__next"),
                             per_range.select(*group, "__range", "__r_offset"), [*group, "__range"], "inner")
    offsets = offsets.withColumn("__offset", (F.col("__local") + F.col("__r_offset")).cast("long"))
    links = (offsets.where(F.col("__next").isNotNull())
             .select(*group, (F.col("__offset") + F.col("n_words") - 1).alias("seq"),
                     F.col("__last").alias("word1"), F.col("__next").alias("word2")))
    edge_links = edge.select(*group, (F.col("__r_offset") + F.col("__r_words") - 1).cast("long").alias("seq"),
                             F.col("__r_last").alias("word1"), F.col("__r_next").alias("word2"))
    return links.unionByName(edge_links), offsets.select(*group, *order, "__offset")


def within_post_pairs(tokenized: DataFrame, group: list[str], extra: list[str] | None = None) -> DataFrame:
    """Adjacent word pairs inside each post: group columns, ``pos``, ``word1``, ``word2``."""
    extra = extra or []
    n = F.col("n_words")
    pairs = F.when(n > 1, F.arrays_zip(F.slice("tokens", 1, n - 1).alias("word1"),
                                      F.slice("tokens", 2, n - 1).alias("word2")))
    return (tokenized.select(*group, *extra, F.posexplode_outer(pairs).alias("pos", "__pair"))
            .where(F.col("__pair").isNotNull())
            .select(*group, *extra, "pos", F.col("__pair.word1").alias("word1"), F.col("__pair.word2").alias("word2")))


def bigram_rows(tokenized: DataFrame, group: list[str], order: list[str], span_posts: bool = True,
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """All bigram occurrences per group: group columns, ``word1``, ``word2``.

    With ``span_posts`` (the default) the group's posts, in ``order``, form
    one sequence and pairs also run from one post into the next.
    """
    inner = within_post_pairs(tokenized, group).drop("pos")
    if not span_posts:
        return inner
    links, _ = successor_links(tokenized, group, order, rows_per_range)
    return inner.unionByName(links)


def sequenced_bigrams(tokenized: DataFrame, group: list[str], order: list[str],
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Bigram occurrences with ``seq``, the pair's 0-based index in its group's sequence."""
    links, offsets = successor_links(tokenized, group, order, rows_per_range, with_offsets=True)
    from termlens.operators.joins import null_safe_join
    placed = null_safe_join(tokenized.where(F.col("n_words") > 1), offsets, [*group, *order], "inner")
    inner = within_post_pairs(placed, group, extra=["__offset"])
    inner = inner.select(*group, (F.col("__offset") + F.col("pos")).alias("seq"), "word1", "word2")
    return inner.unionByName(links)
