"""How the authors' distinctive words changed from export to export.

The report as of every export comes from one pass over the posts. A post adds
its words from the export that brought its current text until the one that
replaced it. Summed over exports, these changes give each word's count as of
each export, and the report is then ranked for all exports at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.functions.text import name_pieces
from termlens.operators.enrich import enrich_with_roster
from termlens.operators.joins import checked_broadcast
from termlens.operators.lexicons import exclude_words, exclusion_words, lexicon_bound
from termlens.operators.ranking import count_order, top_by_score
from termlens.operators.terms import tf_idf
from termlens.operators.tokens import explode_words, tokenize_posts
from termlens.plans import analysis as A
from termlens.plans.inputs import places, raw_posts, roster, stop_words
from termlens.session import materialize, saved_table

CONTENT = ["text", "retweet_text", "abbreviation"]


def periods(posts: DataFrame) -> DataFrame:
    """``post_id, since, until`` and the content that was current from export ``since`` until export ``until``.

    ``posts`` has the number of each row's export as ``export``. Current is the
    latest capture in the exports so far. ``until`` is null for what stays.
    """
    captured = F.struct("collected_at", *CONTENT)
    by_export = Window.partitionBy("post_id").orderBy("export")
    # Repeated captures of an export are combined before the rows are sent.
    current = (posts.groupBy("post_id", "export").agg(F.max(captured).alias("row"))
               .withColumn("row", F.max("row").over(by_export)))
    content = F.struct(*[F.col(f"row.{c}") for c in CONTENT])
    return (current.withColumn("content", content)
            .withColumn("same", F.col("content").eqNullSafe(F.lag("content").over(by_export)) & (F.row_number().over(by_export) > 1))
            .where("NOT same").select("post_id", F.col("export").alias("since"), F.lead("export").over(by_export).alias("until"), "content.*"))


def as_of(changes: DataFrame, keys: list[str], exports: int) -> DataFrame:
    """``export``, ``keys`` and ``n``, the sum of the changes so far, for every export where it is not 0.

    ``changes`` has ``keys``, the ``export`` of each change and its amount ``n``.
    """
    by_export = Window.partitionBy(*keys).orderBy("export")
    summed = changes.groupBy(*keys, "export").agg(F.sum("n").alias("n"))
    return (summed.select(*keys, F.sum("n").over(by_export).alias("n"), F.sequence(
                "export", F.coalesce(F.lead("export").over(by_export), F.lit(exports + 1)) - 1).alias("export"))
            .where("n > 0").select(*keys, "n", F.explode("export").alias("export")))


def starts_and_ends(rows: DataFrame) -> DataFrame:
    """Each row of a period twice: with ``n`` 1 at the export where it begins and -1 where it ends."""
    ends = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("export"), F.lit(-1).alias("n")))
    both = F.array_compact(F.array(F.struct(F.col("since").alias("export"), F.lit(1).alias("n")), ends))
    return rows.withColumn("change", F.explode(both)).select("*", "change.*").drop("change", "since", "until")


def report_changes(reports: DataFrame, exports: int) -> DataFrame:
    """``export, speaker, word, place, previous_place, change`` from the ``place`` of words in numbered reports."""
    before = reports.where(F.col("export") < exports).select((F.col("export") + 1).alias("export"), A.GROUP, "word",
                                                             F.lit(None).cast("int").alias("place"), F.col("place").alias("previous_place"))
    both = reports.withColumn("previous_place", F.lit(None).cast("int")).select(*before.columns).unionByName(before)
    return (both.groupBy("export", A.GROUP, "word").agg(F.max("place").alias("place"), F.max("previous_place").alias("previous_place"))
            .withColumn("change", F.when(F.col("place").isNull(), "left").when(F.col("previous_place").isNull(), "entered").otherwise("stayed")))


def report_changes_by_export(spark: SparkSession, folder: str) -> DataFrame:
    """The authors' distinctive words as of every export, and which of them entered, stayed or left."""
    posts = raw_posts(spark, folder).select("post_id", "snapshot", "collected_at", *CONTENT)
    # One row for each export.
    numbered = materialize(posts.select("snapshot").distinct().withColumn("export", F.row_number().over(Window.orderBy("snapshot"))))
    exports = numbered.count()
    stop, gazetteer, officials = stop_words(spark, folder), places(spark, folder), roster(spark, folder)
    current = periods(posts.join(checked_broadcast(numbered), "snapshot").drop("snapshot")).where("retweet_text IS NULL")
    originals = saved_table(enrich_with_roster(current, officials).select(A.GROUP, "governor", "since", "until", "text"))

    words = explode_words(tokenize_posts(originals, keep=[A.GROUP, "since", "until"]), [A.GROUP, "since", "until"])
    # Counted by period first, so that each is doubled only once.
    counted = words.groupBy(A.GROUP, "word", "since", "until").agg(F.count("*").alias("times"))
    changes = starts_and_ends(counted).withColumn("n", F.col("n") * F.col("times")).drop("times")
    listed = exclude_words(changes, exclusion_words(stop, gazetteer), "word", lexicon_bound(stop, gazetteer))
    authors = as_of(starts_and_ends(originals.groupBy("governor", "since", "until").agg(F.count("*").alias("times")))
                    .withColumn("n", F.col("n") * F.col("times")), ["governor"], exports)
    names = authors.select("export", F.explode(name_pieces("governor")).alias("word")).distinct()
    counts = as_of(listed, [A.GROUP, "word"], exports).join(checked_broadcast(materialize(names)), ["export", "word"], "left_anti")

    weighted = materialize(tf_idf(saved_table(counts), [A.GROUP], "word", within=["export"]))
    place = F.row_number().over(Window.partitionBy("export", A.GROUP).orderBy(*count_order("word"))).cast("int")
    reports = top_by_score(weighted, ["export", A.GROUP], "word").select("export", A.GROUP, "word", place.alias("place"))
    return (report_changes(materialize(reports), exports).join(checked_broadcast(numbered), "export")
            .select("snapshot", A.GROUP, "word", "place", "previous_place", "change"))
