"""Whole-analysis jobs: read the enriched table once and write every report.

Each run tokenizes the original posts once, saves the cleaned word
and bigram tables and their weights once, and writes four headed CSV
reports plus two chart-data tables (Parquet), each in the place of the
output of an earlier run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.operators.ranking import chart_positions, count_order, score_pool, top_by_score
from termlens.plans import analysis as A
from termlens.plans.ingest import posts_by_officeholder, prepare, prepared_posts, read_posts_csv, typed_posts
from termlens.plans.inputs import original_posts, places, roster, stop_words
from termlens.plans.reports import write_report
from termlens.sources.checkpoint import read_checkpoint, write_checkpoint
from termlens.sources.csv import read_csv_inferred
from termlens.sources.outputs import output_path
from termlens.session import saved_table


def run_analysis(enriched: DataFrame, grouping: A.Grouping, out_dir: str, stop_words: DataFrame,
                 places: DataFrame | None = None, officials: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the six outputs of one analysis under ``out_dir``; return each by name, as saved."""
    return write_outputs(A.build_corpus(original_posts(enriched), grouping, stop_words, places, officials), grouping, out_dir)


def run_both_analyses(enriched: DataFrame, out_dir: str, stop_words: DataFrame, places: DataFrame,
                      officials: DataFrame) -> dict[str, DataFrame]:
    """The outputs of the author and the party analysis of the same posts, which are tokenized and counted once."""
    groupings = [A.by_author(), A.by_party()]
    corpora = A.build_corpora(original_posts(enriched), groupings, stop_words, places, officials)
    return reduce(lambda a, b: a | b, [write_outputs(c, g, out_dir) for c, g in zip(corpora, groupings)])


def write_outputs(corpus: A.Corpus, grouping: A.Grouping, out_dir: str) -> dict[str, DataFrame]:
    """Write the reports and chart data of a corpus under ``out_dir``; return each by name, as saved."""
    words, bigrams = A.clean_word_counts(corpus), A.clean_bigram_counts(corpus)
    w_words, w_bigrams = A.weighted_terms(words, "word"), A.weighted_terms(bigrams, "bigram")
    # The smaller pool of a chart lies within that of the report.
    w_words, w_bigrams = (saved_table(score_pool(w, [A.GROUP], pool=15)) for w in (w_words, w_bigrams))
    best = lambda weighted, term, pool: top_by_score(weighted, [A.GROUP], term, pool, 10)
    report = lambda chosen, term: chosen.select(A.GROUP, term, "n", "total", "tf", "idf", "tf_idf")
    chart = lambda chosen, term: (chart_positions(chosen.select(A.GROUP, term, "tf_idf"), A.GROUP, term)
                                  .select(A.GROUP, term, "tf_idf", "facet", "position"))
    best_words = best(w_words, "word", 15)
    reports = {
        "top_words": A.top_terms(words, "word"),
        "top_bigrams": A.top_terms(bigrams, "bigram", keep_total=True),
        "tfidf_words": report(best_words, "word"),
        "tfidf_bigrams": report(best(w_bigrams, "bigram", 15), "bigram"),
    }
    charts = {
        "word_chart_data": chart(best_words, "word"),
        "bigram_chart_data": chart(best(w_bigrams, "bigram", 10), "bigram"),
    }
    saved = {}
    for name, df in reports.items():
        saved[f"{name}_by_{grouping.name}"] = write_report(df, f"{out_dir}/{name}_by_{grouping.name}")
    for name, df in charts.items():
        path = f"{out_dir}/{name}_by_{grouping.name}"
        write_checkpoint(df.coalesce(1), path)
        saved[f"{name}_by_{grouping.name}"] = read_checkpoint(df.sparkSession, path)
    return saved


def sizes(outputs: dict[str, DataFrame]) -> DataFrame:
    """``report, row_count`` of each output."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count")) for name, df in outputs.items()])


def author_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole per-author analysis from the saved enriched table; list its outputs."""
    return sizes(run_analysis(prepared_posts(spark, folder), A.by_author(), output_path(spark, folder, "analysis"),
                              stop_words(spark, folder), places(spark, folder), roster(spark, folder)))


def party_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole per-party analysis from the saved enriched table; list its outputs."""
    return sizes(run_analysis(prepared_posts(spark, folder), A.by_party(), output_path(spark, folder, "analysis"),
                              stop_words(spark, folder)))


def project_run(spark: SparkSession, posts_csv: str, roster_csv: str, places: DataFrame, stop_words: DataFrame,
                out_dir: str) -> DataFrame:
    """The whole project, from headed CSV sources to every report.

    Reads the posts as text and the roster with inferred types, prints the
    party audits, saves the enriched posts, and runs both analyses from the
    saved table. All outputs lie under ``out_dir``; a second run, also from
    other sources, replaces each of them.

    Returns the rows of the eight reports: ``report, speaker, term, place, n,
    tf_idf``. ``place`` counts a speaker's terms of a report in count order;
    reports by count have no ``tf_idf``.
    """
    posts = typed_posts(read_posts_csv(spark, posts_csv))
    officials = read_csv_inferred(spark, roster_csv).withColumn("date_assumed_office", F.col("date_assumed_office").cast("string"))
    # Saved first, so that the CSV is parsed once.
    enriched = prepare(saved_table(posts), officials, out_dir)
    return report_rows(run_both_analyses(enriched, f"{out_dir}/reports", stop_words, places, officials))


def report_rows(outputs: dict[str, DataFrame]) -> DataFrame:
    """``report, speaker, term, place, n, tf_idf``: the rows of all reports among the outputs."""
    def rows(name: str, df: DataFrame) -> DataFrame:
        term = "bigram" if "bigram" in df.columns else "word"
        place = F.row_number().over(Window.partitionBy(A.GROUP).orderBy(*count_order(term)))
        score = F.col("tf_idf") if "tf_idf" in df.columns else F.lit(None)
        return df.select(F.lit(name).alias("report"), A.GROUP, F.col(term).alias("term"), place.cast("int").alias("place"),
                         "n", score.cast("double").alias("tf_idf"))

    return reduce(DataFrame.unionByName, [rows(n, df) for n, df in outputs.items() if "chart" not in n])


def mended_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Both analyses over posts with mended authorship, beside those over the posts as they are.

    One row for each term in a report of either version: its ``place`` and
    ``n`` after mending, and ``plain_place`` and ``plain_n`` before; null where
    the version's report lacks it.
    """
    stop, gazetteer, officials = stop_words(spark, folder), places(spark, folder), roster(spark, folder)

    def reports(posts: DataFrame, out_dir: str) -> DataFrame:
        return report_rows(run_both_analyses(posts, out_dir, stop, gazetteer, officials))

    mended = reports(posts_by_officeholder(spark, folder), output_path(spark, folder, "mended", "reports"))
    plain = reports(prepared_posts(spark, folder), output_path(spark, folder, "analysis"))
    none = lambda kind: F.lit(None).cast(kind)
    both = (mended.select("report", A.GROUP, "term", "place", "n", none("int").alias("plain_place"), none("long").alias("plain_n"))
            .unionByName(plain.select("report", A.GROUP, "term", none("int").alias("place"), none("long").alias("n"),
                                      F.col("place").alias("plain_place"), F.col("n").alias("plain_n"))))
    return both.groupBy("report", A.GROUP, "term").agg(*[F.max(c).alias(c) for c in ("place", "n", "plain_place", "plain_n")])
