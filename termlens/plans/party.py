"""Per-party analysis jobs: the same analysis regrouped by the roster party.

Party analyses exclude stop, number and link words only; place and person
words are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.plans import analysis as A
from termlens.plans.inputs import ANALYSIS_COLUMNS, enriched_posts, original_posts, stop_words
from termlens.plans.reports import write_report
from termlens.sources.outputs import output_path


def party_corpus(spark: SparkSession, folder: str, enriched: DataFrame | None = None) -> A.Corpus:
    enriched = enriched if enriched is not None else enriched_posts(spark, folder, ANALYSIS_COLUMNS)
    return A.build_corpus(original_posts(enriched), A.by_party(), stop_words(spark, folder))


def clean_word_counts_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Every word per party over original posts, with the pre-exclusion total, cleaned."""
    return A.clean_word_counts(party_corpus(spark, folder))


def clean_bigram_counts_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Every bigram per party across the post sequence, with the pre-exclusion total, cleaned."""
    return A.clean_bigram_counts(party_corpus(spark, folder))


def top_words_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used cleaned words of each party, written as a CSV report."""
    report = A.top_terms(clean_word_counts_by_party(spark, folder), "word")
    return write_report(report, output_path(spark, folder, "reports", "top_words_by_party"))


def top_bigrams_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used cleaned bigrams of each party, with the pre-exclusion pair total."""
    report = A.top_terms(clean_bigram_counts_by_party(spark, folder), "bigram", keep_total=True)
    return write_report(report, output_path(spark, folder, "reports", "top_bigrams_by_party"))


def tfidf_words_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned words of each party (each party one document)."""
    report = A.tfidf_report(clean_word_counts_by_party(spark, folder), "word")
    return write_report(report, output_path(spark, folder, "reports", "tfidf_words_by_party"))


def tfidf_bigrams_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned bigrams of each party."""
    report = A.tfidf_report(clean_bigram_counts_by_party(spark, folder), "bigram")
    return write_report(report, output_path(spark, folder, "reports", "tfidf_bigrams_by_party"))


def word_chart_data_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind the faceted TF-IDF word chart per party (pool of 15)."""
    return A.chart_data(clean_word_counts_by_party(spark, folder), "word", pool=15)


def bigram_chart_data_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind the faceted TF-IDF bigram chart per party (pool of 10)."""
    return A.chart_data(clean_bigram_counts_by_party(spark, folder), "bigram", pool=10)


def tfidf_words_ranked_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Every party-word weight in one global ranking by TF-IDF."""
    return A.ranked_terms(clean_word_counts_by_party(spark, folder), "word")
