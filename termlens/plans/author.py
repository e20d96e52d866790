"""Per-author analysis jobs.

The author analysis groups original posts by speaker label and, besides
stop, number and link words, excludes place words (region codes and region
name words from the gazetteer) and person words (the words of governor
names that appear on original posts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.text import split_bigram
from termlens.operators.enrich import enrich_with_roster, roster_speakers
from termlens.operators.lexicons import entity_lexicon, person_lexicon, place_lexicon, stop_word_list
from termlens.operators.terms import term_counts
from termlens.operators.tokens import explode_words, sequenced_bigrams, tokenize_posts, within_post_pairs
from termlens.plans import analysis as A
from termlens.plans.inputs import (
    ANALYSIS_COLUMNS, ENRICHED_POSTS_SQL, PERSON_WORDS_SQL, PLACE_WORDS_SQL, current_posts, enriched_posts,
    original_posts, places, roster, stop_words,
)
from termlens.plans.reports import write_report
from termlens.sources.outputs import output_path


def author_corpus(spark: SparkSession, folder: str, enriched: DataFrame | None = None) -> A.Corpus:
    enriched = enriched if enriched is not None else enriched_posts(spark, folder, ANALYSIS_COLUMNS)
    return A.build_corpus(original_posts(enriched), A.by_author(), stop_words(spark, folder),
                          places(spark, folder), roster(spark, folder))


# ---- lexicons ---------------------------------------------------------------

def stop_word_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct stop word with the number of lists holding it."""
    return stop_word_list(stop_words(spark, folder))


def place_lexicon_job(spark: SparkSession, folder: str) -> DataFrame:
    """Region codes and region-name words to exclude from author analyses."""
    return place_lexicon(places(spark, folder))


def person_lexicon_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the names of governors with at least one original post."""
    originals = original_posts(enriched_posts(spark, folder, ["post_id", "retweet_text"]))
    return person_lexicon(originals)


def entity_lexicon_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place codes, place-name words and person-name words with their kind."""
    originals = original_posts(enriched_posts(spark, folder, ["post_id", "retweet_text"]))
    return entity_lexicon(places(spark, folder), originals)


# ---- tokens -----------------------------------------------------------------

def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of each original post: post_id, speaker, pos, word.

    Each (post, speaker) appears once, even where two roster rows print the
    same label.
    """
    current = current_posts(spark, folder, ANALYSIS_COLUMNS)
    enriched = enrich_with_roster(current, roster_speakers(roster(spark, folder)))
    tokenized = tokenize_posts(original_posts(enriched).select("post_id", "speaker", "text"))
    return explode_words(tokenized, ["post_id", "speaker"]).select(
        "post_id", "speaker", F.col("pos").cast("int").alias("pos"), "word")


def tokenize_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's adjacent word pairs across the whole post sequence, with their index."""
    corpus = author_corpus(spark, folder)
    pairs = sequenced_bigrams(corpus.tokenized, [A.GROUP], A.SEQUENCE_ORDER)
    return pairs.select(A.GROUP, F.col("seq").cast("long").alias("seq"), "word1", "word2",
                        F.concat_ws(" ", "word1", "word2").alias("bigram"))


def bigrams_within_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Bigram counts per author without pairs across post boundaries; no exclusion."""
    corpus = author_corpus(spark, folder)
    pairs = within_post_pairs(corpus.tokenized, [A.GROUP])
    counts = term_counts(pairs, [A.GROUP], ["word1", "word2"])
    totals = counts.groupBy(A.GROUP).agg(F.sum("n").alias("total"))
    from termlens.operators.terms import attach_totals
    return attach_totals(counts, totals, [A.GROUP]).select(
        A.GROUP, F.concat_ws(" ", "word1", "word2").alias("bigram"), "n", "total")


# ---- counts -----------------------------------------------------------------

def raw_word_counts_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Every word per author before exclusion, with the author's total."""
    return A.raw_word_counts(author_corpus(spark, folder)).select(A.GROUP, "word", "n", "total")


def clean_word_counts_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Every word per author with the pre-exclusion total; stop, link, number,
    place and person words dropped."""
    return A.clean_word_counts(author_corpus(spark, folder))


def clean_bigram_counts_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Every bigram per author across the post sequence with the pre-exclusion
    total; pairs holding an excluded word dropped."""
    return A.clean_bigram_counts(author_corpus(spark, folder))


def bigram_word_pairs_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned author bigrams split back into their two words, with their count."""
    clean = clean_bigram_counts_by_author(spark, folder)
    w1, w2 = split_bigram("bigram")
    return clean.select(A.GROUP, w1.alias("word1"), w2.alias("word2"), "n")


def group_totals_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's word and bigram totals before and after exclusion."""
    corpus = author_corpus(spark, folder)
    words = A.raw_word_counts(corpus)
    raw = words.groupBy(A.GROUP).agg(F.first("total").alias("words"))
    clean_w = A.clean_word_counts(corpus, words).groupBy(A.GROUP).agg(F.sum("n").alias("clean_words"))
    pairs = A.raw_bigram_counts(corpus)
    bigrams = pairs.groupBy(A.GROUP).agg(F.first("total").alias("bigrams"))
    clean_b = A.clean_bigram_counts(corpus, raw=pairs).groupBy(A.GROUP).agg(F.sum("n").alias("clean_bigrams"))
    from termlens.operators.joins import null_safe_join
    out = null_safe_join(raw, clean_w, [A.GROUP], "left")
    out = null_safe_join(out, bigrams, [A.GROUP], "left")
    out = null_safe_join(out, clean_b, [A.GROUP], "left")
    return out.select(A.GROUP, "words", F.coalesce("bigrams", F.lit(0)).cast("long").alias("bigrams"),
                      F.coalesce("clean_words", F.lit(0)).cast("long").alias("clean_words"),
                      F.coalesce("clean_bigrams", F.lit(0)).cast("long").alias("clean_bigrams"))


# ---- reports ----------------------------------------------------------------

def top_words_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used cleaned words of each author, written as a CSV report."""
    report = A.top_terms(clean_word_counts_by_author(spark, folder), "word")
    return write_report(report, output_path(spark, folder, "reports", "top_words_by_author"))


def top_bigrams_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used cleaned bigrams of each author, with the pre-exclusion pair total."""
    report = A.top_terms(clean_bigram_counts_by_author(spark, folder), "bigram", keep_total=True)
    return write_report(report, output_path(spark, folder, "reports", "top_bigrams_by_author"))


def tfidf_words_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned words of each author (each author one document)."""
    report = A.tfidf_report(clean_word_counts_by_author(spark, folder), "word")
    return write_report(report, output_path(spark, folder, "reports", "tfidf_words_by_author"))


def tfidf_bigrams_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned bigrams of each author."""
    report = A.tfidf_report(clean_bigram_counts_by_author(spark, folder), "bigram")
    return write_report(report, output_path(spark, folder, "reports", "tfidf_bigrams_by_author"))


def word_chart_data_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind the faceted TF-IDF word chart per author (pool of 15)."""
    return A.chart_data(clean_word_counts_by_author(spark, folder), "word", pool=15)


def bigram_chart_data_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """The table behind the faceted TF-IDF bigram chart per author (pool of 10)."""
    return A.chart_data(clean_bigram_counts_by_author(spark, folder), "bigram", pool=10)


def tfidf_bigrams_ranked_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Every author-bigram weight in one global ranking by TF-IDF."""
    return A.ranked_terms(clean_bigram_counts_by_author(spark, folder), "bigram")


# ---- reference SQL (DuckDB) ---------------------------------------------------

GROUP_TOTALS_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """
SELECT w.speaker, w.total AS words, CAST(coalesce(b.total, 0) AS BIGINT) AS bigrams,
       CAST(coalesce(cw.n, 0) AS BIGINT) AS clean_words, CAST(coalesce(cb.n, 0) AS BIGINT) AS clean_bigrams
FROM raw_word_totals w
LEFT JOIN raw_bigram_totals b ON b.speaker IS NOT DISTINCT FROM w.speaker
LEFT JOIN (SELECT speaker, sum(n) AS n FROM clean_words GROUP BY speaker) cw ON cw.speaker IS NOT DISTINCT FROM w.speaker
LEFT JOIN (SELECT speaker, sum(n) AS n FROM clean_bigrams GROUP BY speaker) cb ON cb.speaker IS NOT DISTINCT FROM w.speaker"""

TOKENIZE_WORDS_SQL = A.AUTHOR_TERMS_SQL + """
SELECT DISTINCT post_id, speaker, pos, word FROM words"""

TOKENIZE_BIGRAMS_SQL = A.AUTHOR_TERMS_SQL + """
SELECT speaker, CAST(row_number() OVER (PARTITION BY speaker ORDER BY post_id, governor NULLS FIRST, pos) - 1 AS BIGINT)
         AS seq, word1, word2, word1 || ' ' || word2 AS bigram
FROM (SELECT speaker, post_id, governor, pos, word AS word1,
             lead(word) OVER (PARTITION BY speaker ORDER BY post_id, governor NULLS FIRST, pos) AS word2 FROM words)
WHERE word2 IS NOT NULL"""

BIGRAMS_WITHIN_POSTS_SQL = A.AUTHOR_TERMS_SQL + """,
post_pairs AS (SELECT speaker, unnest(list_transform(range(1, len(tokens)),
                                                     lambda i: tokens[i] || ' ' || tokens[i + 1])) AS bigram
               FROM tok WHERE len(tokens) > 1)
SELECT speaker, bigram, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY speaker) AS BIGINT) AS total
FROM post_pairs GROUP BY speaker, bigram"""

BIGRAM_WORD_PAIRS_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """
SELECT speaker, split_part(bigram, ' ', 1) AS word1, split_part(bigram, ' ', 2) AS word2, n FROM clean_bigrams"""

STOP_WORD_LIST_SQL = """
SELECT word, count(DISTINCT lexicon) AS lexicons FROM stop_words GROUP BY word"""

PLACE_LEXICON_SQL = "WITH " + PLACE_WORDS_SQL + """
SELECT word, kind FROM place_words"""

PERSON_LEXICON_SQL = "WITH " + ENRICHED_POSTS_SQL + ",\n" + PERSON_WORDS_SQL + """
SELECT word FROM person_words"""

ENTITY_LEXICON_SQL = "WITH " + ENRICHED_POSTS_SQL + ",\n" + PLACE_WORDS_SQL + ",\n" + PERSON_WORDS_SQL + """
SELECT word, kind FROM place_words UNION SELECT word, 'person' AS kind FROM person_words"""
