"""The comparative analysis: cleaned word and bigram counts per group, and
the frequency and TF-IDF reports built on them.

Two presets run the same code. The *author* analysis groups original posts
by the speaker label and also excludes place and person words, for every
author alike (one author's surname leaves everyone's vocabulary). The
*party* analysis regroups by the roster party (null party is a group of its
own in counts, and is left out of TF-IDF) and excludes only stop, number
and link words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import unite_bigram
from termlens.operators.lexicons import drop_listed_pairs, exclude_bigrams, exclude_words, exclusion_words, keep_term, lexicon_bound
from termlens.operators.ranking import chart_positions, global_rank, top_by_count, top_by_score, with_tie_score
from termlens.operators.terms import attach_totals, group_totals, summed_counts, term_counts, tf_idf
from termlens.operators.tokens import bigram_rows, explode_words, successor_links, tokenize_posts, within_post_pairs
from termlens.plans.inputs import (
    ENRICHED_POSTS_SQL, EXCLUDED_TERM_SQL, PERSON_WORDS_SQL, PLACE_WORDS_SQL, TOKENS_SQL, fill_sql,
)
from termlens.session import materialize, saved_table

GROUP = "speaker"
# Posts of one group are ordered by post id; roster fan-out copies of a
# post (same id, another governor) follow in governor order.
SEQUENCE_ORDER = ["post_id", "governor"]


@dataclass(frozen=True)
class Grouping:
    """How posts are grouped and which lexicons are excluded."""
    name: str
    group: Column
    entities: bool


def by_author() -> Grouping:
    return Grouping("author", F.col("speaker"), True)


def by_party() -> Grouping:
    return Grouping("party", F.col("party_affiliation"), False)


@dataclass
class Corpus:
    """Original posts tokenized once, with the lexicon that applies to them."""
    tokenized: DataFrame
    lexicon: DataFrame
    lexicon_bound: int
    group: tuple[str, ...] = (GROUP,)
    # Columns that order a group's posts into one word sequence.
    order: tuple[str, ...] = tuple(SEQUENCE_ORDER)
    # Counts by finer groups, if they are known: of all words, and of the pairs inside posts without
    # stop words and words that break a pattern rule.
    words: DataFrame | None = None
    pairs: DataFrame | None = None


def tokenized_corpus(posts: DataFrame, group: list[str], lexicon: DataFrame, bound: int,
                     order: list[str] | None = None) -> Corpus:
    """A corpus over ``posts`` already carrying its ``group`` columns, ``post_id`` and ``text``."""
    order = order or ["post_id"]
    tokenized = tokenize_posts(posts.select(*group, *order, "text"), keep=[*group, *order])
    return Corpus(saved_table(tokenized), lexicon, bound, tuple(group), tuple(order))


def build_corpus(originals: DataFrame, grouping: Grouping, stop_words: DataFrame,
                 places: DataFrame | None = None, roster: DataFrame | None = None) -> Corpus:
    """Tokenize the original posts under ``grouping`` and assemble its exclusion lexicon.

    The tokenized posts are saved because every count, pair and lexicon below
    reads them, and in memory they would take room from the counting; the
    person words come from the governors of these same posts.
    """
    posts = originals.select(grouping.group.alias(GROUP), "post_id", "governor", "text")
    tokenized = saved_table(tokenize_posts(posts, keep=[GROUP, *SEQUENCE_ORDER]))
    if grouping.entities:
        lexicon = exclusion_words(stop_words, places, tokenized)
        bound = lexicon_bound(stop_words, places, roster)
    else:
        lexicon = exclusion_words(stop_words)
        bound = lexicon_bound(stop_words)
    return Corpus(tokenized, lexicon, bound)


def build_corpora(originals: DataFrame, groupings: list[Grouping], stop_words: DataFrame,
                  places: DataFrame | None = None, roster: DataFrame | None = None) -> list[Corpus]:
    """Like :func:`build_corpus` for several groupings of the same posts.

    The posts are tokenized once, and their words and pairs are counted once, by
    all groupings together; each corpus sums these counts up.
    """
    names = [f"by_{g.name}" for g in groupings]
    posts = originals.select(*[g.group.alias(name) for g, name in zip(groupings, names)], *SEQUENCE_ORDER, "text")
    tokenized = saved_table(tokenize_posts(posts, keep=[*names, *SEQUENCE_ORDER]))
    stops, stops_bound = exclusion_words(stop_words), lexicon_bound(stop_words)
    words = saved_table(term_counts(explode_words(tokenized, names), names, ["word"]))
    pairs = drop_listed_pairs(within_post_pairs(tokenized, names), stops, bound=stops_bound)
    pairs = term_counts(pairs, names, ["word1", "word2"]).where(keep_term("word1") & keep_term("word2"))
    pairs = saved_table(pairs)
    corpora = []
    for grouping, name in zip(groupings, names):
        own = lambda df: df.withColumnRenamed(name, GROUP).drop(*names)
        lexicon, bound = stops, stops_bound
        if grouping.entities:
            lexicon, bound = materialize(exclusion_words(stop_words, places, tokenized)), lexicon_bound(stop_words, places, roster)
        corpora.append(Corpus(own(tokenized), lexicon, bound, words=own(words), pairs=own(pairs)))
    return corpora


def raw_word_counts(corpus: Corpus) -> DataFrame:
    """group, word, n, total: every word per group before exclusion.

    The counts are saved once; totals, exclusion and weights all
    read the saved copy.
    """
    group = list(corpus.group)
    if corpus.words is None:
        counts = term_counts(explode_words(corpus.tokenized, group), group, ["word"])
    else:
        counts = summed_counts(corpus.words, group, ["word"])
    counts = saved_table(counts)
    return attach_totals(counts, group_totals(counts, group), group)


def clean_word_counts(corpus: Corpus, raw: DataFrame | None = None) -> DataFrame:
    """group, word, n, total: the cleaned word table (total counts before exclusion).

    ``raw`` are the :func:`raw_word_counts` of the corpus, if they are known already.
    """
    return exclude_words(raw_word_counts(corpus) if raw is None else raw, corpus.lexicon, "word", corpus.lexicon_bound) \
        .select(*corpus.group, "word", "n", "total")


def raw_bigram_counts(corpus: Corpus, span_posts: bool = True) -> DataFrame:
    """group, word1, word2, n, total: every bigram per group before exclusion."""
    group = list(corpus.group)
    rows = bigram_rows(corpus.tokenized, group, list(corpus.order), span_posts=span_posts)
    counts = saved_table(term_counts(rows, group, ["word1", "word2"]))
    return attach_totals(counts, group_totals(counts, group), group)


def clean_bigram_counts(corpus: Corpus, span_posts: bool = True, raw: DataFrame | None = None) -> DataFrame:
    """group, bigram, n, total: bigrams whose words both survive exclusion.

    ``raw`` are the :func:`raw_bigram_counts` of the corpus, if they are known
    already. Otherwise pairs with listed words, which are most of all, leave
    before the counting, and the total comes from the lengths of the posts.
    """
    group = list(corpus.group)
    exclude = lambda rows: exclude_bigrams(rows, corpus.lexicon, bound=corpus.lexicon_bound)
    if raw is not None:
        kept = exclude(raw)
    else:
        if corpus.pairs is None:
            rows = bigram_rows(corpus.tokenized, group, list(corpus.order), span_posts=span_posts)
            counts = exclude(saved_table(term_counts(drop_listed_pairs(rows, corpus.lexicon, bound=corpus.lexicon_bound), group, ["word1", "word2"])))
        else:
            rows = drop_listed_pairs(corpus.pairs, corpus.lexicon, bound=corpus.lexicon_bound)
            if span_posts:
                links, _ = successor_links(corpus.tokenized, group, list(corpus.order))
                rows = rows.unionByName(exclude(links).withColumn("n", F.lit(1).cast("long")))
            counts = saved_table(summed_counts(rows, group, ["word1", "word2"]))
        kept = attach_totals(counts, pair_totals(corpus, span_posts), group)
    return kept.select(*corpus.group, unite_bigram("word1", "word2").alias("bigram"), "n", "total")


def pair_totals(corpus: Corpus, span_posts: bool = True) -> DataFrame:
    """group, total: how many pairs each group's posts hold, as one word sequence or each on its own.

    A sequence has one pair less than words, so counted words give its total without the posts.
    """
    if span_posts and corpus.words is not None:
        return corpus.words.groupBy(*corpus.group).agg((F.sum("n") - F.lit(1)).alias("total"))
    with_words = corpus.tokenized.where(F.col("n_words") > 0).groupBy(*corpus.group)
    pairs = F.sum("n_words") - (F.lit(1) if span_posts else F.count("*"))
    return with_words.agg(pairs.alias("total"))


def top_terms(clean: DataFrame, term: str, k: int = 10, keep_total: bool = False,
              group: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows per group in count order."""
    group = group or [GROUP]
    cols = [*group, term, "n"] + (["total"] if keep_total else [])
    return top_by_count(clean, group, term, k).select(*cols)


def weighted_terms(clean: DataFrame, term: str, group: list[str] | None = None) -> DataFrame:
    """Cleaned rows with tf, idf and tf_idf (null group dropped), saved
    because the pool cut and the report both read them."""
    return saved_table(tf_idf(clean, group or [GROUP], term))


def ranked_terms(clean: DataFrame, term: str) -> DataFrame:
    """rank, group, term, n, tf, idf, tf_idf: all weights in one ranking by tf_idf, then n, group and term.

    Scores that differ only by rounding are ties.
    """
    scored = with_tie_score(weighted_terms(clean, term), "tf_idf")
    ranked = global_rank(scored, [F.desc("tie_score"), F.desc("n"), F.col(GROUP), F.col(term)])
    return ranked.select("rank", GROUP, term, "n", "tf", "idf", "tf_idf")


def tfidf_report(clean: DataFrame, term: str, pool: int = 15, k: int = 10,
                 group: list[str] | None = None) -> DataFrame:
    """group, term, n, total, tf, idf, tf_idf: the distinctive terms per group."""
    group = group or [GROUP]
    chosen = top_by_score(weighted_terms(clean, term, group), group, term, pool, k)
    return chosen.select(*group, term, "n", "total", "tf", "idf", "tf_idf")


def chart_data(clean: DataFrame, term: str, pool: int) -> DataFrame:
    """speaker, term, tf_idf, facet, position: the table behind a faceted TF-IDF chart."""
    chosen = top_by_score(weighted_terms(clean, term), [GROUP], term, pool, 10)
    return chart_positions(chosen.select(GROUP, term, "tf_idf"), GROUP, term) \
        .select(GROUP, term, "tf_idf", "facet", "position")


# ---- reference SQL (DuckDB) ---------------------------------------------------
# Built on ENRICHED_POSTS_SQL; {group} is the grouping expression over
# ``originals`` and {lexicon} the statement of the excluded listed words.

_WORDS_SQL = """tok AS (SELECT {group} AS speaker, post_id, governor, """ + TOKENS_SQL.format(c="text") + """ AS tokens
  FROM originals),
words AS (SELECT speaker, post_id, governor, unnest(tokens) AS word,
                 CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos FROM tok),
raw_word_counts AS (SELECT speaker, word, count(*) AS n FROM words GROUP BY speaker, word),
raw_word_totals AS (SELECT speaker, CAST(sum(n) AS BIGINT) AS total FROM raw_word_counts GROUP BY speaker),
raw_words AS (SELECT c.speaker, c.word, c.n, t.total FROM raw_word_counts c
              JOIN raw_word_totals t ON c.speaker IS NOT DISTINCT FROM t.speaker),
pairs AS (SELECT speaker, word AS word1,
                 lead(word) OVER (PARTITION BY speaker ORDER BY post_id, governor NULLS FIRST, pos) AS word2
          FROM words),
raw_bigram_counts AS (SELECT speaker, word1, word2, count(*) AS n FROM pairs WHERE word2 IS NOT NULL
                      GROUP BY speaker, word1, word2),
raw_bigram_totals AS (SELECT speaker, CAST(sum(n) AS BIGINT) AS total FROM raw_bigram_counts GROUP BY speaker),
raw_bigrams AS (SELECT c.speaker, c.word1, c.word2, c.n, t.total FROM raw_bigram_counts c
                JOIN raw_bigram_totals t ON c.speaker IS NOT DISTINCT FROM t.speaker),
lexicon AS ({lexicon}),
clean_words AS (SELECT speaker, word, n, total FROM raw_words
                WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word") + """ AND word NOT IN (SELECT word FROM lexicon)),
clean_bigrams AS (SELECT speaker, word1 || ' ' || word2 AS bigram, n, total FROM raw_bigrams
                  WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word1") + """ AND NOT """ + EXCLUDED_TERM_SQL.format(c="word2") + """
                    AND word1 NOT IN (SELECT word FROM lexicon) AND word2 NOT IN (SELECT word FROM lexicon))"""

AUTHOR_TERMS_SQL = "WITH " + ENRICHED_POSTS_SQL + ",\n" + PLACE_WORDS_SQL + ",\n" + PERSON_WORDS_SQL + ",\n" + fill_sql(
    _WORDS_SQL, group="speaker",
    lexicon="SELECT word FROM stop_words UNION SELECT word FROM place_words UNION SELECT word FROM person_words")

PARTY_TERMS_SQL = "WITH " + ENRICHED_POSTS_SQL + ",\n" + fill_sql(
    _WORDS_SQL, group="party_affiliation", lexicon="SELECT word FROM stop_words")

_TOP_SQL = """
SELECT speaker, {term}, n{extra} FROM (
  SELECT *, row_number() OVER (PARTITION BY speaker ORDER BY n DESC, {term} COLLATE en_us, {term}) AS __rn
  FROM {table}) WHERE __rn <= 10"""

_CHOSEN_SQL = """,
weighted AS (
  SELECT speaker, {term}, n, total, n / sum(n) OVER (PARTITION BY speaker) AS tf,
         ln((SELECT count(DISTINCT speaker) FROM {table} WHERE speaker IS NOT NULL)
            / count(*) OVER (PARTITION BY {term})) AS idf
  FROM {table} WHERE speaker IS NOT NULL),
scored AS (SELECT *, tf * idf AS tf_idf FROM weighted),
pool AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY speaker ORDER BY tf_idf DESC) AS __rk FROM scored)
         WHERE __rk <= {pool}),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY speaker
                                     ORDER BY n DESC, {term} COLLATE en_us, {term}) AS __rn FROM pool)
           WHERE __rn <= 10)"""

_TFIDF_SQL = _CHOSEN_SQL + """
SELECT speaker, {term}, n, total, tf, idf, tf_idf FROM chosen"""

_CHART_SQL = _CHOSEN_SQL + """
SELECT speaker, {term}, tf_idf,
       CAST(dense_rank() OVER (ORDER BY speaker COLLATE en_us, speaker) AS INTEGER) AS facet,
       CAST(row_number() OVER (PARTITION BY speaker ORDER BY tf_idf DESC, {term} COLLATE en_us, {term}) AS INTEGER)
         AS position
FROM chosen"""


def _report_sql(base: str, template: str, **parts: str) -> str:
    return base + fill_sql(template, **parts)


# Frequency and TF-IDF reports, per author and per party.
TOP_WORDS_BY_AUTHOR_SQL = _report_sql(AUTHOR_TERMS_SQL, _TOP_SQL, term="word", extra="", table="clean_words")
TOP_BIGRAMS_BY_AUTHOR_SQL = _report_sql(AUTHOR_TERMS_SQL, _TOP_SQL, term="bigram", extra=", total", table="clean_bigrams")
TFIDF_WORDS_BY_AUTHOR_SQL = _report_sql(AUTHOR_TERMS_SQL, _TFIDF_SQL, term="word", table="clean_words", pool="15")
TFIDF_BIGRAMS_BY_AUTHOR_SQL = _report_sql(AUTHOR_TERMS_SQL, _TFIDF_SQL, term="bigram", table="clean_bigrams", pool="15")
WORD_CHART_DATA_BY_AUTHOR_SQL = _report_sql(AUTHOR_TERMS_SQL, _CHART_SQL, term="word", table="clean_words", pool="15")
BIGRAM_CHART_DATA_BY_AUTHOR_SQL = _report_sql(AUTHOR_TERMS_SQL, _CHART_SQL, term="bigram", table="clean_bigrams", pool="10")
TOP_WORDS_BY_PARTY_SQL = _report_sql(PARTY_TERMS_SQL, _TOP_SQL, term="word", extra="", table="clean_words")
TOP_BIGRAMS_BY_PARTY_SQL = _report_sql(PARTY_TERMS_SQL, _TOP_SQL, term="bigram", extra=", total", table="clean_bigrams")
TFIDF_WORDS_BY_PARTY_SQL = _report_sql(PARTY_TERMS_SQL, _TFIDF_SQL, term="word", table="clean_words", pool="15")
TFIDF_BIGRAMS_BY_PARTY_SQL = _report_sql(PARTY_TERMS_SQL, _TFIDF_SQL, term="bigram", table="clean_bigrams", pool="15")
WORD_CHART_DATA_BY_PARTY_SQL = _report_sql(PARTY_TERMS_SQL, _CHART_SQL, term="word", table="clean_words", pool="15")
BIGRAM_CHART_DATA_BY_PARTY_SQL = _report_sql(PARTY_TERMS_SQL, _CHART_SQL, term="bigram", table="clean_bigrams", pool="10")

# Full count tables.
CLEAN_WORD_COUNTS_BY_AUTHOR_SQL = AUTHOR_TERMS_SQL + "\nSELECT speaker, word, n, total FROM clean_words"
CLEAN_BIGRAM_COUNTS_BY_AUTHOR_SQL = AUTHOR_TERMS_SQL + "\nSELECT speaker, bigram, n, total FROM clean_bigrams"
RAW_WORD_COUNTS_BY_AUTHOR_SQL = AUTHOR_TERMS_SQL + "\nSELECT speaker, word, n, total FROM raw_words"
CLEAN_WORD_COUNTS_BY_PARTY_SQL = PARTY_TERMS_SQL + "\nSELECT speaker, word, n, total FROM clean_words"
CLEAN_BIGRAM_COUNTS_BY_PARTY_SQL = PARTY_TERMS_SQL + "\nSELECT speaker, bigram, n, total FROM clean_bigrams"
