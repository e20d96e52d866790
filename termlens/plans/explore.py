"""Further views of the vocabulary: per-author summaries, other groupings
(account, week, region, day and party), shared phrases and first use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.functions.text import name_pieces
from termlens.functions.times import parse_created_at as parse_time, utc_day, utc_week_start
from termlens.operators.joins import MAX_BROADCAST_ROWS
from termlens.operators.lexicons import (
    exclusion_words, keep_term, lexicon_bound, person_lexicon, place_lexicon,
)
from termlens.operators.ranking import top_by_count
from termlens.operators.terms import attach_totals, group_totals, term_counts
from termlens.operators.tokens import explode_words
from termlens.plans import analysis as A
from termlens.plans.author import author_corpus, clean_word_counts_by_author
from termlens.plans.inputs import (
    ANALYSIS_COLUMNS, CREATED_TS_SQL, CURRENT_POSTS_SQL, ENRICHED_POSTS_SQL, EXCLUDED_TERM_SQL, NAME_PIECES_SQL,
    PERSON_WORDS_SQL, PLACE_WORDS_SQL,
    current_posts, enriched_posts, fill_sql, original_posts, places, roster, stop_words,
)
from termlens.plans.party import clean_bigram_counts_by_party


def vocabulary_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned words, words used once, cleaned occurrences and type-token ratio per author."""
    clean = clean_word_counts_by_author(spark, folder)
    out = clean.groupBy(A.GROUP).agg(
        F.count("*").alias("distinct_words"),
        F.count(F.when(F.col("n") == 1, 1)).alias("hapax"),
        F.sum("n").alias("occurrences"))
    return out.withColumn("type_token_ratio", F.col("distinct_words") / F.col("occurrences"))


def _rule_flags(spark: SparkSession, folder: str, originals: DataFrame) -> DataFrame:
    """word -> which listed lexicons hold it (stop, place, person)."""
    stop = stop_words(spark, folder).select("word", F.lit("stop").alias("list"))
    place = place_lexicon(places(spark, folder)).select("word", F.lit("place").alias("list"))
    person = person_lexicon(originals).select("word", F.lit("person").alias("list"))
    listed = stop.unionByName(place).unionByName(person)
    return listed.groupBy("word").agg(*[
        F.max(F.col("list") == name).alias(f"is_{name}") for name in ("stop", "place", "person")])


def exclusion_effect_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences each exclusion rule removes per author, each charged to the first rule it meets."""
    corpus = author_corpus(spark, folder)
    raw = A.raw_word_counts(corpus)
    flags = _rule_flags(spark, folder, corpus.tokenized)
    bound = lexicon_bound(stop_words(spark, folder), places(spark, folder), roster(spark, folder))
    side = F.broadcast(flags) if bound <= MAX_BROADCAST_ROWS else flags
    joined = raw.join(side, "word", "left")
    w = F.col("word")
    rule = (F.when(F.coalesce("is_stop", F.lit(False)), "stop")
            .when(w.rlike("[0-9]"), "digit")
            .when(w.contains("htt"), "link")
            .when(w.rlike("t.co"), "tco")
            .when(F.coalesce("is_place", F.lit(False)), "place")
            .when(F.coalesce("is_person", F.lit(False)), "person"))
    return (joined.withColumn("rule", rule).where(F.col("rule").isNotNull())
            .groupBy(A.GROUP, "rule")
            .agg(F.sum("n").alias("removed"), F.count("*").alias("distinct_words")))


def region_words(gazetteer: DataFrame) -> DataFrame:
    """(region, word): each region code with its lower-cased code and name words."""
    regions = gazetteer.select("state", "state_name").distinct()
    codes = regions.where(F.col("state").isNotNull()).select(F.col("state").alias("region"),
                                                             F.lower("state").alias("word"))
    names = regions.where(F.col("state").isNotNull()).select(
        F.col("state").alias("region"), F.explode(name_pieces(F.col("state_name"))).alias("word"))
    return codes.unionByName(names).distinct()


def place_mentions_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each region's words in each author's original posts."""
    raw = A.raw_word_counts(author_corpus(spark, folder))
    words = region_words(places(spark, folder))
    side = F.broadcast(words) if words.count() <= MAX_BROADCAST_ROWS else words
    return (raw.join(side, "word", "inner")
            .groupBy(A.GROUP, "region").agg(F.sum("n").alias("mentions")))


def _posts_once(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Original current posts, each post_id once (no roster fan-out)."""
    cur = current_posts(spark, folder, ["post_id", "retweet_text", "text", *columns])
    return cur.where(F.col("retweet_text").isNull())


def tfidf_words_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned words of each posting account."""
    posts = _posts_once(spark, folder, ["screen_name"])
    enriched_originals = original_posts(enriched_posts(spark, folder, ["post_id", "retweet_text"]))
    sw, pl, ro = stop_words(spark, folder), places(spark, folder), roster(spark, folder)
    lexicon = exclusion_words(sw, pl, enriched_originals)
    corpus = A.tokenized_corpus(posts, ["screen_name"], lexicon, lexicon_bound(sw, pl, ro))
    clean = A.clean_word_counts(corpus)
    return A.tfidf_report(clean, "word", group=["screen_name"])


def tfidf_words_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned words of each ISO week (Monday, UTC) across all authors."""
    posts = _posts_once(spark, folder, ["created_at"])
    posts = posts.withColumn("week", utc_week_start(parse_time("created_at"))).where(F.col("week").isNotNull())
    sw = stop_words(spark, folder)
    corpus = A.tokenized_corpus(posts, ["week"], exclusion_words(sw), lexicon_bound(sw))
    return A.tfidf_report(A.clean_word_counts(corpus), "word", group=["week"])


def tfidf_bigrams_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most distinctive cleaned bigrams of each ISO week (Monday, UTC) across all authors.

    Each week's original posts, in post-id order, form one word sequence, so
    pairs also join the last word of a post to the first word of the next.
    """
    posts = _posts_once(spark, folder, ["created_at"])
    posts = posts.withColumn("week", utc_week_start(parse_time("created_at"))).where(F.col("week").isNotNull())
    sw = stop_words(spark, folder)
    corpus = A.tokenized_corpus(posts, ["week"], exclusion_words(sw), lexicon_bound(sw))
    return A.tfidf_report(A.clean_bigram_counts(corpus), "bigram", group=["week"])


def _party_lexicon_corpus(spark: SparkSession, folder: str, posts: DataFrame, group: list[str]) -> A.Corpus:
    sw = stop_words(spark, folder)
    return A.tokenized_corpus(posts, group, exclusion_words(sw), lexicon_bound(sw))


def top_words_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used cleaned words per region name as given in the posts."""
    originals = original_posts(enriched_posts(spark, folder, [*ANALYSIS_COLUMNS, "state"]))
    corpus = _party_lexicon_corpus(spark, folder, originals, ["state"])
    return A.top_terms(A.clean_word_counts(corpus), "word", group=["state"])


def daily_top_words_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's ten most used cleaned words per UTC day of creation."""
    originals = original_posts(enriched_posts(spark, folder, [*ANALYSIS_COLUMNS, "created_at"]))
    posts = (originals.select(utc_day("created_at").alias("day"), F.col("party_affiliation").alias("party"),
                              "post_id", "text")
             .where(F.col("day").isNotNull() & F.col("party").isNotNull()))
    corpus = _party_lexicon_corpus(spark, folder, posts, ["day", "party"])
    return A.top_terms(A.clean_word_counts(corpus), "word", group=["day", "party"])


def words_per_post_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each author's original posts in words: count, mean, max, lower median, empties."""
    corpus = author_corpus(spark, folder)
    lengths = corpus.tokenized.select(A.GROUP, F.col("n_words").cast("long").alias("n_words"))
    return lengths.groupBy(A.GROUP).agg(
        F.count("*").alias("posts"),
        F.avg("n_words").alias("mean_words"),
        F.max("n_words").alias("max_words"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n_words)").cast("long").alias("median_words"),
        F.count(F.when(F.col("n_words") == 0, 1)).alias("empty_posts"))


def shared_bigrams_across_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bigrams used by every party, with each party's count and the sum over parties."""
    clean = clean_bigram_counts_by_party(spark, folder).where(F.col(A.GROUP).isNotNull())
    parties = clean.select(A.GROUP).distinct().select(F.count("*")).scalar()
    per_term = Window.partitionBy("bigram")
    return (clean.withColumn("__groups", F.count("*").over(per_term))
            .withColumn("all_n", F.sum("n").over(per_term))
            .where(F.col("__groups") == parties)
            .select("bigram", A.GROUP, "n", "all_n"))


def tfidf_words_within_party(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's ten most distinctive words relative to the other authors of the same party."""
    corpus = author_corpus(spark, folder)
    clean = A.clean_word_counts(corpus)
    speakers = (enriched_posts(spark, folder, ["post_id"]).where(F.col("party_affiliation").isNotNull())
                .select(A.GROUP, F.col("party_affiliation").alias("party")).distinct())
    with_party = clean.join(speakers, A.GROUP, "inner")
    sums = with_party.groupBy(A.GROUP).agg(F.sum("n").alias("__sum"))
    members = with_party.select("party", A.GROUP).distinct().groupBy("party").agg(F.count("*").alias("__members"))
    weighted = (with_party.join(sums, A.GROUP).join(members, "party")
                .withColumn("__df", F.count("*").over(Window.partitionBy("party", "word")))
                .withColumn("tf", F.col("n") / F.col("__sum"))
                .withColumn("idf", F.log(F.col("__members") / F.col("__df")))
                .withColumn("tf_idf", F.col("tf") * F.col("idf")))
    from termlens.operators.ranking import top_by_score
    from termlens.session import materialize
    chosen = top_by_score(materialize(weighted), [A.GROUP], "word", 15, 10)
    return chosen.select("party", A.GROUP, "word", "n", "tf", "idf", "tf_idf")


def term_first_use_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """First and last time each author used each cleaned word, and the posts with it."""
    enriched = enriched_posts(spark, folder, [*ANALYSIS_COLUMNS, "created_at"])
    originals = original_posts(enriched).where(F.col("created_at").isNotNull())
    all_originals = original_posts(enriched)
    sw, pl, ro = stop_words(spark, folder), places(spark, folder), roster(spark, folder)
    lexicon = exclusion_words(sw, pl, all_originals)
    bound = lexicon_bound(sw, pl, ro)
    corpus = A.tokenized_corpus(originals.select(A.GROUP, "post_id", "created_at", "text"), [A.GROUP], lexicon,
                                bound, order=["post_id", "created_at"])
    words = explode_words(corpus.tokenized, [A.GROUP, "post_id", "created_at"]).where(keep_term("word"))
    from termlens.operators.lexicons import listed_side
    listed = listed_side(lexicon, bound)
    words = words.join(listed, words["word"] == listed["__lex"], "left_anti")
    return words.groupBy(A.GROUP, "word").agg(
        F.min("created_at").alias("first_used"), F.max("created_at").alias("last_used"),
        F.countDistinct("post_id").alias("posts"))


# ---- reference SQL (DuckDB) ---------------------------------------------------

VOCABULARY_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """
SELECT speaker, count(*) AS distinct_words, count(*) FILTER (WHERE n = 1) AS hapax,
       CAST(sum(n) AS BIGINT) AS occurrences, count(*) / sum(n) AS type_token_ratio
FROM clean_words GROUP BY speaker"""

WORDS_PER_POST_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """
SELECT speaker, count(*) AS posts, avg(coalesce(len(tokens), 0)) AS mean_words,
       CAST(max(coalesce(len(tokens), 0)) AS BIGINT) AS max_words,
       CAST(list_sort(list(coalesce(len(tokens), 0)))[CAST(ceil(count(*) / 2) AS BIGINT)] AS BIGINT) AS median_words,
       count(*) FILTER (WHERE coalesce(len(tokens), 0) = 0) AS empty_posts
FROM tok GROUP BY speaker"""

SHARED_BIGRAMS_ACROSS_PARTIES_SQL = A.PARTY_TERMS_SQL + """,
party_bigrams AS (SELECT speaker, bigram, n FROM clean_bigrams WHERE speaker IS NOT NULL)
SELECT bigram, speaker, n, CAST(sum(n) OVER (PARTITION BY bigram) AS BIGINT) AS all_n FROM party_bigrams
QUALIFY count(*) OVER (PARTITION BY bigram) = (SELECT count(DISTINCT speaker) FROM party_bigrams)"""

# Original current posts once each, grouped by the Monday of their UTC ISO
# week (as ``speaker``, so the shared count and weight statements apply).
_WEEK_TERMS_SQL = "WITH " + CURRENT_POSTS_SQL + """,
originals AS (
  SELECT * FROM (SELECT post_id, CAST(date_trunc('week', """ + CREATED_TS_SQL.format(c="created_at") + """) AS DATE)
                          AS speaker, CAST(NULL AS VARCHAR) AS governor, text
                 FROM current_posts WHERE retweet_text IS NULL)
  WHERE speaker IS NOT NULL),
""" + fill_sql(A._WORDS_SQL, group="speaker", lexicon="SELECT word FROM stop_words")



def _renamed_group(body: str, name: str) -> str:
    """``body`` with the ``speaker`` column of its final select renamed to ``name``."""
    head, _, last = body.rpartition("SELECT speaker,")
    return head + f"SELECT speaker AS {name}," + last


def _week_report_sql(term: str, table: str) -> str:
    """The per-group TF-IDF statement over weeks, its group column named ``week``."""
    return _renamed_group(A._report_sql(_WEEK_TERMS_SQL, A._TFIDF_SQL, term=term, table=table, pool="15"), "week")


TFIDF_WORDS_BY_WEEK_SQL = _week_report_sql("word", "clean_words")

TFIDF_BIGRAMS_BY_WEEK_SQL = _week_report_sql("bigram", "clean_bigrams")


TOP_WORDS_BY_STATE_SQL = _renamed_group(A._report_sql(
    "WITH " + ENRICHED_POSTS_SQL + ",\n" + fill_sql(A._WORDS_SQL, group="state", lexicon="SELECT word FROM stop_words"),
    A._TOP_SQL, term="word", extra="", table="clean_words"), "state")

# Day and party as one struct group; rows with either missing form the null group, dropped at the end.
DAILY_TOP_WORDS_BY_PARTY_SQL = "WITH " + ENRICHED_POSTS_SQL + ",\n" + fill_sql(
    A._WORDS_SQL, lexicon="SELECT word FROM stop_words",
    group="CASE WHEN created_at IS NOT NULL AND party_affiliation IS NOT NULL "
          "THEN struct_pack(day := CAST(created_at AS DATE), party := party_affiliation) END") + """
SELECT speaker.day AS day, speaker.party AS party, word, n FROM (""" + fill_sql(
    A._TOP_SQL, term="word", extra="", table="clean_words") + """)
WHERE speaker IS NOT NULL"""

# Each original post once, grouped by account, with the author exclusion lexicon.
TFIDF_WORDS_BY_ACCOUNT_SQL = _renamed_group(A._report_sql(
    "WITH " + ENRICHED_POSTS_SQL + ",\n" + PLACE_WORDS_SQL + ",\n" + PERSON_WORDS_SQL + """,
account_posts AS (SELECT screen_name, post_id, CAST(NULL AS VARCHAR) AS governor, text
                  FROM current_posts WHERE retweet_text IS NULL),
""" + fill_sql(A._WORDS_SQL, group="screen_name",
               lexicon="SELECT word FROM stop_words UNION SELECT word FROM place_words UNION SELECT word FROM person_words")
    .replace("FROM originals),", "FROM account_posts),", 1),
    A._TFIDF_SQL, term="word", table="clean_words", pool="15"), "screen_name")

TFIDF_WORDS_WITHIN_PARTY_SQL = A.AUTHOR_TERMS_SQL + """,
speaker_party AS (SELECT DISTINCT speaker, party_affiliation AS party FROM enriched WHERE party_affiliation IS NOT NULL),
party_words AS (SELECT p.party, c.speaker, c.word, c.n FROM clean_words c JOIN speaker_party p ON c.speaker = p.speaker),
party_sizes AS (SELECT party, count(DISTINCT speaker) AS speakers FROM party_words GROUP BY party),
scored AS (
  SELECT w.party, w.speaker, w.word, w.n, w.n / sum(w.n) OVER (PARTITION BY w.speaker) AS tf,
         ln(s.speakers / count(*) OVER (PARTITION BY w.party, w.word)) AS idf
  FROM party_words w JOIN party_sizes s ON w.party = s.party),
pool AS (SELECT *, tf * idf AS tf_idf, rank() OVER (PARTITION BY speaker ORDER BY tf * idf DESC) AS __rk FROM scored)
SELECT party, speaker, word, n, tf, idf, tf_idf FROM (
  SELECT *, row_number() OVER (PARTITION BY speaker ORDER BY n DESC, word COLLATE en_us, word) AS __rn
  FROM pool WHERE __rk <= 15) WHERE __rn <= 10"""

EXCLUSION_EFFECT_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """,
charged AS (
  SELECT speaker, word, CASE
      WHEN word IN (SELECT word FROM stop_words) THEN 'stop'
      WHEN regexp_matches(word, '[0-9]') THEN 'digit'
      WHEN contains(word, 'htt') THEN 'link'
      WHEN regexp_matches(word, 't.co') THEN 'tco'
      WHEN word IN (SELECT word FROM place_words) THEN 'place'
      WHEN word IN (SELECT word FROM person_words) THEN 'person' END AS rule
  FROM words)
SELECT speaker, rule, count(*) AS removed, count(DISTINCT word) AS distinct_words
FROM charged WHERE rule IS NOT NULL GROUP BY speaker, rule"""

PLACE_MENTIONS_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """,
region_words AS (
  SELECT DISTINCT region, word FROM (
    SELECT state AS region, lower(state) AS word FROM places WHERE state IS NOT NULL
    UNION ALL
    SELECT state AS region, unnest(""" + NAME_PIECES_SQL.format(c="state_name") + """) AS word FROM places))
SELECT w.speaker, r.region, count(*) AS mentions FROM words w JOIN region_words r ON w.word = r.word
GROUP BY w.speaker, r.region"""

TERM_FIRST_USE_BY_AUTHOR_SQL = A.AUTHOR_TERMS_SQL + """,
post_times AS (SELECT DISTINCT post_id, created_at FROM originals WHERE created_at IS NOT NULL)
SELECT w.speaker, w.word, min(t.created_at) AS first_used, max(t.created_at) AS last_used,
       count(DISTINCT w.post_id) AS posts
FROM words w JOIN post_times t ON w.post_id = t.post_id
WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="w.word") + """ AND w.word NOT IN (SELECT word FROM lexicon)
GROUP BY w.speaker, w.word"""
