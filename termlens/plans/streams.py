"""Streaming jobs over the posts table read as a stream of export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.plans import analysis as A
from termlens.plans.ingest import ENRICHED_COLUMNS, MERGE_SNAPSHOT_POSTS_SQL, PREPARE_POSTS_SQL
from termlens.plans.inputs import CREATED_TS_SQL, ENRICHED_POSTS_SQL, fill_sql, places, roster, stop_words
from termlens.sources.outputs import output_path, resumable_state
from termlens.sources.tables import POSTS_COLUMNS, table_path
from termlens.streaming import jobs as S


def stream_state(spark: SparkSession, folder: str, job: str, *static: str) -> str:
    """Where a job keeps its progress and tables, so that its next run goes on from there.

    ``static`` names the fixed tables that its saved rows depend on.
    """
    return resumable_state(spark, output_path(spark, folder, "streams", job),
                           *[table_path(folder, t) for t in ("posts", *static)])


def stream_current_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current posts table kept up to date from the stream, upserting by post_id."""
    state = stream_state(spark, folder, "current_posts")
    S.run_current_posts(S.posts_stream(spark, table_path(folder, "posts")), state)
    return S.read_current_posts(spark, state).select(
        "post_id", "snapshot", "collected_at", "created_at", "screen_name", "text", "retweet_text",
        "retweet_count", "favorite_count", "party_affiliation", "abbreviation")


def stream_enriched_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched posts maintained from the stream with the roster read once."""
    from termlens.operators.enrich import enrich_with_roster
    state = stream_state(spark, folder, "enriched_posts", "officials")
    ro = roster(spark, folder)
    S.run_enriched_posts(S.posts_stream(spark, table_path(folder, "posts")), ro, state)
    schema = enrich_with_roster(spark.createDataFrame([], S.POSTS_SCHEMA), ro).select(*ENRICHED_COLUMNS).schema
    return S.read_enriched_posts(spark, state, schema).select(
        "speaker", "post_id", "created_at", "governor", "party_affiliation", "party_abbrev", "text", "retweet_text")


def stream_quarantine_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing validation as they stream in, one per failed check."""
    state = stream_state(spark, folder, "quarantine", "officials")
    S.run_quarantine(S.posts_stream(spark, table_path(folder, "posts")), roster(spark, folder), state)
    return S.read_quarantine(spark, state)


def stream_hourly_posts_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per account per UTC creation hour, with late and repeated rows."""
    state = stream_state(spark, folder, "hourly_posts")
    S.run_hourly_posts(S.posts_stream(spark, table_path(folder, "posts")), state)
    return S.read_hourly_posts(spark, state)


def stream_word_counts_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Running cleaned word counts per party, each post counted once (its latest capture)."""
    state = stream_state(spark, folder, "party_word_counts", "officials")
    S.run_word_deltas(S.posts_stream(spark, table_path(folder, "posts")), *S.by_party(roster(spark, folder)), state, by_day=False)
    return S.read_party_word_counts(spark, state, stop_words(spark, folder), by_day=False)


def stream_daily_word_counts_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word counts per party and UTC creation day from the stream."""
    state = stream_state(spark, folder, "party_daily_word_counts", "officials")
    S.run_word_deltas(S.posts_stream(spark, table_path(folder, "posts")), *S.by_party(roster(spark, folder)), state, by_day=True)
    return S.read_party_word_counts(spark, state, stop_words(spark, folder), by_day=True)


def stream_author_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running cleaned word counts per author; a governor's first original post also takes their name out of earlier counts."""
    state = stream_state(spark, folder, "author_word_counts", "officials")
    officials = roster(spark, folder)
    S.run_word_deltas(S.posts_stream(spark, table_path(folder, "posts")), *S.by_author(officials), state, by_day=False)
    return S.read_author_word_counts(spark, state, stop_words(spark, folder), places(spark, folder), officials)


# ---- reference SQL (DuckDB) ---------------------------------------------------
# Once every row has arrived, the streamed tables equal their batch versions.

STREAM_CURRENT_POSTS_SQL = """
SELECT post_id, snapshot, collected_at, created_at, screen_name, text, retweet_text, retweet_count, favorite_count,
       party_affiliation, abbreviation
FROM (""" + MERGE_SNAPSHOT_POSTS_SQL + ")"

STREAM_ENRICHED_POSTS_SQL = """
SELECT speaker, post_id, created_at, governor, party_affiliation, party_abbrev, text, retweet_text
FROM (""" + PREPARE_POSTS_SQL + ")"

STREAM_WORD_COUNTS_BY_PARTY_SQL = A.CLEAN_WORD_COUNTS_BY_PARTY_SQL

STREAM_AUTHOR_WORD_COUNTS_SQL = A.CLEAN_WORD_COUNTS_BY_AUTHOR_SQL

# Day and party as one struct group (null party kept); rows without a day are dropped.
STREAM_DAILY_WORD_COUNTS_BY_PARTY_SQL = "WITH " + ENRICHED_POSTS_SQL + ",\n" + fill_sql(
    A._WORDS_SQL, lexicon="SELECT word FROM stop_words",
    group="CASE WHEN created_at IS NOT NULL THEN struct_pack(day := CAST(created_at AS DATE), "
          "party := party_affiliation) END") + """
SELECT speaker.day AS day, speaker.party AS speaker, word, n FROM clean_words WHERE speaker IS NOT NULL"""

STREAM_HOURLY_POSTS_BY_ACCOUNT_SQL = """
SELECT screen_name, date_trunc('hour', created_ts) AS window_start, count(DISTINCT post_id) AS posts
FROM (SELECT screen_name, post_id, """ + CREATED_TS_SQL.format(c="created_at") + """ AS created_ts FROM posts)
WHERE created_ts IS NOT NULL GROUP BY ALL"""
