"""Audit and exploration jobs over current and enriched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.operators.audit import (
    count_by, missing_party_counts, party_conflicts, roster_fanout, table_profile, unmatched_codes,
)
from termlens.functions.times import utc_day
from termlens.plans.inputs import (
    CURRENT_POSTS_SQL, ENRICHED_POSTS_SQL, current_posts, enriched_posts, original_posts, raw_posts, roster,
)


def posts_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the raw posts table: type, row count and null count per column."""
    return table_profile(raw_posts(spark, folder))


def enriched_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the enriched posts table."""
    from termlens.plans.ingest import ENRICHED_COLUMNS
    return table_profile(enriched_posts(spark, folder).select(*ENRICHED_COLUMNS))


def missing_party_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Current posts with no party of their own, per state."""
    return missing_party_counts(current_posts(spark, folder, ["state", "party_affiliation"]))


def party_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Current posts whose own party disagrees with the matched roster row's."""
    cur = current_posts(spark, folder, ["abbreviation", "party_affiliation"])
    return party_conflicts(cur, roster(spark, folder))


def unmatched_region_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Current posts whose region code finds no roster row, per code as written."""
    return unmatched_codes(current_posts(spark, folder, ["abbreviation"]), roster(spark, folder))


def roster_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Roster codes listed more than once and the rows they add to the enrichment."""
    return roster_fanout(current_posts(spark, folder, ["abbreviation"]), roster(spark, folder))


def posts_per_party(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per roster party."""
    return count_by(enriched_posts(spark, folder, ["post_id"]), ["party_affiliation"])


def posts_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per state name as given in the posts."""
    return count_by(enriched_posts(spark, folder, ["state"]), ["state"])


def original_posts_per_speaker(spark: SparkSession, folder: str) -> DataFrame:
    """Original post rows per author label."""
    return count_by(original_posts(enriched_posts(spark, folder, ["retweet_text"])), ["speaker"])


def _edge_posts(spark: SparkSession, folder: str, newest: bool) -> DataFrame:
    enriched = enriched_posts(spark, folder, ["created_at", "text"])
    ts = F.col("created_at").desc_nulls_last() if newest else F.col("created_at").asc_nulls_last()
    first = enriched.orderBy(ts, F.col("post_id").asc(), F.col("governor").asc_nulls_last()).limit(10)
    ranked = first.withColumn("rank", F.row_number().over(
        Window.orderBy(ts, F.col("post_id").asc(), F.col("governor").asc_nulls_last())).cast("int"))
    return ranked.select("rank", "speaker", "post_id", "created_at", "text")


def earliest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten oldest enriched posts (null times last)."""
    return _edge_posts(spark, folder, newest=False)


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest enriched posts (null times last)."""
    return _edge_posts(spark, folder, newest=True)


def speaker_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author label: region, governor, party letter, posts, reposts and repost share."""
    enriched = enriched_posts(spark, folder, ["retweet_text"])
    out = enriched.groupBy("speaker").agg(
        F.first("abbreviation", ignorenulls=True).alias("abbreviation"),
        F.first("governor", ignorenulls=True).alias("governor"),
        F.first("party_abbrev", ignorenulls=True).alias("party_abbrev"),
        F.count("*").alias("posts"),
        F.count("retweet_text").alias("reposts"),
    )
    return out.select("speaker", "abbreviation", "governor", "party_abbrev", "posts", "reposts",
                      (F.col("posts") - F.col("reposts")).alias("originals"),
                      (F.col("reposts") / F.col("posts")).alias("repost_share"))


def posts_per_day_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per UTC day of creation and roster party, with the originals among them."""
    enriched = enriched_posts(spark, folder, ["created_at", "retweet_text"])
    day = utc_day("created_at")
    return (enriched.groupBy(day.alias("day"), "party_affiliation")
            .agg(F.count("*").alias("posts"), F.count(F.when(F.col("retweet_text").isNull(), 1)).alias("originals")))


# ---- reference SQL (DuckDB) ---------------------------------------------------
# Plain statements of what the audits return, over the same tables; the
# tests compare each job with its statement.

MISSING_PARTY_AUDIT_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT state, count(*) AS n FROM current_posts WHERE party_affiliation IS NULL GROUP BY state"""

PARTY_CONFLICT_AUDIT_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT c.post_id, c.abbreviation, c.party_affiliation AS post_party, o.party_affiliation AS roster_party, o.governor
FROM current_posts c JOIN officials o ON c.abbreviation = o.state_abbrev
WHERE c.party_affiliation IS NOT NULL AND o.party_affiliation IS NOT NULL
  AND c.party_affiliation <> o.party_affiliation"""

UNMATCHED_REGION_POSTS_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT abbreviation, count(*) AS n FROM current_posts c
WHERE NOT EXISTS (SELECT 1 FROM officials o WHERE o.state_abbrev = c.abbreviation)
GROUP BY abbreviation"""

ROSTER_FANOUT_REPORT_SQL = "WITH " + CURRENT_POSTS_SQL + """,
repeated AS (SELECT state_abbrev, count(*) AS roster_rows FROM officials GROUP BY state_abbrev HAVING count(*) >= 2)
SELECT r.state_abbrev, r.roster_rows, count(c.post_id) AS posts, count(c.post_id) * (r.roster_rows - 1) AS extra_rows
FROM repeated r LEFT JOIN current_posts c ON c.abbreviation = r.state_abbrev
GROUP BY r.state_abbrev, r.roster_rows"""

POSTS_PER_PARTY_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT party_affiliation, count(*) AS n FROM enriched GROUP BY party_affiliation"""

POSTS_PER_STATE_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT state, count(*) AS n FROM enriched GROUP BY state"""

ORIGINAL_POSTS_PER_SPEAKER_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT speaker, count(*) AS n FROM originals GROUP BY speaker"""

SPEAKER_ACTIVITY_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT speaker, min(abbreviation) AS abbreviation, min(governor) AS governor, min(party_abbrev) AS party_abbrev,
       count(*) AS posts, count(retweet_text) AS reposts, count(*) - count(retweet_text) AS originals,
       count(retweet_text) / count(*) AS repost_share
FROM enriched GROUP BY speaker"""

POSTS_PER_DAY_BY_PARTY_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT CAST(created_at AS DATE) AS day, party_affiliation, count(*) AS posts,
       count(*) FILTER (WHERE retweet_text IS NULL) AS originals
FROM enriched GROUP BY ALL"""

_EDGE_POSTS_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, speaker, post_id, created_at, text
FROM enriched WINDOW w AS (ORDER BY created_at {direction} NULLS LAST, post_id, governor NULLS LAST)
QUALIFY rank <= 10"""

EARLIEST_POSTS_SQL = _EDGE_POSTS_SQL.replace("{direction}", "ASC")

LATEST_POSTS_SQL = _EDGE_POSTS_SQL.replace("{direction}", "DESC")

# Column names and Spark type names of the posts table and of the enriched table, in table order.
POSTS_TABLE_TYPES = [
    ("post_id", "bigint"), ("snapshot", "string"), ("collected_at", "timestamp"), ("created_at", "string"),
    ("screen_name", "string"), ("text", "string"), ("retweet_text", "string"), ("retweet_count", "bigint"),
    ("favorite_count", "bigint"), ("lang", "string"), ("state", "string"), ("abbreviation", "string"),
    ("party_affiliation", "string"), ("date_assumed_office", "string"), ("office_title", "string"),
]
ENRICHED_TABLE_TYPES = [
    ("speaker", "string"), ("post_id", "bigint"), ("snapshot", "string"), ("collected_at", "timestamp"),
    ("created_at", "timestamp"), ("screen_name", "string"), ("text", "string"), ("retweet_text", "string"),
    ("retweet_count", "bigint"), ("favorite_count", "bigint"), ("lang", "string"), ("state", "string"),
    ("abbreviation", "string"), ("governor", "string"), ("date_assumed_office", "string"),
    ("party_affiliation", "string"), ("party_abbrev", "string"),
]


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column_name, CAST({i} AS INTEGER) AS position, '{kind}' AS data_type, "
        f"count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table}"
        for i, (name, kind) in enumerate(columns, start=1))


POSTS_TABLE_PROFILE_SQL = _profile_sql("posts", POSTS_TABLE_TYPES)

ENRICHED_TABLE_PROFILE_SQL = "WITH " + ENRICHED_POSTS_SQL + "\n" + _profile_sql("enriched", ENRICHED_TABLE_TYPES)
