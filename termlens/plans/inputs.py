"""Loading the input tables and the shared derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.current import latest_capture
from termlens.operators.enrich import enrich_with_roster
from termlens.sources.tables import POSTS_SCHEMA, read_table, table_path


def raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row, read with the raw posts schema."""
    return spark.read.schema(POSTS_SCHEMA).parquet(table_path(folder, "posts"))


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "officials")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


# The columns the text analyses read from the enriched posts.
ANALYSIS_COLUMNS = ["post_id", "text", "retweet_text", "abbreviation"]


def current_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One row per post_id: its latest capture (optionally only some columns)."""
    return latest_capture(raw_posts(spark, folder), columns=columns)


def enriched_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current posts parsed, joined to the roster and labelled.

    ``columns`` keeps only those post columns (plus the roster's), which
    lets a job that needs a few columns shuffle only those.
    """
    if columns is not None and "abbreviation" not in columns:
        columns = [*columns, "abbreviation"]
    return enrich_with_roster(current_posts(spark, folder, columns), roster(spark, folder))


def original_posts(enriched: DataFrame) -> DataFrame:
    """Rows without repost text (a post matched by two roster rows stays twice)."""
    return enriched.where(F.col("retweet_text").isNull())


# ---- reference SQL (DuckDB) ---------------------------------------------------
# Plain SQL statements of the same tables, used by the tests as an
# independent statement of what the jobs return. Each is a WITH list that
# later statements extend.

# Trimmed creation time, then the UTC timestamp for the three accepted shapes.
CREATED_TS_SQL = r"""CASE WHEN regexp_matches(regexp_replace({c}, '^\s+|\s+$', '', 'g'),
  '^\d{{4}}-\d{{2}}-\d{{2}}( \d{{2}}:\d{{2}}:\d{{2}}|T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}:\d{{2}}))$')
 THEN CAST(try_strptime(replace(CASE WHEN contains(regexp_replace({c}, '^\s+|\s+$', '', 'g'), ' ')
        THEN replace(regexp_replace({c}, '^\s+|\s+$', '', 'g'), ' ', 'T') || '+00:00'
        ELSE regexp_replace({c}, '^\s+|\s+$', '', 'g') END, 'Z', '+00:00'),
      '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) END"""

CURRENT_POSTS_SQL = """current_posts AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS __rn FROM posts)
  WHERE __rn = 1)"""

ENRICHED_POSTS_SQL = CURRENT_POSTS_SQL + """,
enriched AS (
  SELECT coalesce(o.governor, 'NA') || ' (' || coalesce(c.abbreviation, 'NA') || '-'
           || coalesce(substr(o.party_affiliation, 1, 1), 'NA') || ')' AS speaker,
         c.post_id, c.snapshot, CAST(c.collected_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS collected_at,
         """ + CREATED_TS_SQL.format(c="c.created_at") + """ AS created_at,
         c.screen_name, c.text, c.retweet_text, c.retweet_count, c.favorite_count, c.lang, c.state,
         c.abbreviation, o.governor, o.date_assumed_office, o.party_affiliation,
         substr(o.party_affiliation, 1, 1) AS party_abbrev
  FROM current_posts c LEFT JOIN officials o ON c.abbreviation = o.state_abbrev),
originals AS (SELECT * FROM enriched WHERE retweet_text IS NULL)"""

# Katakana runs spaced apart, then the word pattern (RE2 has no possessive
# quantifiers; the matches are the same).
TOKENS_SQL = r"""regexp_extract_all(regexp_replace(lower({c}), '([\x{{30A1}}-\x{{30FA}}\x{{30FC}}-\x{{30FF}}]+)', ' \1 ', 'g'),
  '(?:\p{{L}}[\p{{L}}\p{{M}}]*(?:[''’.]\p{{L}}[\p{{L}}\p{{M}}]*)*|\p{{Nd}}+(?:[.,;''’]\p{{Nd}}+)*|_+)+')"""

EXCLUDED_TERM_SQL = "regexp_matches({c}, '[0-9]|htt|t.co')"

NAME_PIECES_SQL = r"""list_filter(regexp_split_to_array(regexp_replace(lower({c}), '^\s+|\s+$', '', 'g'), '[^\p{{L}}\p{{N}}.]+'), lambda x: x <> '')"""

PLACE_WORDS_SQL = """place_regions AS (SELECT DISTINCT lower(state) AS code, lower(state_name) AS name FROM places),
place_words AS (
  SELECT DISTINCT word, kind FROM (
    SELECT code AS word, 'code' AS kind FROM place_regions WHERE code IS NOT NULL
    UNION ALL
    SELECT unnest(""" + NAME_PIECES_SQL.format(c="name") + """) AS word, 'name' AS kind FROM place_regions))"""

PERSON_WORDS_SQL = """person_words AS (
  SELECT DISTINCT unnest(""" + NAME_PIECES_SQL.format(c="governor") + """) AS word
  FROM (SELECT DISTINCT governor FROM originals WHERE governor IS NOT NULL))"""


def fill_sql(template: str, **parts: str) -> str:
    """Substitute ``{name}`` placeholders without touching other braces."""
    for key, value in parts.items():
        template = template.replace("{" + key + "}", value)
    return template
