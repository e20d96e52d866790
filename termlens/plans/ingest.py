"""Ingest jobs: merging daily exports, validation, parsing, enrichment and
the typed table every analysis reads."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlens.functions.times import parse_created_at as parse_time, trim_space
from termlens.operators.audit import missing_party_counts, party_conflicts
from termlens.operators.current import latest_capture
from termlens.operators.enrich import enrich_with_officeholder, enrich_with_roster
from termlens.operators.history import add_export, applied_exports, read_history, versions
from termlens.operators.joins import checked_broadcast
from termlens.plans.inputs import (
    CREATED_TS_SQL, CURRENT_POSTS_SQL, ENRICHED_POSTS_SQL, current_posts, enriched_posts, raw_posts, roster,
)
from termlens.sources.checkpoint import read_checkpoint, write_checkpoint
from termlens.sources.csv import read_csv_strings, write_csv
from termlens.sources.outputs import output_path, read_if_written, resumable_state, source_files
from termlens.sources.tables import POSTS_COLUMNS, POSTS_SCHEMA, table_path
from termlens.session import materialize, rows_by_value, saved_table


def upsert_exports(current: DataFrame | None, exports: DataFrame) -> DataFrame:
    """Merge export rows into a current posts table keyed by post_id.

    Unseen posts are inserted; a stored row is replaced only by a capture
    with a greater collected_at. The merge is order-free and idempotent.
    """
    rows = exports if current is None else current.unionByName(exports)
    return latest_capture(rows)


def merge_snapshot_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current posts table: every export upserted, keeping each post's latest capture."""
    return upsert_exports(None, raw_posts(spark, folder)).select(*POSTS_COLUMNS)


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """post_id, raw created_at and its UTC timestamp for every current post."""
    cur = current_posts(spark, folder, ["post_id", "created_at"])
    return cur.select("post_id", "created_at", parse_time("created_at").alias("created_ts"))


# ---- validation --------------------------------------------------------------

def quarantine_reasons(posts: DataFrame, officials: DataFrame) -> DataFrame:
    """post_id, snapshot, reason: one row per (row, failed check), every copy checked.

    Checks: bad_created_at, missing_created_at, missing_text, unknown_region
    (no exact roster code) and party_conflict (a non-null party differing
    from a non-null party of a matching roster row).
    """
    codes = officials.groupBy("state_abbrev").agg(
        F.collect_set("party_affiliation").alias("__parties"))
    codes = checked_broadcast(codes.withColumnRenamed("state_abbrev", "__code"))
    joined = posts.join(codes, posts["abbreviation"] == F.col("__code"), "left")
    party = F.col("party_affiliation")
    checks = F.array(
        F.when(F.col("created_at").isNotNull() & parse_time("created_at").isNull(), F.lit("bad_created_at")),
        F.when(F.col("created_at").isNull(), F.lit("missing_created_at")),
        F.when(F.col("text").isNull() | (trim_space(F.col("text")) == ""), F.lit("missing_text")),
        F.when(F.col("__code").isNull(), F.lit("unknown_region")),
        F.when(party.isNotNull() & F.exists("__parties", lambda p: p != party), F.lit("party_conflict")),
    )
    return (joined.select("post_id", "snapshot", F.explode(checks).alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_rows(posts: DataFrame, officials: DataFrame) -> DataFrame:
    """The rows that pass every check, which continue to the current posts table."""
    bad = quarantine_reasons(posts, officials).select("post_id", "snapshot").distinct()
    return posts.join(bad, ["post_id", "snapshot"], "left_anti")


def validate_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw posts row checked; failures listed with a reason code.

    The list is saved as the quarantine table, and the rows that pass every
    check go on to a table of current posts beside it.
    """
    posts, officials = raw_posts(spark, folder), roster(spark, folder)
    quarantine, valid = (output_path(spark, folder, "validated", t) for t in ("quarantine", "current_posts"))
    write_checkpoint(quarantine_reasons(posts, officials), quarantine)
    reasons = read_checkpoint(spark, quarantine)
    failed = reasons.select("post_id", "snapshot").distinct()
    write_checkpoint(upsert_exports(None, posts.join(failed, ["post_id", "snapshot"], "left_anti")).select(*POSTS_COLUMNS), valid)
    return reasons


# ---- stepwise ingest ---------------------------------------------------------

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("new_posts", T.LongType()),
    T.StructField("updated_posts", T.LongType()),
])


# The stored log also names the folder that each row commits, and tells if it holds the whole current table.
STORED_LOG_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("version", T.StringType()), T.StructField("whole", T.BooleanType())])
# After so many exports, one writes the whole current table, also within a run.
WHOLE_EVERY = 16


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(STORED_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_dir)


def _applied(spark: SparkSession, log_dir: str) -> DataFrame | None:
    try:
        return _read_log(spark, log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_exports(spark: SparkSession, posts: DataFrame, state_dir: str,
                   max_exports: int | None = None) -> None:
    """Apply exports one at a time, in ascending snapshot order, durably.

    The rows of each export are written to a folder of their own, and those of
    the last one are merged with all before them into the whole current table.
    Then one progress row (seq, snapshot, rows_read, new_posts, updated_posts and
    the folder) is written under ``log``. The log row is the commit: a restart
    reads the log, continues from the folders committed and re-applies only
    exports without a log row, so nothing is lost or counted twice. Every
    attempt writes to folders of its own, so a retry after a crash never
    writes over earlier output. ``max_exports`` stops after that many new exports
    (to pause a run).
    """
    log_dir = f"{state_dir}/log"
    log = _applied(spark, log_dir)
    rows = [] if log is None else log.collect()
    done = {r["snapshot"]: r["seq"] for r in rows}
    snapshots = [r["snapshot"] for r in posts.select("snapshot").distinct().orderBy("snapshot").collect()]
    folders = _current_folders(rows)
    todo = [snap for snap in snapshots if snap not in done][:max_exports]
    for snap in todo:
        seq = max(done.values(), default=0) + 1  # commits are numbered as they happen, also for a late export
        export = posts.where(F.col("snapshot") == snap).select(*POSTS_COLUMNS)
        current = read_parts(spark, folders) if folders else None
        ids = export.groupBy("post_id").agg(F.count("*").alias("copies"), F.lit(False).alias("known"))
        if current is not None:
            seen = current.select("post_id", F.lit(0).cast("long").alias("copies"), F.lit(True).alias("known"))
            ids = ids.unionByName(seen).groupBy("post_id").agg(F.sum("copies").alias("copies"), F.max("known").alias("known"))
        stats = ids.where("copies > 0").agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"), F.count_if(~F.col("known")).alias("new_posts"),
                                            F.count_if("known").alias("updated_posts")).first()
        whole = snap == todo[-1] or seq % WHOLE_EVERY == 0
        attempt = uuid.uuid4().hex[:12]
        version = f"{state_dir}/current/{seq:08d}-{attempt}"
        write_checkpoint(upsert_exports(current, export).select(*POSTS_COLUMNS) if whole else export, version)
        folders = [version] if whole else [*folders, version]
        entry = spark.createDataFrame([(seq, snap, *stats, version, whole)], STORED_LOG_SCHEMA)
        write_checkpoint(entry.coalesce(1), f"{log_dir}/{seq:08d}-{attempt}")
        done[snap] = seq


def _current_folders(log: list[Row]) -> list[str]:
    """The folders that make up the current table: the last whole one and those after it."""
    whole = max((r["seq"] for r in log if r["whole"]), default=0)
    return [r["version"] for r in sorted(log, key=lambda r: r["seq"]) if r["seq"] >= whole]


def read_parts(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(POSTS_SCHEMA).parquet(*folders)


def ingest_log(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read_log(spark, f"{state_dir}/log").select(*[f.name for f in LOG_SCHEMA.fields])


def ingest_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current posts table; after a run that was stopped, its parts are merged on reading."""
    folders = _current_folders(_read_log(spark, f"{state_dir}/log").collect())
    return read_parts(spark, folders) if len(folders) == 1 else latest_capture(read_parts(spark, folders)).select(*POSTS_COLUMNS)


def resume_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every export stepwise with a durable progress log; return the log.

    Log and current table keep their place, so the next run applies only new exports.
    """
    state = resumable_state(spark, output_path(spark, folder, "ingest"), table_path(folder, "posts"))
    ingest_exports(spark, raw_posts(spark, folder), state)
    return ingest_log(spark, state).select(*[f.name for f in LOG_SCHEMA.fields])


# The columns whose change makes a new version of a post.
VERSIONED_COLUMNS = ["screen_name", "created_at", "text", "retweet_text", "retweet_count", "favorite_count", "lang", "state",
                     "abbreviation", "party_affiliation", "date_assumed_office", "office_title"]


def posts_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's versions over all exports, with the period in which each held.

    The history table keeps its place; each run fits in the exports that it lacks.
    """
    state = resumable_state(spark, output_path(spark, folder, "history"), table_path(folder, "posts"))
    posts, done = raw_posts(spark, folder), applied_exports(spark, state)
    # One small row for each export.
    new = sorted({r.snapshot for r in posts.select("snapshot").distinct().collect()} - set(done))
    for export, rows in zip(new, rows_by_value(posts, "snapshot", new)):
        add_export(rows, export, state, done=done)
    history = read_history(spark, state)
    history = versions(posts) if history is None else history
    return history.select("post_id", "version", "valid_from", "valid_to", "captures", *VERSIONED_COLUMNS)


# ---- enrichment --------------------------------------------------------------

ENRICHED_COLUMNS = ["speaker", "post_id", "snapshot", "collected_at", "created_at", "screen_name", "text",
                    "retweet_text", "retweet_count", "favorite_count", "lang", "state", "abbreviation",
                    "governor", "date_assumed_office", "party_affiliation", "party_abbrev"]


AUDITED_COLUMNS = ["post_id", "collected_at", "state", "abbreviation", "party_affiliation"]


def prepare(posts: DataFrame, officials: DataFrame, out_dir: str, show_audits: bool = True) -> DataFrame:
    """Parse, enrich, label and persist the current posts; return the saved table.

    Puts the typed table at ``out_dir/enriched`` and the same rows as headed
    CSV (null as NA) at ``out_dir/enriched_csv``, in the place of earlier
    ones, and prints the missing-party and party-conflict audits. Whole posts
    are shuffled only if some post has several captures. ``posts`` are read several
    times, mostly a few columns, so they should come from a table that has columns.
    """
    current, audited = posts, posts.select(*AUDITED_COLUMNS)
    if not audited.groupBy("post_id").count().where("count > 1").isEmpty():
        current, audited = latest_capture(posts), saved_table(latest_capture(audited))
    if show_audits:
        missing_party_counts(audited).orderBy("state").show(100, truncate=False)
        party_conflicts(audited, officials).orderBy("post_id").show(20, truncate=False)
    write_checkpoint(enrich_with_roster(current, officials).select(*ENRICHED_COLUMNS), f"{out_dir}/enriched")
    saved = read_checkpoint(posts.sparkSession, f"{out_dir}/enriched")
    write_csv(saved, f"{out_dir}/enriched_csv")
    return saved


def prepare_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched posts table, written for later jobs and returned; prints both party audits."""
    out_dir = output_path(spark, folder, "prepared")
    files = materialize(source_files(spark, table_path(folder, "posts"), table_path(folder, "officials")))
    saved = prepare(raw_posts(spark, folder), roster(spark, folder), out_dir)
    write_checkpoint(files, f"{out_dir}/sources")
    return saved


def prepared_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The table that :func:`prepare_posts` saved; it is prepared now if missing or if its sources have changed since."""
    out_dir = output_path(spark, folder, "prepared")
    made_from = read_if_written(spark, f"{out_dir}/sources")
    if made_from is not None:
        files = source_files(spark, table_path(folder, "posts"), table_path(folder, "officials"))
        if made_from.exceptAll(files).isEmpty() and files.exceptAll(made_from).isEmpty():
            return read_checkpoint(spark, f"{out_dir}/enriched")
    return prepare_posts(spark, folder)


def posts_by_officeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Each current post once, with the governor who was in office when it was written; saved for later analyses."""
    path = output_path(spark, folder, "mended", "enriched")
    posts = latest_capture(raw_posts(spark, folder))
    write_checkpoint(enrich_with_officeholder(posts, roster(spark, folder)).select(*ENRICHED_COLUMNS), path)
    return read_checkpoint(spark, path)


def enriched_checkpoint_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table saved as a typed checkpoint and reloaded by a separate read."""
    path = output_path(spark, folder, "roundtrip", "enriched")
    write_checkpoint(enriched_posts(spark, folder).select(*ENRICHED_COLUMNS), path)
    reloaded = read_checkpoint(spark, path)
    return reloaded.select("speaker", "post_id", "created_at", "governor", "party_affiliation", "text",
                           "retweet_text")


def iso_utc(ts: F.Column) -> F.Column:
    """ISO 8601 UTC text with a Z suffix; fraction digits only when present."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(),
                  F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                           F.lit("Z")))


def enriched_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched posts exported as one headed CSV data set and read back as written: a null is ``NA``."""
    path = output_path(spark, folder, "export", "enriched_csv")
    enriched = enriched_posts(spark, folder).select(*ENRICHED_COLUMNS)
    text_cols = [iso_utc(F.col(c)).alias(c) if c in ("collected_at", "created_at") else F.col(c).cast("string").alias(c)
                 for c in ENRICHED_COLUMNS]
    write_csv(enriched.select(*text_cols), path)
    back = read_csv_strings(spark, path, ENRICHED_COLUMNS, nulls=False)
    return back.select("speaker", "post_id", "created_at", "governor", "party_affiliation", "text")


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed posts CSV export with every column as text."""
    return read_csv_strings(spark, path, POSTS_COLUMNS)


def typed_posts(text_posts: DataFrame) -> DataFrame:
    """Posts read as text, with the column types of the posts table."""
    return text_posts.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in POSTS_SCHEMA.fields])


# ---- reference SQL (DuckDB) ---------------------------------------------------

MERGE_SNAPSHOT_POSTS_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT * REPLACE (CAST(collected_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS collected_at) FROM current_posts"""

PARSE_CREATED_AT_SQL = "WITH " + CURRENT_POSTS_SQL + """
SELECT post_id, created_at, """ + CREATED_TS_SQL.format(c="created_at") + """ AS created_ts FROM current_posts"""

PREPARE_POSTS_SQL = "WITH " + ENRICHED_POSTS_SQL + """
SELECT * FROM enriched"""

POSTS_BY_OFFICEHOLDER_SQL = "WITH " + CURRENT_POSTS_SQL + r""",
cleaned AS (SELECT * REPLACE (upper(regexp_replace(abbreviation, '^\s+|\s+$', '', 'g')) AS abbreviation,
                              CAST(collected_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS collected_at),
                   """ + CREATED_TS_SQL.format(c="created_at") + r""" AS created_ts FROM current_posts),
holders AS (
  SELECT upper(regexp_replace(state_abbrev, '^\s+|\s+$', '', 'g')) AS code, governor, party_affiliation AS party, date_assumed_office AS since,
         coalesce(try_strptime(trim(date_assumed_office), '%Y-%m-%d'), try_strptime(trim(date_assumed_office), '%m/%d/%Y'),
                  TIMESTAMP '0001-01-01') AS start FROM officials),
chosen AS (
  SELECT * FROM cleaned c LEFT JOIN holders h ON h.code = c.abbreviation AND h.start <= CAST(coalesce(created_ts, collected_at) AS DATE)
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY h.start DESC NULLS LAST, governor NULLS LAST, party NULLS LAST, since NULLS LAST) = 1)
SELECT coalesce(governor, 'NA') || ' (' || coalesce(abbreviation, 'NA') || '-' || coalesce(substr(party, 1, 1), 'NA') || ')' AS speaker,
       post_id, snapshot, collected_at, created_ts AS created_at, screen_name, text, retweet_text, retweet_count, favorite_count, lang, state,
       abbreviation, governor, since AS date_assumed_office, party AS party_affiliation, substr(party, 1, 1) AS party_abbrev
FROM chosen"""

VALIDATE_RAW_POSTS_SQL = """
WITH checked AS (SELECT *, """ + CREATED_TS_SQL.format(c="created_at") + """ AS created_ts FROM posts)
SELECT post_id, snapshot, reason FROM (
  SELECT post_id, snapshot, unnest([
    CASE WHEN created_at IS NOT NULL AND created_ts IS NULL THEN 'bad_created_at' END,
    CASE WHEN created_at IS NULL THEN 'missing_created_at' END,
    CASE WHEN text IS NULL OR regexp_replace(text, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_text' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM officials o WHERE o.state_abbrev = p.abbreviation) THEN 'unknown_region' END,
    CASE WHEN p.party_affiliation IS NOT NULL AND EXISTS (
           SELECT 1 FROM officials o WHERE o.state_abbrev = p.abbreviation AND o.party_affiliation IS NOT NULL
             AND o.party_affiliation <> p.party_affiliation) THEN 'party_conflict' END]) AS reason
  FROM checked p)
WHERE reason IS NOT NULL"""

POSTS_VERSION_HISTORY_SQL = """
WITH captures AS (SELECT DISTINCT * FROM posts),
marked AS (
  SELECT *, {values} AS vals, lag({values}) OVER w AS earlier, row_number() OVER w AS rn FROM captures
  WINDOW w AS (PARTITION BY post_id ORDER BY collected_at, snapshot)),
numbered AS (
  SELECT *, sum(CASE WHEN rn > 1 AND vals IS NOT DISTINCT FROM earlier THEN 0 ELSE 1 END)
              OVER (PARTITION BY post_id ORDER BY collected_at, snapshot) AS version FROM marked),
periods AS (
  SELECT post_id, version, min(CAST(collected_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS valid_from, count(*) AS captures, any_value(vals) AS vals
  FROM numbered GROUP BY post_id, version)
SELECT post_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY post_id ORDER BY version) AS valid_to, captures, unnest(vals) FROM periods
""".replace("{values}", "struct_pack(" + ", ".join(f"{c} := {c}" for c in VERSIONED_COLUMNS) + ")")
