"""Streaming jobs over the posts export stream.

Run functions start a query on a stream of posts rows, process what is
available (``availableNow``), and return; the matching read function
compacts the sink into the final table. Restarting a run with the same
checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlens.functions.labels import author_label, party_letter
from termlens.functions.times import parse_created_at, utc_day, utc_hour_start
from termlens.operators.current import latest_capture
from termlens.operators.enrich import enrich_with_roster
from termlens.operators.joins import checked_broadcast, matching_rows, null_safe_join
from termlens.operators.lexicons import exclude_words, exclusion_words, lexicon_bound
from termlens.operators.tokens import tokenize_posts
from termlens.plans.ingest import ENRICHED_COLUMNS, quarantine_reasons
from termlens.session import materialize, saved_table
from termlens.sources.tables import POSTS_SCHEMA
from termlens.streaming.changelog import batch_writer, latest_by_key, log_batch, read_log


def posts_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export rows arriving as Parquet files under ``path``, a folder or a single file.

    The path is given as a pattern that matches only itself, because a stream
    accepts a plain path only if it is a folder.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---- current posts -------------------------------------------------------------

def run_current_posts(stream: DataFrame, state_dir: str) -> None:
    """Upsert arriving captures into the current posts change log (latest capture per batch)."""
    writer = batch_writer(f"{state_dir}/changes", lambda b: latest_capture(b))
    _run(stream.writeStream.foreachBatch(writer), f"{state_dir}/checkpoint")


def read_current_posts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current posts table: for each post_id the capture with the greatest collected_at seen."""
    log = read_log(spark, f"{state_dir}/changes", _with_batch_id(POSTS_SCHEMA))
    return latest_capture(log.drop("batch_id"))


# ---- enriched posts --------------------------------------------------------------

def run_enriched_posts(stream: DataFrame, roster: DataFrame, state_dir: str) -> None:
    """Enrich arriving rows with the static roster (read once) and log them by post and governor."""
    static_roster = checked_broadcast(roster)

    def enrich(batch: DataFrame) -> DataFrame:
        latest = latest_capture(batch)
        return enrich_with_roster(latest, static_roster).select(*ENRICHED_COLUMNS)

    _run(stream.writeStream.foreachBatch(batch_writer(f"{state_dir}/changes", enrich)), f"{state_dir}/checkpoint")


def read_enriched_posts(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """Enriched rows of each post's latest capture (one row per matching roster row)."""
    log = read_log(spark, f"{state_dir}/changes", _with_batch_id(schema))
    newest = log.groupBy("post_id").agg(F.max("collected_at").alias("__newest"))
    rows = log.join(newest, "post_id").where(F.col("collected_at") == F.col("__newest"))
    return rows.drop("__newest", "batch_id").dropDuplicates(["post_id", "governor"])


# ---- quarantine ------------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("snapshot", T.StringType()),
                                  T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())])


def run_quarantine(stream: DataFrame, roster: DataFrame, state_dir: str) -> None:
    """Check every arriving row; failures go to the quarantine log, valid rows to the current posts log."""
    static_roster = checked_broadcast(roster)

    def route(batch: DataFrame, batch_id: int) -> None:
        reasons = quarantine_reasons(batch, static_roster)
        log_batch(reasons, f"{state_dir}/quarantine", batch_id)
        bad = reasons.select("post_id", "snapshot").distinct()
        good = batch.join(bad, ["post_id", "snapshot"], "left_anti")
        log_batch(latest_capture(good), f"{state_dir}/changes", batch_id)

    _run(stream.writeStream.foreachBatch(route), f"{state_dir}/checkpoint")


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_log(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# ---- hourly distinct posts per account --------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("screen_name", T.StringType()),
                              T.StructField("window_start", T.TimestampType()),
                              T.StructField("posts", T.LongType()), T.StructField("batch_id", T.LongType())])


def run_hourly_posts(stream: DataFrame, state_dir: str) -> None:
    """Distinct posts per account and UTC creation hour, updated as late and repeated rows arrive.

    Repeated captures are removed by streaming deduplication on
    (account, hour, post); the per-window count is a stateful aggregate in
    update mode, and each batch's updated windows are logged.
    """
    timed = (stream.select("screen_name", "post_id", parse_created_at("created_at").alias("ts"))
             .where(F.col("ts").isNotNull())
             .select("screen_name", "post_id", utc_hour_start("ts").alias("window_start")))
    counts = (timed.dropDuplicates(["screen_name", "window_start", "post_id"])
              .groupBy("screen_name", "window_start").agg(F.count("*").alias("posts")))
    writer = batch_writer(f"{state_dir}/changes")
    _run(counts.writeStream.outputMode("update").foreachBatch(writer), f"{state_dir}/checkpoint")


def read_hourly_posts(spark: SparkSession, state_dir: str) -> DataFrame:
    log = read_log(spark, f"{state_dir}/changes", HOURLY_SCHEMA)
    return latest_by_key(log, ["screen_name", "window_start"]).select("screen_name", "window_start", "posts")


# ---- word counts with retraction ----------------------------------------------------

COUNTED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("collected_at", T.TimestampType()),
    T.StructField("speakers", T.ArrayType(T.StringType())), T.StructField("day", T.DateType()),
    T.StructField("text", T.StringType()), T.StructField("original", T.BooleanType()),
])


def by_party(roster: DataFrame) -> tuple[DataFrame, Column]:
    """Roster codes with the party that a post counts under, and what an unmatched post counts under."""
    return roster.select("state_abbrev", F.col("party_affiliation").alias("speaker")), F.lit(None).cast("string")


def by_author(roster: DataFrame) -> tuple[DataFrame, Column]:
    """As :func:`by_party`, with author labels; ``governor`` tells whose label it is."""
    letter = party_letter("party_affiliation")
    return (roster.select("state_abbrev", "governor", author_label("governor", "state_abbrev", letter).alias("speaker")),
            author_label(F.lit(None), "abbreviation", F.lit(None)))


def post_versions(batch: DataFrame, batch_id: int, speakers: DataFrame, unmatched: Column, state_dir: str) -> DataFrame:
    """Signed post versions: +1 for the latest capture of a post, -1 for the one it replaces.

    The captures that count are logged batch by batch, so a post is counted
    once however many captures arrive and the newest capture decides its
    speakers, day and text. A post whose code matches k rows of ``speakers``
    counts once per row, as in the enriched table; an unmatched post counts
    under ``unmatched``. ``speakers`` has one row for each code, with the list
    of them. A batch that is processed again gives the same versions.
    """
    latest = latest_capture(batch.select(
        "post_id", "collected_at", "abbreviation", "created_at", F.when(F.col("retweet_text").isNull(), F.col("text")).alias("text"),
        F.col("retweet_text").isNull().alias("original")))
    named = latest.join(speakers, latest["abbreviation"] == F.col("__code"), "left").select(
        "post_id", "collected_at", F.coalesce("__speakers", F.array(unmatched)).alias("speakers"),
        utc_day(parse_created_at("created_at")).alias("day"), "text", "original")
    log_batch(named, f"{state_dir}/counted", batch_id)
    log = read_log(batch.sparkSession, f"{state_dir}/counted", _with_batch_id(COUNTED_SCHEMA))
    new, earlier = log.where(F.col("batch_id") == batch_id).drop("batch_id"), log.where(F.col("batch_id") < batch_id).drop("batch_id")
    if not earlier.isEmpty():
        known = materialize(latest_capture(matching_rows(earlier, new, "post_id")))
        before = checked_broadcast(known.select("post_id", F.col("collected_at").alias("__before")))
        new = new.join(before, "post_id", "left").where(F.col("__before").isNull() | (F.col("collected_at") > F.col("__before"))).drop("__before")
        replaced = known.join(new.select("post_id"), "post_id", "left_semi")
        versions = new.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
    else:
        versions = new.withColumn("sign", F.lit(1))
    return versions.where("original").select("post_id", "sign", F.explode("speakers").alias("speaker"), "day", "text")


DELTA_SCHEMA = T.StructType([
    T.StructField("speaker", T.StringType()), T.StructField("day", T.DateType()), T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("posts", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def run_word_deltas(stream: DataFrame, speakers: DataFrame, unmatched: Column, state_dir: str, by_day: bool) -> None:
    """Log signed word-count changes per speaker and word, and per day if ``by_day``.

    The empty word carries the changes of all words and of the number of posts.
    """
    # Each speaker is wrapped in a one-element array so that null ones, such as
    # roster rows without a party, survive collect_list and count under null.
    listed = speakers.groupBy("state_abbrev").agg(
        F.transform(F.collect_list(F.array("speaker")), lambda s: s[0]).alias("__speakers"))
    listed = checked_broadcast(listed.withColumnRenamed("state_abbrev", "__code"))

    def deltas(batch: DataFrame, batch_id: int) -> None:
        versions = post_versions(batch, batch_id, listed, unmatched, state_dir)
        versions = versions if by_day else versions.withColumn("day", F.lit(None).cast("date"))
        # Totals come from the counts of the words, so that texts are split only once.
        words = tokenize_posts(versions, keep=["speaker", "day", "sign"]).select(
            "speaker", "day", "sign", F.explode(F.concat(F.array(F.lit("")), "tokens")).alias("word"))
        counts = saved_table(words.groupBy("speaker", "day", "word").agg(F.sum("sign").alias("n")))
        totals = counts.groupBy("speaker", "day").agg(
            F.coalesce(F.sum(F.when(F.col("word") != "", F.col("n"))), F.lit(0)).alias("n"),
            F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0)).alias("posts"))
        log_batch(counts.where("word != ''").withColumn("posts", F.lit(0).cast("long")).unionByName(totals.withColumn("word", F.lit(""))),
                  f"{state_dir}/changes", batch_id)

    _run(stream.writeStream.foreachBatch(deltas), f"{state_dir}/checkpoint")


def _summed_words(spark: SparkSession, state_dir: str, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The running count of each word, and the totals with their number of posts."""
    log = read_log(spark, f"{state_dir}/changes", DELTA_SCHEMA)
    summed = materialize(log.groupBy(*keys, "word").agg(F.sum("n").alias("n"), F.sum("posts").alias("posts")))
    return summed.where("word != '' AND n != 0").drop("posts"), summed.where("word = ''").drop("word").withColumnRenamed("n", "total")


def read_party_word_counts(spark: SparkSession, state_dir: str, stop_words: DataFrame, by_day: bool) -> DataFrame:
    """Cleaned word counts per party (and day) from the summed changes."""
    words, totals = _summed_words(spark, state_dir, ["speaker", "day"] if by_day else ["speaker"])
    clean = exclude_words(words, exclusion_words(stop_words), "word", lexicon_bound(stop_words))
    if by_day:
        return clean.where(F.col("day").isNotNull()).select("day", "speaker", "word", "n")
    return null_safe_join(clean, totals, ["speaker"]).select("speaker", "word", "n", "total")


def read_author_word_counts(spark: SparkSession, state_dir: str, stop_words: DataFrame, places: DataFrame,
                            roster: DataFrame) -> DataFrame:
    """Cleaned word counts per author from the summed changes.

    The words of a governor's name are excluded for every author as long as the
    governor has an original post. So the exclusion list follows the stream, and
    it also applies to what was counted before.
    """
    words, totals = _summed_words(spark, state_dir, ["speaker"])
    labels, _ = by_author(roster)
    heard = labels.join(totals.where("posts > 0"), "speaker", "left_semi")
    clean = exclude_words(words, exclusion_words(stop_words, places, heard), "word", lexicon_bound(stop_words, places, roster))
    return null_safe_join(clean, totals, ["speaker"]).select("speaker", "word", "n", "total")
