import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from termlens.functions.labels import author_label
from termlens.functions.times import parse_created_at, utc_day, utc_week_start
from termlens.operators.current import latest_capture
from termlens.operators.enrich import enrich_with_roster
from termlens.plans import ingest
from termlens.plans.ingest import quarantine_reasons
from termlens.sources.csv import read_csv_inferred, read_csv_strings, write_csv

T0 = dt.datetime(2020, 3, 16, 12, 0, 0)


def captures(spark):
    rows = [
        (1, "2020-03-16", T0, "a"), (1, "2020-03-17", T0 + dt.timedelta(days=1), "b"),
        (1, "2020-03-17", T0 + dt.timedelta(days=1), "b"), (2, "2020-03-16", T0, "c"),
        (3, "2020-03-18", T0 + dt.timedelta(days=2), "d"), (3, "2020-03-16", T0, "e"),
    ]
    return spark.createDataFrame(rows, "post_id long, snapshot string, collected_at timestamp, text string")


def test_latest_capture_is_order_free_and_idempotent(spark):
    rows = captures(spark)
    once = sorted(tuple(r) for r in latest_capture(rows).collect())
    assert [(r[0], r[3]) for r in once] == [(1, "b"), (2, "c"), (3, "d")]
    step = None
    for snap in ["2020-03-18", "2020-03-16", "2020-03-17", "2020-03-16"]:
        part = rows.where(F.col("snapshot") == snap)
        step = latest_capture(part if step is None else step.unionByName(part))
    assert sorted(tuple(r) for r in step.collect()) == once


def test_parse_created_at(spark):
    cases = [
        ("2020-03-30 12:00:00", dt.datetime(2020, 3, 30, 12)),
        ("  2020-03-30T12:00:00Z\t", dt.datetime(2020, 3, 30, 12)),
        ("2020-03-30T12:00:00-04:00", dt.datetime(2020, 3, 30, 16)),
        ("2020-02-30 10:00:00", None), ("0000-00-00 00:00:00", None),
        ("Mon Mar 30 12:00:00 +0000 2020", None), ("not a date", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r.t for r in df.select(parse_created_at("c").alias("t")).collect()]
    assert got == [want for _, want in cases]


def test_utc_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 29, 23, 30),)], "ts timestamp")
    r = df.select(utc_day("ts").alias("d"), utc_week_start("ts").alias("w")).first()
    assert r.d == dt.date(2020, 3, 29) and r.w == dt.date(2020, 3, 23)


def test_label_writes_missing_parts_as_na(spark):
    df = spark.createDataFrame([("Ana", "QR", "B"), (None, "MD", None)], "g string, a string, p string")
    assert [r.l for r in df.select(author_label("g", "a", "p").alias("l")).collect()] == ["Ana (QR-B)", "NA (MD-NA)"]


def test_enrichment_fans_out_and_keeps_unmatched(spark):
    posts = spark.createDataFrame(
        [(1, "QK", "Green Party", "x"), (2, "MD", "Blue Party", "y"), (3, "qk", None, "z")],
        "post_id long, abbreviation string, party_affiliation string, text string").withColumn(
        "created_at", F.lit("2020-03-30 12:00:00"))
    roster = spark.createDataFrame(
        [("QK", "Joy Keane", "Green Party", "2018-12-10"), ("QK", "Dale Pike", "Green Party", "3/2/2020")],
        "state_abbrev string, governor string, party_affiliation string, date_assumed_office string")
    rows = sorted((r.post_id, r.speaker, r.party_affiliation) for r in enrich_with_roster(posts, roster).collect())
    assert rows == [(1, "Dale Pike (QK-G)", "Green Party"), (1, "Joy Keane (QK-G)", "Green Party"),
                    (2, "NA (MD-NA)", None), (3, "NA (qk-NA)", None)]


def test_quarantine_reasons(spark):
    posts = spark.createDataFrame([
        (1, "s1", "junk", "hello", "QK", "blue party"),
        (2, "s1", None, "  ", "ZZ", None),
        (3, "s1", "2020-03-30 12:00:00", "fine", "QK", "Green Party"),
        (3, "s1", "2020-03-30 12:00:00", "fine", "QK", "Green Party"),
    ], "post_id long, snapshot string, created_at string, text string, abbreviation string, party_affiliation string")
    roster = spark.createDataFrame([("QK", "Joy Keane", "Green Party")],
                                   "state_abbrev string, governor string, party_affiliation string")
    got = sorted((r.post_id, r.reason) for r in quarantine_reasons(posts, roster).collect())
    assert got == [(1, "bad_created_at"), (1, "party_conflict"), (2, "missing_created_at"),
                   (2, "missing_text"), (2, "unknown_region")]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    values = ['line one\nline two', 'say "hi", then go', 'back\\slash', '  padded  ', 'ünïcødé ー', 'NA', '', None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = {int(r.id): r.v for r in read_csv_strings(spark, path, ["id", "v"]).collect()}
    for i, v in enumerate(values):
        assert back[i] == (None if v in ("NA", "", None) else v)


def test_csv_type_inference(spark, tmp_path):
    df = spark.createDataFrame([("QK", " Joy Keane ", "2018-12-10", "2018-12-10"), ("QR", "Ana", "1/7/2019", None)],
                               "code string, name string, mixed string, dates string")
    path = str(tmp_path / "roster")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    types = dict(back.dtypes)
    assert types == {"code": "string", "name": "string", "mixed": "string", "dates": "date"}
    assert sorted(r.name for r in back.collect()) == ["Ana", "Joy Keane"]


def raw_exports(spark):
    from termlens.sources.tables import POSTS_COLUMNS, POSTS_SCHEMA
    base = {c: None for c in POSTS_COLUMNS}
    rows = []
    for pid, snap, day, text in [(1, "2020-03-16", 0, "a"), (2, "2020-03-16", 0, "c"), (1, "2020-03-17", 1, "b"),
                                 (1, "2020-03-17", 1, "b"), (3, "2020-03-18", 2, "d"), (2, "2020-03-18", 2, "c2")]:
        rows.append(tuple({**base, "post_id": pid, "snapshot": snap, "collected_at": T0 + dt.timedelta(days=day),
                           "text": text}[c] for c in POSTS_COLUMNS))
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_stepwise_ingest_pauses_resumes_and_survives_a_crashed_attempt(spark, tmp_path):
    from termlens.plans.ingest import ingest_current, ingest_exports, ingest_log
    from termlens.sources.checkpoint import write_checkpoint
    posts = raw_exports(spark)
    state = str(tmp_path / "state")
    ingest_exports(spark, posts, state, max_exports=1)
    assert [tuple(r) for r in ingest_log(spark, state).collect()] == [(1, "2020-03-16", 2, 2, 0)]
    # An attempt that wrote its next version and then stopped before logging it.
    write_checkpoint(latest_capture(posts), f"{state}/current/00000002-crashed")
    ingest_exports(spark, posts, state)
    ingest_exports(spark, posts, state)
    log = sorted(tuple(r) for r in ingest_log(spark, state).collect())
    assert log == [(1, "2020-03-16", 2, 2, 0), (2, "2020-03-17", 2, 0, 1), (3, "2020-03-18", 2, 1, 1)]
    got = sorted((r.post_id, r.text) for r in ingest_current(spark, state).collect())
    assert got == [(1, "b"), (2, "c2"), (3, "d")]


def test_stepwise_ingest_writes_each_export_once_and_the_whole_table_last(spark, tmp_path):
    posts, state = raw_exports(spark), str(tmp_path)
    ingest.ingest_exports(spark, posts, state)
    log = spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/log").orderBy("seq").collect()
    assert [r.rows_read for r in log] == [2, 2, 2]
    assert [spark.read.parquet(r.version).count() for r in log] == [2, 2, 3]
    # As if the run had stopped before the last export: the parts are merged on reading.
    parts = ingest.read_parts(spark, [r.version for r in log[:2]])
    assert sorted((r.post_id, r.text) for r in latest_capture(parts).collect()) == [(1, "b"), (2, "c")]


def test_csv_export_returns_what_was_written(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if not os.path.isdir(folder):
            continue
        got = ingest.enriched_csv_export(spark, folder)
        columns = [c for c in got.columns if c != "created_at"]
        want = ingest.prepare_posts(spark, folder).select(*[F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in columns])
        got = got.select(*columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_late_export_gets_its_own_commit(spark, data_root, tmp_path):
    posts = spark.read.parquet(os.path.join(data_root, "sf0.001", "posts.parquet"))
    late = posts.agg(F.sort_array(F.collect_set("snapshot"))[1]).first()[0]
    ingest.ingest_exports(spark, posts.where(F.col("snapshot") != late), str(tmp_path), max_exports=2)
    ingest.ingest_exports(spark, posts, str(tmp_path), max_exports=1)
    log = ingest.ingest_log(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r.seq for r in log] == [1, 2, 3] and log[2].snapshot == late
    seen = [r.snapshot for r in log]
    ids = posts.where(F.col("snapshot").isin(seen)).select("post_id").distinct().count()
    assert ingest.ingest_current(spark, str(tmp_path)).count() == ids
