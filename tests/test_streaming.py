"""Streams fed file by file, stopped and restarted, against the batch result."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from termlens.operators.current import latest_capture
from termlens.plans import streams
from termlens.sources.tables import POSTS_COLUMNS, POSTS_SCHEMA
from termlens.streaming import jobs as S

T0 = dt.datetime(2020, 3, 16, 12, 0, 0)


def row(pid, snap_day, text, abbr="QK", rt=None, created="2020-03-10 08:00:00", party="Green Party"):
    ts = T0 + dt.timedelta(days=snap_day)
    return (pid, f"2020-03-{16 + snap_day}", ts, created, "acct", text, rt, snap_day, snap_day, "en",
            "Torrin", abbr, party, "2019-01-01", "Governor")


# Captures arrive out of order; post 2 moves to another region in its latest
# capture, post 3 becomes a repost, and one row is repeated exactly.
BATCHES = [
    [row(1, 2, "stay home now"), row(2, 0, "wash hands", abbr="QK")],
    [row(1, 0, "stay home now"), row(3, 0, "public health", created="junk"), row(3, 0, "public health", created="junk")],
    [row(2, 3, "wash hands", abbr="QR"), row(3, 1, "RT @x: public health", rt="public health"),
     row(4, 1, "", created=None)],
]


@pytest.fixture()
def source(spark, tmp_path):
    src = tmp_path / "src"
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.parquet(str(src / f"part{i}"))
    return tmp_path


def staged(spark, tmp_path, upto):
    """A source folder holding the first ``upto`` files (copied in arrival order)."""
    import shutil
    dst = tmp_path / "arrivals"
    dst.mkdir(exist_ok=True)
    for i in range(upto):
        for f in (tmp_path / "src" / f"part{i}").glob("*.parquet"):
            target = dst / f"{i}-{f.name}"
            if not target.exists():
                shutil.copy(f, target)
    return str(dst)


@pytest.fixture()
def roster(spark):
    return spark.createDataFrame([("QK", "Joy Keane", "Green Party", "x"), ("QR", "Ana Vega", "Blue Party", "y")],
                                 "state_abbrev string, governor string, party_affiliation string, date_assumed_office string")


def all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], POSTS_SCHEMA)


def test_current_posts_restart(spark, source):
    state = str(source / "state")
    S.run_current_posts(S.posts_stream(spark, staged(spark, source, 2), max_files_per_trigger=1), state)
    S.run_current_posts(S.posts_stream(spark, staged(spark, source, 3), max_files_per_trigger=1), state)
    S.run_current_posts(S.posts_stream(spark, staged(spark, source, 3)), state)
    got = S.read_current_posts(spark, state).select(*POSTS_COLUMNS)
    want = latest_capture(all_rows(spark)).select(*POSTS_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_quarantine_each_copy(spark, source, roster):
    from termlens.plans.ingest import quarantine_reasons
    state = str(source / "q")
    S.run_quarantine(S.posts_stream(spark, staged(spark, source, 3), max_files_per_trigger=1), roster, state)
    got = sorted(tuple(r) for r in S.read_quarantine(spark, state).collect())
    want = sorted(tuple(r) for r in quarantine_reasons(all_rows(spark), roster).collect())
    assert got == want and len(got) >= 3


def test_word_counts_follow_latest_capture(spark, source, roster):
    stop = spark.createDataFrame([("now", "short")], "word string, lexicon string")
    state = str(source / "w")
    S.run_word_deltas(S.posts_stream(spark, staged(spark, source, 1)), *S.by_party(roster), state, by_day=False)
    S.run_word_deltas(S.posts_stream(spark, staged(spark, source, 3), max_files_per_trigger=1), *S.by_party(roster),
                      state, by_day=False)
    got = {(r.speaker, r.word): (r.n, r.total) for r in
           S.read_party_word_counts(spark, state, stop, by_day=False).collect()}
    # post 1 (Green, 3 words), post 2 now Blue (2 words), post 3 became a repost, post 4 has no words
    assert got == {("Green Party", "stay"): (1, 3), ("Green Party", "home"): (1, 3),
                   ("Blue Party", "wash"): (1, 2), ("Blue Party", "hands"): (1, 2)}



def test_word_counts_keep_null_roster_party(spark, source):
    # QK is listed twice, once without a party; QR only without one.
    roster = spark.createDataFrame(
        [("QK", "Joy Keane", "Green Party", "x"), ("QK", "Jo Keane", None, "x"), ("QR", "Ana Vega", None, "y")],
        "state_abbrev string, governor string, party_affiliation string, date_assumed_office string")
    stop = spark.createDataFrame([("now", "short")], "word string, lexicon string")
    state = str(source / "nulls")
    S.run_word_deltas(S.posts_stream(spark, staged(spark, source, 3), max_files_per_trigger=1), *S.by_party(roster),
                      state, by_day=False)
    got = {(r.speaker, r.word): (r.n, r.total) for r in
           S.read_party_word_counts(spark, state, stop, by_day=False).collect()}
    # post 1 counts under Green and under the null party; post 2 (now QR) only under the null party
    assert got == {("Green Party", "stay"): (1, 3), ("Green Party", "home"): (1, 3),
                   (None, "stay"): (1, 5), (None, "home"): (1, 5), (None, "wash"): (1, 5), (None, "hands"): (1, 5)}

def test_author_names_leave_the_counts_with_their_first_original_post(spark, source, roster):
    stop = spark.createDataFrame([("now", "short")], "word string, lexicon string")
    places = spark.createDataFrame([("QK", "Home Land")], "state string, state_name string")
    rows = [[row(1, 0, "joy and vega")], [row(2, 1, "more joy now", abbr="QR")],
            [row(1, 2, "joy", rt="gone"), row(3, 0, "joy at home", abbr="zz")]]
    state, arrivals = str(source / "authors"), source / "posts"

    def counts():
        S.run_word_deltas(S.posts_stream(spark, str(arrivals)), *S.by_author(roster), state, by_day=False)
        return {(r.speaker, r.word): (r.n, r.total) for r in S.read_author_word_counts(spark, state, stop, places, roster).collect()}
    steps = []
    for some in rows:
        spark.createDataFrame(some, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(arrivals))
        steps.append(counts())
    # Ana Vega has not written yet, then both have, then Joy Keane's only post became a repost.
    assert steps[0] == {("Joy Keane (QK-G)", "and"): (1, 3), ("Joy Keane (QK-G)", "vega"): (1, 3)}
    assert steps[1] == {("Joy Keane (QK-G)", "and"): (1, 3), ("Ana Vega (QR-B)", "more"): (1, 3)}
    assert steps[2] == {("Ana Vega (QR-B)", "more"): (1, 3), ("Ana Vega (QR-B)", "joy"): (1, 3),
                        ("NA (zz-NA)", "joy"): (1, 3), ("NA (zz-NA)", "at"): (1, 3)}


def test_versions_of_a_batch_that_is_processed_again(spark, tmp_path):
    speakers = spark.createDataFrame([("QK", ["Joy"]), ("QR", ["Ana", None])], "__code string, __speakers array<string>")

    def versions(rows, batch_id):
        out = S.post_versions(spark.createDataFrame(rows, POSTS_SCHEMA), batch_id, speakers, F.lit("nobody"), str(tmp_path))
        return sorted(((r.post_id, r.sign, r.speaker, r.text) for r in out.collect()), key=str)
    first = [row(1, 1, "one"), row(2, 1, "two"), row(2, 0, "older")]
    second = [row(1, 2, "one more", abbr="QR"), row(2, 0, "older"), row(3, 0, "three", abbr="zz")]
    for _ in range(2):
        assert versions(first, 0) == [(1, 1, "Joy", "one"), (2, 1, "Joy", "two")]
    for _ in range(2):
        assert versions(second, 1) == [(1, -1, "Joy", "one"), (1, 1, "Ana", "one more"), (1, 1, None, "one more"), (3, 1, "nobody", "three")]


def test_hourly_distinct_posts(spark, source):
    state = str(source / "h")
    S.run_hourly_posts(S.posts_stream(spark, staged(spark, source, 3), max_files_per_trigger=1), state)
    got = sorted((r.screen_name, r.window_start, r.posts) for r in S.read_hourly_posts(spark, state).collect())
    # posts 1 and 2, and post 3 whose later capture has a valid time
    assert got == [("acct", dt.datetime(2020, 3, 10, 8), 3)]


@pytest.mark.parametrize("parts", [None, 3])
def test_posts_table_of_one_file_or_several(spark, data_root, tmp_path, parts):
    source = os.path.join(data_root, "sf0.001")
    folder = source
    if parts:
        folder = str(tmp_path)
        spark.read.parquet(f"{source}/posts.parquet").repartition(parts).write.parquet(f"{folder}/posts.parquet")
    got = streams.stream_current_posts(spark, folder)
    want = latest_capture(spark.read.parquet(f"{source}/posts.parquet")).select(*got.columns)
    assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
