"""Outputs that later runs replace, and jobs that go on where they stopped."""
import os

import pytest
from pyspark.sql import functions as F

from termlens.operators.current import latest_capture
from termlens.operators.history import versions
from termlens.plans import analysis, author, ingest, runs, streams
from termlens.plans.inputs import places, roster, stop_words
from termlens.session import rows_by_value
from termlens.sources.checkpoint import read_checkpoint, write_checkpoint
from termlens.sources.csv import write_csv
from termlens.sources.outputs import output_path, replace_output, resumable_state, write_once
from termlens.sources.tables import POSTS_SCHEMA, ROSTER_SCHEMA


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_second_write_replaces_the_first_and_keeps_it_aside(spark, tmp_path):
    path = str(tmp_path / "table")
    write_checkpoint(spark.range(5), path)
    # The new rows may come from the table that they replace.
    write_checkpoint(read_checkpoint(spark, path).where("id > 2"), path)
    assert sorted(r.id for r in read_checkpoint(spark, path).collect()) == [3, 4]
    aside = [p for p in os.listdir(tmp_path) if ".replaced-" in p]
    assert len(aside) == 1 and len(os.listdir(tmp_path)) == 2
    # A reader of the folder above sees no old rows.
    assert spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path)).count() == 2


def test_a_failed_write_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    write_checkpoint(spark.range(5), path)
    with pytest.raises(Exception):
        write_checkpoint(spark.range(5).select(F.raise_error(F.lit("stopped"))), path)
    write_once(spark, path, spark.range(9).write.parquet)
    assert read_checkpoint(spark, path).count() == 5


def test_state_goes_on_while_files_are_only_added(spark, tmp_path):
    base, source = str(tmp_path / "state"), str(tmp_path / "source")
    spark.range(3).coalesce(1).write.parquet(source)
    first = resumable_state(spark, base, source)
    assert resumable_state(spark, base, source) == first
    spark.range(3).coalesce(1).write.mode("append").parquet(source)
    assert resumable_state(spark, base, source) == first and resumable_state(spark, base, source) == first
    replace_output(spark, source, spark.range(4).write.parquet)
    second = resumable_state(spark, base, source)
    assert second != first and resumable_state(spark, base, source) == second


@pytest.fixture()
def growing(spark, data_root, tmp_path):
    """A folder of tables whose posts arrive file by file."""
    source = os.path.join(data_root, "sf0.001")
    for t in ("officials", "places", "stop_words"):
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    posts = spark.read.parquet(f"{source}/posts.parquet")
    days = sorted(r[0] for r in posts.select("snapshot").distinct().collect())

    def add(some):
        posts.where(F.col("snapshot").isin(some)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/posts.parquet")
    return str(tmp_path), days, add


def test_registered_ingest_applies_only_new_exports(spark, growing):
    folder, days, add = growing
    add(days[:2])
    ingest.resume_snapshot_ingest(spark, folder).collect()
    add(days[2:4])
    log = ingest.resume_snapshot_ingest(spark, folder).orderBy("seq").collect()
    assert [r.snapshot for r in log] == days[:4]
    state = output_path(spark, folder, "ingest", "state-1")
    # One table version was written for each export, none twice.
    assert len([v for v in os.listdir(f"{state}/current".removeprefix("file:")) if v[0] != "."]) == 4
    posts = spark.read.parquet(f"{folder}/posts.parquet")
    assert same(ingest.ingest_current(spark, state), latest_capture(posts))


def test_several_new_exports_are_searched_for_once(spark, growing, monkeypatch):
    folder, days, add = growing
    add(days[:1])
    ingest.posts_version_history(spark, folder).collect()
    add(days[1:4])
    exports, add_export = [], ingest.add_export
    monkeypatch.setattr(ingest, "add_export", lambda rows, *args, **named: exports.append(rows) or add_export(rows, *args, **named))
    got = ingest.posts_version_history(spark, folder)
    posts = spark.read.parquet(f"{folder}/posts.parquet")
    assert same(got, versions(posts).select(*got.columns))
    assert [{r.snapshot for r in rows.select("snapshot").distinct().collect()} for rows in exports] == [{d} for d in days[1:4]]
    assert not {f for rows in exports for f in rows.inputFiles()} & set(posts.inputFiles())


def test_rows_by_value(spark):
    rows = [("", 1), (" ", 2), ("a/b=%", 3), ("A", 4), ("a", 5), ("a", 5), (None, 6), ("left out", 7)]
    values = ["a", "", "A", " ", "a/b=%"]
    df = spark.createDataFrame(rows, "name string, n long")
    for some in (values, values[:1]):
        parts = rows_by_value(df, "name", some)
        assert [sorted(map(tuple, p.collect())) for p in parts] == [[r for r in rows if r[0] == v] for v in some]


def test_registered_stream_reads_only_new_files(spark, growing):
    folder, days, add = growing
    add(days[:2])
    streams.stream_current_posts(spark, folder).collect()
    add(days[2:])
    got = streams.stream_current_posts(spark, folder)
    assert same(got, latest_capture(spark.read.parquet(f"{folder}/posts.parquet")).select(*got.columns))
    changes = output_path(spark, folder, "streams", "current_posts", "state-1", "changes").removeprefix("file:")
    assert sorted(b for b in os.listdir(changes) if b[0] != ".") == ["batch_id=0", "batch_id=1"]


def test_validated_rows_go_on_to_current_posts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    reasons = ingest.validate_raw_posts(spark, folder)
    current = read_checkpoint(spark, output_path(spark, folder, "validated", "current_posts"))
    posts = spark.read.parquet(f"{folder}/posts.parquet")
    good = posts.join(reasons, ["post_id", "snapshot"], "left_anti")
    assert same(current, latest_capture(good).select(*current.columns)) and 0 < good.count() < posts.count()


def test_analysis_starts_from_the_saved_table(spark, growing):
    folder, days, add = growing
    add(days)
    ingest.prepare_posts(spark, folder)
    saved = output_path(spark, folder, "prepared", "enriched")
    write_checkpoint(read_checkpoint(spark, saved).where("speaker LIKE '%B)'"), saved)
    got = {r.report: r.row_count for r in runs.author_analysis_run(spark, folder).collect()}
    speakers = read_checkpoint(spark, saved).where("retweet_text IS NULL").select("speaker").distinct().count()
    assert 0 < got["top_words_by_author"] <= 10 * speakers
    # Changed sources make a new table.
    add(days[:1])
    assert ingest.prepared_posts(spark, folder).where("speaker NOT LIKE '%B)'").count() > 0


def test_whole_project_twice_from_csv(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    posts = latest_capture(spark.read.parquet(f"{folder}/posts.parquet"))
    posts_csv, roster_csv = str(tmp_path / "posts"), str(tmp_path / "roster")
    write_csv(roster(spark, folder), roster_csv)
    run = lambda: runs.project_run(spark, posts_csv, roster_csv, places(spark, folder), stop_words(spark, folder), out)
    write_csv(posts, posts_csv)
    first = run().collect()
    want = {(r.speaker, r.word): (r.n, round(r.tf_idf, 9)) for r in author.tfidf_words_by_author(spark, folder).collect()}
    got = {(r.speaker, r.term): (r.n, round(r.tf_idf, 9)) for r in first if r.report == "tfidf_words_by_author"}
    # The roster's names lose the padding that the table has.
    assert {(s.replace("  ", " ").strip(), w): v for (s, w), v in want.items()} == got
    write_csv(posts.where("abbreviation = 'ME'"), posts_csv)
    second = run().collect()
    assert len({r.report for r in first}) == 8 and 0 < len(second) < len(first)
    for name in {r.report for r in first}:
        saved = spark.read.option("header", True).csv(f"{out}/reports/{name}").collect()
        assert sorted((r[0], r[1], int(r.n)) for r in saved) == sorted((r.speaker, r.term, r.n) for r in second if r.report == name)
    places_taken = {}
    for r in second:
        places_taken.setdefault((r.report, r.speaker), []).append(r.place)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places_taken.values())


def test_posts_are_parsed_from_csv_once(spark, tmp_path, monkeypatch):
    posts = spark.createDataFrame([(1, "a", None, "2020-01-01 00:00:00", "x", "", None, 1, None, "en", "Maine", "ME", None, None, None),
                                   (None,) * 15], POSTS_SCHEMA)
    officials = spark.createDataFrame([("ME", "Ann", "Green", "2019-01-01")], ROSTER_SCHEMA)
    write_csv(posts, f"{tmp_path}/posts")
    write_csv(officials, f"{tmp_path}/roster")
    given = []

    def prepare(read, *_):
        given.append(read)
        raise InterruptedError
    monkeypatch.setattr(runs, "prepare", prepare)
    with pytest.raises(InterruptedError):
        runs.project_run(spark, f"{tmp_path}/posts", f"{tmp_path}/roster", None, None, str(tmp_path))
    assert given[0].inputFiles() and all(f.endswith(".parquet") for f in given[0].inputFiles())
    # An empty text is null in CSV.
    assert same(given[0], posts.withColumn("text", F.nullif("text", F.lit(""))))


def test_pairs_with_stop_words_are_not_counted(spark, monkeypatch):
    posts = spark.createDataFrame([("a", 1, "x", "the river and the lake"), ("a", 2, "x", "high river 2 banks")], "speaker string, post_id long, governor string, text string")
    stops, counted = spark.createDataFrame([("the", "l"), ("and", "l")], "word string, lexicon string"), []
    count = analysis.term_counts
    monkeypatch.setattr(analysis, "term_counts", lambda rows, *args: counted.append(rows.count()) or count(rows, *args))
    grouping = analysis.Grouping("author", F.col("speaker"), False)
    pairs = analysis.clean_bigram_counts(analysis.build_corpus(posts, grouping, stops)).collect()
    assert sorted((r.bigram, r.n, r.total) for r in pairs) == [("high river", 1, 8), ("lake high", 1, 8)]
    assert counted == [4]


def test_both_analyses_tokenize_the_posts_once(spark, monkeypatch):
    rows = [("Ann (A-G)", "green", 1, "Ann", "tall trees and tall banks"), ("Bo (B-G)", "green", 2, "Bo", "tall trees"),
            ("Bo (B-G)", "green", 3, "Bo", "bo and ann"), ("NA (C-NA)", None, 4, None, "tall trees")]
    posts = spark.createDataFrame(rows, "speaker string, party_affiliation string, post_id long, governor string, text string")
    stops = spark.createDataFrame([("and", "l")], "word string, lexicon string")
    regions = spark.createDataFrame([("a", "Banks")], "state string, state_name string")
    groupings, lists = [analysis.by_author(), analysis.by_party()], (stops, regions, posts.select("governor"))
    alone = [analysis.build_corpus(posts, g, *lists) for g in groupings]
    calls, tokenize = [], analysis.tokenize_posts
    monkeypatch.setattr(analysis, "tokenize_posts", lambda *args, **named: calls.append(1) or tokenize(*args, **named))
    both = analysis.build_corpora(posts, groupings, *lists)
    assert len(calls) == 1
    for count in (analysis.clean_word_counts, analysis.clean_bigram_counts):
        for one, other in zip(alone, both):
            assert sorted(map(str, count(one).collect())) == sorted(map(str, count(other).collect()))


def test_counted_words_and_pairs_need_no_second_look(spark):
    rows = [("a", "x", 1, "Ann", "tall trees 2 banks"), ("a", "x", 2, "Ann", None), ("a", "x", 3, "Ann", "tall trees"),
            (None, None, 4, None, "river"), ("b", "x", 5, "Bo", "!!!")]
    posts = spark.createDataFrame(rows, "speaker string, party_affiliation string, post_id long, governor string, text string")
    stops = spark.createDataFrame([("and", "l")], "word string, lexicon string")
    corpus = analysis.build_corpora(posts, [analysis.Grouping("author", F.col("speaker"), False)], stops)[0]
    # Pairs with a number are gone before any analysis sums the pairs up.
    assert [(r.word1, r.word2, r.n) for r in corpus.pairs.collect()] == [("tall", "trees", 2)]
    from_posts = analysis.pair_totals(analysis.Corpus(corpus.tokenized, stops, 1)).collect()
    corpus.tokenized = None
    assert sorted(map(str, analysis.pair_totals(corpus).collect())) == sorted(map(str, from_posts))
    assert {(r.speaker, r.total) for r in from_posts} == {("a", 5), (None, 0)}


def test_posts_with_one_capture_are_not_merged_again(spark, tmp_path, monkeypatch):
    row = ("2020-01-01 00:00:00", "x", "text", None, 1, 1, "en", "Maine", "ME", None, None, None)
    days = [spark.sql("SELECT timestamp '2020-01-01'").first()[0], spark.sql("SELECT timestamp '2020-01-02'").first()[0]]
    captures = spark.createDataFrame([(1, "a", days[0], *row), (1, "b", days[1], *row), (2, "b", days[1], *row)], POSTS_SCHEMA)
    officials = spark.createDataFrame([("ME", "Ann", "Green", "2019-01-01")], ROSTER_SCHEMA)
    want = ingest.prepare(captures, officials, str(tmp_path / "all"))
    assert sorted((r.post_id, r.snapshot) for r in want.collect()) == [(1, "b"), (2, "b")]
    monkeypatch.setattr(ingest, "latest_capture", lambda _: pytest.fail("whole posts were shuffled"))
    assert same(ingest.prepare(captures.where("snapshot = 'b'"), officials, str(tmp_path / "current")), want)


def test_mended_reports_beside_plain_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = runs.mended_analysis_run(spark, folder).collect()
    assert len({(r.report, r.speaker, r.term) for r in rows}) == len(rows)
    plain = {(r.speaker, r.word): r.n for r in author.tfidf_words_by_author(spark, folder).collect()}
    assert {(r.speaker, r.term): r.plain_n for r in rows if r.report == "tfidf_words_by_author" and r.plain_place} == plain
    # The region that is listed twice now has its own posts under one governor each.
    assert any(r.place is None for r in rows) and any(r.plain_place is None for r in rows)
