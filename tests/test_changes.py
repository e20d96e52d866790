"""Report changes against reports computed anew for each export."""
import os

from pyspark.sql import functions as F

from termlens.plans.author import tfidf_words_by_author
from termlens.plans.changes import report_changes_by_export


def test_equal_to_a_report_for_each_export(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    posts = spark.read.parquet(f"{source}/posts.parquet")
    days = sorted(r[0] for r in posts.select("snapshot").distinct().collect())
    days = [days[0], days[1], days[7], days[-1]]
    # Some texts change or become reposts on the way, as they may in an export.
    edited = posts.where(F.col("snapshot").isin(days)).withColumn("text", F.when(
        (F.col("snapshot") == days[2]) & (F.col("post_id") % 3 == 0), F.lit("edited words stand here")).otherwise(F.col("text")))
    edited = edited.withColumn("retweet_text", F.when((F.col("snapshot") == days[1]) & (F.col("post_id") % 5 == 0), "x")
                               .otherwise(F.col("retweet_text")))

    def folder(name, upto):
        for t in ("officials", "places", "stop_words"):
            spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{tmp_path}/{name}/{t}.parquet")
        edited.where(F.col("snapshot").isin(days[:upto])).write.parquet(f"{tmp_path}/{name}/posts.parquet")
        return f"{tmp_path}/{name}"

    want, before = set(), {}
    for i, day in enumerate(days):
        rows = tfidf_words_by_author(spark, folder(f"upto{i}", i + 1)).collect()
        # Rows of a report come in count order when sorted so; take the order from the report's own columns.
        ranked = spark.createDataFrame(rows).selectExpr(
            "speaker", "word", "row_number() OVER (PARTITION BY speaker ORDER BY n DESC, collate(word, 'UNICODE'), word) AS place").collect()
        now = {(r.speaker, r.word): r.place for r in ranked}
        for key in now.keys() | before.keys():
            change = "left" if key not in now else "stayed" if key in before else "entered"
            want.add((day, *key, now.get(key), before.get(key), change))
        before = now
    got = report_changes_by_export(spark, folder("all", len(days))).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.change for r in got} == {"entered", "stayed", "left"}
