import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from termlens.operators.ranking import chart_positions, global_rank, score_pool, top_by_count, top_by_score, with_tie_score
from termlens.plans.party import tfidf_words_ranked_by_party


@pytest.fixture()
def twenty(spark):
    rows = [("g", f"t{i:02d}", 21 - i, float(i)) for i in range(1, 21)]
    return spark.createDataFrame(rows, "speaker string, word string, n long, tf_idf double")


def words(df):
    return sorted(r.word for r in df.collect())


def test_pool_then_count_order(twenty):
    assert words(top_by_score(twenty, ["speaker"], "word", pool=15, k=10)) == [f"t{i:02d}" for i in range(6, 16)]
    assert words(top_by_score(twenty, ["speaker"], "word", pool=10, k=10)) == [f"t{i:02d}" for i in range(11, 21)]


def test_constant_score_keeps_ties(twenty):
    flat = twenty.withColumn("tf_idf", F.lit(1.0))
    assert len(score_pool(flat, ["speaker"], pool=15).collect()) == 20
    assert words(top_by_score(flat, ["speaker"], "word", pool=15, k=10)) == [f"t{i:02d}" for i in range(1, 11)]


def test_count_ties_follow_root_collation(spark):
    df = spark.createDataFrame([("g", "issues facing", 3), ("g", "i’m proud", 3), ("g", "mnleg", 2), ("g", "ー", 2)],
                               "speaker string, bigram string, n long")
    got = [r.bigram for r in top_by_count(df, ["speaker"], "bigram", 10)
           .orderBy(F.col("n").desc(), F.collate("bigram", "UNICODE")).collect()]
    assert got == ["i’m proud", "issues facing", "ー", "mnleg"]


def test_chart_positions(spark):
    df = spark.createDataFrame([("b", "x", 0.5), ("b", "y", 0.7), ("A", "z", 0.1)],
                               "speaker string, word string, tf_idf double")
    got = {(r.speaker, r.word): (r.facet, r.position) for r in chart_positions(df, "speaker", "word").collect()}
    assert got == {("A", "z"): (1, 1), ("b", "y"): (2, 1), ("b", "x"): (2, 2)}


def test_global_rank_matches_sorted_position(spark):
    rows = [(i % 7, f"w{i}", float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, word string, score double").repartition(5)
    ranked = global_rank(df, [F.col("score").desc(), F.col("g"), F.col("word")]).toPandas()
    expected = pd.DataFrame(rows, columns=["g", "word", "score"]).sort_values(
        ["score", "g", "word"], ascending=[False, True, True]).reset_index(drop=True)
    expected["rank"] = range(1, len(expected) + 1)
    merged = ranked.merge(expected, on=["g", "word"], suffixes=("", "_want"))
    assert len(merged) == 200 and (merged["rank"] == merged["rank_want"]).all()


def test_close_scores_tie_wherever_they_lie(spark):
    import numpy as np
    # The first pair straddles a round number of digits; the last three form a chain.
    near = [0.1234567890125, np.nextafter(0.1234567890125, 0), 0.12345678902, 0.0, 3.0, 3.0 * (1 - 6e-13), 3.0 * (1 - 12e-13), 3.0 * (1 - 9e-12)]
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate(near)], "id int, score double")
    for rows_per_block in (1, 2, 1_000_000):
        got = {r.id: r.tie_score for r in with_tie_score(df, "score", rows_per_block=rows_per_block).collect()}
        assert got == {0: near[0], 1: near[0], 2: near[2], 3: 0.0, 4: 3.0, 5: 3.0, 6: 3.0, 7: near[7]}


def test_whole_ranking(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = tfidf_words_ranked_by_party(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 1000
    for a, b in zip(rows, rows[1:]):
        if a.tf_idf - b.tf_idf <= 1e-12 * a.tf_idf:
            assert (-a.n, a.speaker, a.word) < (-b.n, b.speaker, b.word)
        else:
            assert a.tf_idf > b.tf_idf
