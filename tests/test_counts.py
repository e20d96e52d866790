"""Hand-computed counts and TF-IDF weights on a tiny corpus."""
import math

import pytest
from pyspark.sql import functions as F

from termlens.operators.lexicons import exclude_bigrams, exclude_words
from termlens.plans import analysis as A

POSTS = [
    (1, "A", "Stay home, save lives", None),
    (2, "B", "Stay safe", None),
    (3, "A", "!!!", None),
    (4, "A", "Stay home the 2nd protocol", None),
    (5, "B", "ignored words", "x"),
    (6, "B", "safe schools", None),
]


@pytest.fixture()
def corpus(spark):
    posts = spark.createDataFrame(POSTS, "post_id long, speaker string, text string, retweet_text string")
    originals = posts.where(F.col("retweet_text").isNull()).withColumn("governor", F.lit(None).cast("string"))
    lexicon = spark.createDataFrame([("the",)], "word string")
    return A.tokenized_corpus(originals, ["speaker"], lexicon, 1, order=A.SEQUENCE_ORDER)


def test_word_counts_and_weights(corpus):
    clean = A.clean_word_counts(corpus)
    weighted = {(r.speaker, r.word): r for r in A.weighted_terms(clean, "word").collect()}
    expected = {
        ("A", "home"): (2, 9, 2 / 6, math.log(2)),
        ("A", "stay"): (2, 9, 2 / 6, 0.0),
        ("A", "lives"): (1, 9, 1 / 6, math.log(2)),
        ("A", "save"): (1, 9, 1 / 6, math.log(2)),
        ("B", "safe"): (2, 4, 2 / 4, math.log(2)),
        ("B", "schools"): (1, 4, 1 / 4, math.log(2)),
        ("B", "stay"): (1, 4, 1 / 4, 0.0),
    }
    assert set(weighted) == set(expected)
    for key, (n, total, tf, idf) in expected.items():
        r = weighted[key]
        assert (r.n, r.total) == (n, total)
        assert r.tf == pytest.approx(tf) and r.idf == pytest.approx(idf)
        assert r.tf_idf == pytest.approx(tf * idf)
    sums = {}
    for (s, _), r in weighted.items():
        sums[s] = sums.get(s, 0.0) + r.tf
    assert all(v == pytest.approx(1.0) for v in sums.values())


def test_bigrams_span_posts(corpus):
    raw = A.raw_bigram_counts(corpus)
    rows = {(r.speaker, r.word1 + " " + r.word2): (r.n, r.total) for r in raw.collect()}
    assert rows[("A", "lives stay")] == (1, 8)
    assert rows[("B", "safe safe")] == (1, 3)
    assert rows[("A", "stay home")][0] == 2
    clean = {(r.speaker, r.bigram): r.n for r in A.clean_bigram_counts(corpus).collect()}
    assert clean == {("A", "stay home"): 2, ("A", "home save"): 1, ("A", "save lives"): 1,
                     ("A", "lives stay"): 1, ("B", "stay safe"): 1, ("B", "safe safe"): 1,
                     ("B", "safe schools"): 1}


def test_bigrams_within_posts_only(corpus):
    raw = A.raw_bigram_counts(corpus, span_posts=False)
    totals = {r.speaker: r.total for r in raw.collect()}
    assert totals == {"A": 7, "B": 2}


def test_bigram_total_is_word_total_minus_one(corpus):
    words = {r.speaker: r.total for r in A.raw_word_counts(corpus).collect()}
    bigrams = {r.speaker: r.total for r in A.raw_bigram_counts(corpus).collect()}
    assert all(bigrams[s] == words[s] - 1 for s in words)


def test_default_patterns(spark):
    words = ["2nd", "https", "nighttime", "t.co", "protocol", "outcome", "tacos", "home"]
    counts = spark.createDataFrame([("A", w, 1) for w in words], "speaker string, word string, n long")
    empty = spark.createDataFrame([], "word string")
    kept = sorted(r.word for r in exclude_words(counts, empty, bound=0).collect())
    assert kept == ["home", "outcome"]
    bigrams = spark.createDataFrame([("A", "test", "count", 1), ("A", "test", "protocol", 1)],
                                    "speaker string, word1 string, word2 string, n long")
    assert [(r.word1, r.word2) for r in exclude_bigrams(bigrams, empty, bound=0).collect()] == [("test", "count")]


def test_tokenized_posts_take_no_memory_from_counting(spark):
    from termlens.plans import analysis
    posts = spark.createDataFrame([("a", 1, "one two"), (None, 2, None)], "speaker string, post_id long, text string")
    stop = spark.createDataFrame([], "word string")
    tokenized = analysis.tokenized_corpus(posts, ["speaker"], stop, 0).tokenized
    assert not tokenized.storageLevel.useMemory
    assert sorted((r.post_id, r.tokens) for r in tokenized.collect()) == [(1, ["one", "two"]), (2, [])]
