"""Bigrams across posts, checked against a brute-force walk of each group's words."""
import random

import pytest
from pyspark.sql import functions as F

from termlens.operators.tokens import bigram_rows, sequenced_bigrams, tokenize_posts

WORDS = ["alpha", "beta", "gamma", "delta", "eps"]


def make_posts(seed=7, n=120):
    rnd = random.Random(seed)
    posts = []
    for pid in rnd.sample(range(1, 10_000), n):
        group = rnd.choice(["hot", "hot", "hot", "cold", None])
        k = rnd.choice([0, 1, 1, 2, 3, 5])
        text = " ".join(rnd.choice(WORDS) for _ in range(k)) if k else rnd.choice(["", None, "!!!"])
        posts.append((group, pid, text))
    return posts


def brute_force(posts):
    out = {}
    for group in {p[0] for p in posts}:
        seq = []
        for _, pid, text in sorted((p for p in posts if p[0] == group), key=lambda p: p[1]):
            seq.extend((text or "").replace("!!!", "").split())
        out[group] = [(i, seq[i], seq[i + 1]) for i in range(len(seq) - 1)]
    return out


@pytest.mark.parametrize("rows_per_range", [3, 1_000_000])
def test_pairs_match_brute_force(spark, rows_per_range):
    posts = make_posts()
    df = spark.createDataFrame(posts, "g string, post_id long, text string").repartition(4)
    tok = tokenize_posts(df, keep=["g", "post_id"])
    want = brute_force(posts)

    got = {}
    for r in bigram_rows(tok, ["g"], ["post_id"], rows_per_range=rows_per_range).collect():
        got.setdefault(r.g, []).append((r.word1, r.word2))
    for g, pairs in want.items():
        assert sorted(got.get(g, [])) == sorted((a, b) for _, a, b in pairs)

    seqd = {}
    for r in sequenced_bigrams(tok, ["g"], ["post_id"], rows_per_range=rows_per_range).collect():
        seqd.setdefault(r.g, []).append((r.seq, r.word1, r.word2))
    for g, pairs in want.items():
        assert sorted(seqd.get(g, [])) == pairs


def test_ranges_are_used(spark):
    from termlens.operators.tokens import range_cuts
    df = spark.range(0, 1000).withColumnRenamed("id", "post_id")
    cuts = range_cuts(df, "post_id", rows_per_range=100)
    assert 5 <= len(cuts) <= 10 and cuts == sorted(cuts)
