"""Graph jobs against brute-force computations on the same tables."""
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlens.operators.graphs import connected_components, pagerank
from termlens.plans import analysis as A
from termlens.plans import author, graphs, party


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_vocabulary_overlap(spark, folder):
    clean = author.clean_word_counts_by_author(spark, folder).toPandas()
    sets = clean.groupby("speaker")["word"].apply(set).to_dict()
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared:
            want[(a, b)] = (shared, len(sets[a] | sets[b]))
    got = {(r.speaker_a, r.speaker_b): (r.shared, r.union_size, r.jaccard)
           for r in graphs.author_vocabulary_overlap(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (s, u) in want.items():
        assert got[k][:2] == (s, u) and got[k][2] == pytest.approx(s / u)


def test_similarity_components(spark, folder):
    w = A.weighted_terms(author.clean_word_counts_by_author(spark, folder), "word").toPandas()
    vec = {s: dict(zip(g.word, g.tf_idf)) for s, g in w.groupby("speaker")}
    speakers = sorted(vec)
    parent = {s: s for s in speakers}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(speakers, 2):
        dot = sum(v * vec[b].get(t, 0.0) for t, v in vec[a].items())
        na = math.sqrt(sum(v * v for v in vec[a].values()))
        nb = math.sqrt(sum(v * v for v in vec[b].values()))
        if na > 0 and nb > 0 and dot / (na * nb) >= 0.2:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    got = {r.speaker: (r.component, r.size) for r in graphs.author_similarity_components(spark, folder).collect()}
    comps = {s: find(s) for s in speakers}
    for s in speakers:
        members = [m for m in speakers if comps[m] == comps[s]]
        assert got[s] == (min(members), len(members))


def test_connected_components_small(spark):
    v = spark.createDataFrame([(x,) for x in "abcdef"], "vertex string")
    e = spark.createDataFrame([("b", "c"), ("d", "c"), ("e", "f")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e"}


def test_connected_components_of_a_long_chain(spark):
    v = spark.range(300).select(F.col("id").alias("vertex"))
    e = spark.range(299).where("id != 150").select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = {r.vertex: r.component for r in connected_components(v, e).collect()}
    assert got == {i: 0 if i <= 150 else 151 for i in range(300)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("g", "a", "b", 2.0), ("g", "b", "c", 1.0), ("g", "a", "c", 1.0), ("h", "x", "y", 1.0)]
    both = edges + [(g, d, s, w) for g, s, d, w in edges]
    df = spark.createDataFrame(both, "grp string, src string, dst string, weight double")
    got = {(r.grp, r.node): r.score for r in pagerank(df, "grp").collect()}
    nodes = ["a", "b", "c"]
    W = np.zeros((3, 3))
    for g, s, d, w in both:
        if g == "g":
            W[nodes.index(s), nodes.index(d)] += w
    P = W / W.sum(axis=1, keepdims=True)
    r = np.full(3, 1 / 3)
    for _ in range(500):
        r = 0.15 / 3 + 0.85 * r @ P
    for i, n in enumerate(nodes):
        assert got[("g", n)] == pytest.approx(r[i], abs=1e-9)
    assert got[("h", "x")] == pytest.approx(0.5) and sum(v for (g, _), v in got.items() if g == "g") == pytest.approx(1)


def test_influence_of_accounts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    posts = {}
    for r in spark.read.parquet(f"{folder}/posts.parquet").select("post_id", "collected_at", "screen_name", "text", "retweet_text").collect():
        if r.post_id not in posts or r.collected_at > posts[r.post_id].collected_at:
            posts[r.post_id] = r
    weights, nodes = Counter(), set()
    for r in posts.values():
        me, text = r.screen_name.lower(), r.text or ""
        found = re.match(r"RT @([A-Za-z0-9_]+):", text)
        named = {found[1].lower()} if found and r.retweet_text is not None else set()
        if r.retweet_text is None:
            named = {h.lower() for h in re.findall(r"(?<!\w)@([A-Za-z0-9_]+)", text)}
        nodes |= {me} | named
        weights.update((me, other) for other in named - {me})
    nodes = sorted(nodes)
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in weights.items():
        moves[at[a], at[b]] = n
    out = moves.sum(1, keepdims=True)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(nodes))
    score = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves.T, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.account: r for r in graphs.account_influence_rank(spark, folder).collect()}
    assert set(got) == set(nodes) and sum(r.score for r in got.values()) == pytest.approx(1)
    for n, s in zip(nodes, score):
        into = [w for (_, b), w in weights.items() if b == n]
        assert got[n].score == pytest.approx(s, abs=1e-8) and (got[n].posts_in, got[n].accounts_in) == (sum(into), len(into))
