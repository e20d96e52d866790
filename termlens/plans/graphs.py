"""Vocabulary graphs: keyword PageRank per party, author overlap and
similarity components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.patterns import mentions, repost_source
from termlens.functions.text import split_bigram
from termlens.operators.graphs import connected_components, gram, pagerank
from termlens.operators.joins import checked_broadcast
from termlens.operators.ranking import first_n
from termlens.plans import analysis as A
from termlens.plans.author import clean_word_counts_by_author
from termlens.plans.inputs import current_posts
from termlens.plans.party import clean_bigram_counts_by_party
from termlens.session import materialize


def textrank_keywords_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's ten keywords with the highest PageRank over its cleaned bigram graph."""
    clean = clean_bigram_counts_by_party(spark, folder).where(F.col(A.GROUP).isNotNull())
    w1, w2 = split_bigram("bigram")
    pairs = clean.select(A.GROUP, w1.alias("w1"), w2.alias("w2"), "n").where(F.col("w1") != F.col("w2"))
    undirected = (pairs.select(A.GROUP, F.least("w1", "w2").alias("a"), F.greatest("w1", "w2").alias("b"), "n")
                  .groupBy(A.GROUP, "a", "b").agg(F.sum("n").cast("double").alias("weight")))
    edges = (undirected.select(A.GROUP, F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
             .unionByName(undirected.select(A.GROUP, F.col("b").alias("src"), F.col("a").alias("dst"), "weight")))
    scores = pagerank(edges, A.GROUP)
    top = first_n(scores, [A.GROUP], [F.col("score").desc(), F.col("node")], 10)
    return top.select(A.GROUP, F.col("node").alias("word"), "score")


def account_links(posts: DataFrame) -> DataFrame:
    """``src, dst, weight``: how many posts of an account link to another one.

    A repost links to the account it names as its source, an original post to
    each account that it mentions. Names are lower-cased.
    """
    source = F.array(repost_source(F.col("text")))
    named = F.when(F.col("retweet_text").isNotNull(), source).otherwise(F.array_distinct(mentions(F.col("text"))))
    return (posts.select(F.lower("screen_name").alias("src"), F.explode(named).alias("dst"))
            .where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count("*").alias("weight")))


def account_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by PageRank over reposts and mentions, with the posts and accounts that link to them."""
    posts = current_posts(spark, folder, ["screen_name", "text", "retweet_text"])
    links = materialize(account_links(posts).withColumn("graph", F.lit(0)))
    nodes = (posts.select(F.lower("screen_name").alias("node"))
             .unionByName(links.select(F.col("dst").alias("node"))).distinct().withColumn("graph", F.lit(0)))
    scores = pagerank(links, "graph", nodes=materialize(nodes))
    linked = links.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("posts_in"), F.count("*").alias("accounts_in"))
    return scores.join(linked, "node", "left").select(
        F.col("node").alias("account"), "score", F.coalesce("posts_in", F.lit(0)).alias("posts_in"),
        F.coalesce("accounts_in", F.lit(0)).alias("accounts_in"))


def author_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard overlap of every pair of authors' cleaned word sets (pairs sharing a word)."""
    clean = clean_word_counts_by_author(spark, folder).where(F.col(A.GROUP).isNotNull())
    dots = gram(clean.withColumn("__one", F.lit(1.0)), A.GROUP, "word", "__one")
    sizes = dots.where(F.col("group_a") == F.col("group_b")).select(F.col("group_a").alias("g"), F.col("dot").alias("size"))
    pairs = dots.where((F.col("group_a") != F.col("group_b")) & (F.col("dot") > 0))
    sa = sizes.select(F.col("g").alias("group_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("g").alias("group_b"), F.col("size").alias("size_b"))
    out = pairs.join(checked_broadcast(sa), "group_a").join(checked_broadcast(sb), "group_b")
    shared = F.round("dot").cast("long")
    union = (F.round("size_a") + F.round("size_b")).cast("long") - shared
    a = F.least("group_a", "group_b")
    b = F.greatest("group_a", "group_b")
    return out.select(a.alias("speaker_a"), b.alias("speaker_b"), shared.alias("shared"), union.alias("union_size"),
                      (shared / union).alias("jaccard"))


SIMILARITY_LINK = 0.2


def author_similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Authors grouped into connected components of TF-IDF cosine similarity of at least 0.2."""
    weighted = A.weighted_terms(clean_word_counts_by_author(spark, folder), "word")
    dots = gram(weighted.where(F.col("tf_idf") != 0), A.GROUP, "word", "tf_idf")
    norms = dots.where(F.col("group_a") == F.col("group_b")).select(F.col("group_a").alias("g"),
                                                                    F.sqrt("dot").alias("norm"))
    na = norms.select(F.col("g").alias("group_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("g").alias("group_b"), F.col("norm").alias("nb"))
    cosine = (dots.where(F.col("group_a") != F.col("group_b"))
              .join(checked_broadcast(na), "group_a").join(checked_broadcast(nb), "group_b")
              .where((F.col("na") > 0) & (F.col("nb") > 0))
              .withColumn("cos", F.col("dot") / (F.col("na") * F.col("nb"))))
    edges = cosine.where(F.col("cos") >= SIMILARITY_LINK).select(F.col("group_a").alias("src"),
                                                                 F.col("group_b").alias("dst"))
    vertices = weighted.select(F.col(A.GROUP).alias("vertex")).distinct()
    speakers = clean_word_counts_by_author(spark, folder).select(F.col(A.GROUP).alias("vertex")).distinct()
    labels = connected_components(speakers.unionByName(vertices).distinct(), edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("vertex").alias(A.GROUP), "component", "size")
