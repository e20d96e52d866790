"""Benchmark decontamination: find benchmark passages in documents, exactly.

A benchmark item is the set of its windows of consecutive words. For each
window one word is a necessary prefix: a document that holds the window holds
its rarest word. Only places of those words are joined with the windows. The
word's place in the window bounds where the window can start, and the words
there are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.texts import WORD, ascii_words
from termlens.operators.joins import checked_broadcast
from termlens.session import materialize
from termlens.sources.tables import read_table


def item_windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``item, window`` rows; an item of fewer words is one window, one without words has none."""
    words = items.select(F.col(id_col).cast("string").alias("item"), ascii_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.expr(f"slice(words, start, {size})").alias("window")).distinct())


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every occurrence of a window: ``id, start, end, items``, in words, ``end`` exclusive.

    Null texts have no words and rows of equal id count as one document.
    """
    windows = item_windows(items, size)
    texts = docs.select(F.col(id_col).alias("id"), ascii_words(F.col(text_col)).alias("words"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    rarity = (texts.select(F.explode("words").alias("word")).join(checked_broadcast(vocabulary), "word")
              .groupBy("word").count())
    rarest = Window.partitionBy("item", "window").orderBy("count", "word", "offset")
    prefixes = materialize(
        windows.select("item", "window", F.posexplode("window").alias("offset", "word"))
        .join(rarity, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
        .withColumn("rank", F.row_number().over(rarest)).where("rank = 1")
        .groupBy("word", "offset", "window").agg(F.collect_set("item").alias("items")))
    return (texts.select("id", "words", F.posexplode("words").alias("at", "word"))
            .join(checked_broadcast(prefixes), "word")
            .where("at >= offset AND at - offset + size(window) <= size(words)")
            .where("slice(words, at - offset + 1, size(window)) = window")
            .select("id", F.expr("at - offset").alias("start"),
                    F.expr("at - offset + size(window)").alias("end"), "items"))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document that holds a window: ``id, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence; ``items`` are the sorted
    item ids as strings (an item without id counts in ``n_hit`` only).
    """
    spans = (find_passages(docs, items, size, id_col, text_col).groupBy("id", "start")
             .agg(F.max("end").alias("end"), F.flatten(F.collect_set("items")).alias("items")))
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("seen", F.coalesce(F.max("end").over(before), F.lit(0)))
            .groupBy("id").agg(F.sum(F.expr("greatest(0, end - greatest(start, seen))")).alias("n_hit"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    hit = contamination(docs, items, size, id_col, text_col).select(F.col("id").alias("__id"))
    return docs.join(hit, F.col(id_col) == F.col("__id"), "left_anti")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, words inside benchmark windows and the items found of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    return (counted.join(found, counted["doc_id"] == found["id"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", F.array().cast("array<string>")), ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated")))
