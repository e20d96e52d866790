"""Phrase collocation mining: phrases whose words occur together far more often than apart.

Every word position gives one window, the longest phrase that starts there and
may still be frequent, padded with nulls. Only windows are counted; a ROLLUP
over their word columns then sums them to the counts of all shorter phrases,
because each occurrence of a phrase starts exactly one window.

A phrase is no more frequent than its rarest pair or triple of neighbours. These
are therefore counted first, by a hash, and windows end where one is too rare.
A hash that two of them share can only make windows longer than needed, which
costs time and changes no count of a frequent phrase.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.bitsets import bit_set, holds
from termlens.llm.texts import byte_table, mix, word_hashes
from termlens.operators.joins import checked_broadcast
from termlens.session import saved_table
from termlens.sources.tables import read_table

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = byte_table(PIECE_ENDS + b" \t")
IN_WORD, ENDS_PIECE = SEPARATORS > 0, byte_table(PIECE_ENDS) == 0
LOWER_CASE = (byte_table(b"") - 1).astype(np.uint8)
# Pairs and triples are counted by hashes of 40 bits; the frequent ones are sent to every task as
# a set of fixed size (8 MB), whatever the size of the corpus.
HASH_BITS, SET_SIZE = 40, 2 ** 26
# Text handled at once in a task, in bytes; only a single longer text exceeds it.
SLICE_BYTES = 4_000_000


def slices(batches):
    """``lang, data`` pieces of a stream of (lang, text) batches: texts of one language, a line end after each."""
    for batch in batches:
        held: dict[str, list] = {}
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            texts = held.setdefault(lang.as_py(), [0])
            texts.append((text.as_py() or "").encode())
            texts[0] += len(texts[-1])
            if texts[0] >= SLICE_BYTES:
                yield lang.as_py(), b"\n".join(held.pop(lang.as_py())[1:])
        for lang, texts in held.items():
            yield lang, b"\n".join(texts[1:])


class Words:
    """The words of some text in order: where they stand and their hashes.

    ``runs`` holds, for the two and the three words from each word on, a shorter
    hash of them and whether they stand in one piece.
    """

    def __init__(self, lang: str, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(IN_WORD[raw], prepend=False, append=False))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[raw]), self.starts)
        parts = np.searchsorted(self.starts, np.arange(0, len(data) + 1, 500_000))
        cuts = np.unique(np.append(parts, len(self.starts)))
        self.hashes = np.concatenate([np.empty(0, np.uint64)] + [
            word_hashes(data[self.starts[a]:self.ends[b - 1]], SEPARATORS) for a, b in zip(cuts, cuts[1:])])
        run, self.runs = self.hashes + np.uint64(zlib.crc32(lang.encode())), []
        for k in (1, 2):
            run = mix(run[:-1] * np.uint64(0x9FB21C651E98DF25) + self.hashes[k:])
            self.runs.append(((run >> np.uint64(64 - HASH_BITS)).astype(np.int64), piece[k:] == piece[:len(run)]))

    def texts(self) -> pa.Array:
        """The lower-cased words themselves."""
        raw = np.frombuffer(self.data, np.uint8)
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(offsets),
                                           pa.py_buffer(LOWER_CASE[raw[IN_WORD[raw]]]))


def frequent_parts(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit set of the hashes of all pairs and triples found ``min_count`` times, and of few others."""
    def count(batches):
        for lang, data in slices(batches):
            for run, whole in Words(lang, data).runs:
                part, n = np.unique(run[whole], return_counts=True)
                yield pa.record_batch([pa.array(part), pa.array(n)], ["part", "n"])

    frequent = (texts.mapInArrow(count, "part bigint, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_count))
    return bit_set(frequent, F.col("part") % SET_SIZE, SET_SIZE)


def padded_windows(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang, w1, w2, ..., n``: the longest windows with their counts, one for each word position."""
    names = [f"w{i + 1}" for i in range(max_words)]
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_parts(texts, min_count))

    def windows(batches):
        for lang, data in slices(batches):
            words = Words(lang, data)
            if not len(words.starts):
                continue
            pair, triple = (whole & holds(frequent.value, run % SET_SIZE) for run, whole in words.runs)
            length, key = np.ones(len(words.hashes), np.int8), words.hashes.copy()
            for k in range(1, min(max_words, len(length))):
                longer = np.flatnonzero((length[:-k] == k) & (pair if k == 1 else triple[k - 2:]))
                length[longer] += 1
                key[longer] = mix(key[longer] * np.uint64(0x9FB21C651E98DF25) + words.hashes[longer + k])
            _, at, n = np.unique(key + length.astype(np.uint64), return_index=True, return_counts=True)
            found = words.texts()
            columns = [found.take(pa.array(np.where(length[at] > k, at + k, -1), mask=length[at] <= k))
                       for k in range(max_words)]
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), *columns, pa.array(n)], ["lang", *names, "n"])

    schema = f"lang string, {', '.join(f'{name} string' for name in names)}, n bigint"
    return texts.mapInArrow(windows, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, min_count: int, max_words: int) -> DataFrame:
    """``lang, words, n`` of each phrase found ``min_count`` times; an empty ``words`` has all words of the language."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    names = [f"w{i + 1}" for i in range(max_words)]
    summed = (padded_windows(texts, min_count, max_words).rollup("lang", *names)
              .agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled")))
    # Of k words kept, the last max_words - k columns are rolled up: as many low bits are set.
    kept = F.lit(max_words) - F.bit_count("rolled")
    words = F.slice(F.array(*names), 1, F.greatest(kept, F.lit(0)))
    return (summed.where((kept == 0) | ((kept > 0) & (F.col("n") >= min_count)))
            .select("lang", words.alias("words"), "n").where(~F.exists("words", lambda w: w.isNull())))


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100,
                 max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Words are runs without spaces and tabs inside pieces, which end at
    ``. , ; : ! ?`` and line ends; A-Z are lower-cased. A phrase has 2 to
    ``max_words`` words and occurs ``a >= min_count`` times. Cut in two parts
    found ``l`` and ``r`` times among ``n`` words, it scores
    ``floor(1000 a n / (l r))``; the lowest-scoring cut counts, of equal ones
    the first. A phrase that a longer one always surrounds is left out.

    Gives ``lang, rank, phrase, a, l, r, n, score``, ranked by score, then
    ``a``, then the phrase. A null language counts as ``und``; null and empty
    texts have no words, and repeated rows count each time.
    """
    counts = saved_table(phrase_counts(docs, text_col, lang_col, min_count, max_words))
    phrases = counts.where(F.size("words") > 0)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    part = lambda side: phrases.select("lang", joined(F.col("words")).alias(side), F.col("n").alias(side[0]))
    size = F.size("words")
    cuts = (phrases.where(size > 1).select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("lang", joined(F.col("words")).alias("phrase"), "a", "cut",
                    joined(F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
                    joined(F.slice("words", F.col("cut") + 1, size)).alias("right")))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
              .join(checked_broadcast(totals), "lang")
              .withColumns({"over": wide("a") * wide("total") * F.lit(1000).cast("decimal(4,0)"), "under": wide("l") * wide("r")})
              .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best")))
    # Where the parts of a phrase of several words begin, and how long they are.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: joined(F.slice("words", i, k)))))
    surrounded = (phrases.where(size > 2).select("lang", "n", F.explode(inner).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.join(surrounded, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))


# The same report as plain SQL (DuckDB), which counts every phrase by itself.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
totals AS (SELECT lang, sum(len(w)) AS n FROM worded GROUP BY lang),
counts AS MATERIALIZED (
  SELECT lang, k, phrase, count(*) AS f FROM (
    SELECT lang, k, unnest(list_transform(range(1, len(w) - k + 2), lambda i: array_to_string(w[i:i + k - 1], ' '))) AS phrase
    FROM worded CROSS JOIN range(1, 6) AS sizes(k) WHERE len(w) >= k)
  GROUP BY ALL HAVING f >= 100),
cuts AS MATERIALIZED (
  SELECT lang, phrase, f AS a, unnest(range(1, k)) AS cut, string_split(phrase, ' ') AS w FROM counts WHERE k > 1),
parts AS MATERIALIZED (
  SELECT lang, phrase, a, cut, array_to_string(w[:cut], ' ') AS head, array_to_string(w[cut + 1:], ' ') AS tail FROM cuts),
scored AS (
  SELECT p.lang, p.phrase, p.a, p.cut, l.f AS l, r.f AS r, t.n,
         (1000::HUGEINT * p.a * t.n) // (l.f::HUGEINT * r.f) AS score
  FROM parts p JOIN counts l ON l.lang = p.lang AND l.phrase = p.head
    JOIN counts r ON r.lang = p.lang AND r.phrase = p.tail JOIN totals t ON t.lang = p.lang
  QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, p.cut) = 1),
surrounded AS (
  SELECT lang, phrase, max(f) AS within FROM (
    SELECT lang, f, unnest(flatten(list_transform(range(2, k), lambda m: list_transform(
      range(1, k - m + 2), lambda i: array_to_string(string_split(phrase, ' ')[i:i + m - 1], ' '))))) AS phrase
    FROM counts WHERE k > 2)
  GROUP BY ALL)
SELECT s.lang, row_number() OVER best AS rank, s.phrase, s.a, s.l, s.r, s.n::BIGINT AS n, s.score::BIGINT AS score
FROM scored s LEFT JOIN surrounded i ON i.lang = s.lang AND i.phrase = s.phrase
WHERE i.within IS NULL OR i.within < s.a
WINDOW best AS (PARTITION BY s.lang ORDER BY s.score DESC, s.a DESC, s.phrase)
QUALIFY rank <= 2000"""
