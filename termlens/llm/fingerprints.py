"""Document fingerprints by Order MinHash, which follow edit distance.

The words of a text give overlapping pairs, numbered by occurrence so that
repeats count. A keyed hash deals the numbered pairs into bins, and the
smallest of each bin are its sample. Three neighbouring bins make a tuple: its
pairs in text order, hashed together. So a fingerprint changes when words
change and also when they move. Scripts without spaces give very long words;
their overlapping runs of characters stand for them. Everything is built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.texts import let
from termlens.sources.tables import read_table

TUPLES = 64
PER_TUPLE = 2
PLACE_BITS = 24  # lowest bits of a packed value: the place in the text
PLACE = (1 << PLACE_BITS) - 1
SPACES = r"[\s\x85\p{Z}]+"
LONGEST_WORD = 20  # characters; a longer word is read as runs of RUN characters
RUN = 5


def words_or_runs(text: Column) -> Column:
    """The words of a text between any white space, each very long one as its overlapping runs of characters."""
    def is_long(word: Column) -> Column:
        return F.length(word) > LONGEST_WORD

    def runs(word: Column) -> Column:
        return F.regexp_extract_all(word, F.lit(rf"(?=(.{{{RUN}}}))"), F.lit(1))

    return let(F.filter(F.split(text, SPACES), lambda w: w != ""), lambda words: F.when(F.exists(words, is_long), F.flatten(
        F.transform(words, lambda w: F.when(is_long(w), runs(w)).otherwise(F.array(w))))).otherwise(words))


def word_pairs(text: Column) -> Column:
    """A hash of each word with the one before it, packed with its place and sorted."""
    return let(words_or_runs(text), lambda w: F.sort_array(F.transform(w, lambda word, i: F.shiftleft(
        F.xxhash64(F.get(w, i - 1), word), PLACE_BITS).bitwiseOR(i.cast("long").bitwiseAND(PLACE)))))


def numbered(pairs: Column) -> Column:
    """Hash each pair with its occurrence number: 7 bits for the bin, 32 to rank it, then the place; sorted."""
    def same(i: Column, value: Column) -> Column:
        return F.shiftright(F.get(pairs, i), PLACE_BITS) == F.shiftright(value, PLACE_BITS)

    # Equal pairs stand in a row, in text order; steps of falling size find how many stand before.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])

    def rank(value: Column, i: Column) -> Column:
        before = F.aggregate(steps, F.lit(0), lambda n, step: F.when((i - n >= step) & same(i - n - step, value), n + step).otherwise(n))
        h = F.xxhash64(F.shiftright(value, PLACE_BITS), F.when((i > 0) & same(i - 1, value), before).otherwise(0))
        return (F.shiftleft(h.bitwiseAND(TUPLES * PER_TUPLE - 1), 56)
                .bitwiseOR(F.shiftleft(F.shiftrightunsigned(h, 32), PLACE_BITS)).bitwiseOR(value.bitwiseAND(PLACE)))

    return F.sort_array(F.transform(pairs, rank))


def fingerprint(text: Column) -> Column:
    """Up to ``TUPLES`` marks joined by spaces: a tuple's number and its hash. A text without words has none."""
    def tuple_of(value: Column) -> Column:
        return F.shiftright(value, 56 + PER_TUPLE.bit_length() - 1)

    def marks(chosen: Column) -> Column:
        def mark(value: Column, i: Column) -> Column:
            own = F.filter(F.slice(chosen, i + 1, PER_TUPLE), lambda x: tuple_of(x) == tuple_of(value))
            in_order = F.sort_array(F.transform(own, lambda x: F.struct(x.bitwiseAND(PLACE).alias("at"), F.shiftright(x, PLACE_BITS).alias("pair"))))
            return F.when((i == 0) | (tuple_of(F.get(chosen, i - 1)) != tuple_of(value)), F.concat(
                F.lpad(tuple_of(value).cast("string"), 2, "0"), F.lit(":"), F.right(F.hex(F.xxhash64(in_order["pair"])), F.lit(8))))
        return F.array_join(F.transform(chosen, mark), " ")

    return let(word_pairs(text), lambda pairs: let(numbered(pairs), lambda ranked: let(
        F.filter(ranked, lambda x, i: (i == 0) | (F.shiftright(F.get(ranked, i - 1), 56) != F.shiftright(x, 56))), marks)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal marks in the longer fingerprint; 1 for two empty ones."""
    longer = F.greatest(F.size(F.split(a, " ")), F.size(F.split(b, " ")))
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(F.split(a, " "), F.split(b, " "))) / longer
                                         * F.when((a == "") | (b == ""), 0).otherwise(1))


def with_next(docs: DataFrame, columns: list[str], rows_per_range: int = 2_000, derived: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document that follows in falling order of ``doc_id``; the first follows the last.

    ``derived`` adds columns to ``docs``, which ``columns`` may name too.
    Ids are cut into at most 4096 ranges of about equal size, and only the
    first row of each range is passed on to another. Rows without an id are
    left out.
    """
    docs = docs.where("doc_id IS NOT NULL")
    ids = docs.select("doc_id")
    total = ids.count()
    ranges = min(4096, max(1, total // rows_per_range))
    cuts = sorted({int(c) for c in ids.stat.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)}) if ranges > 1 else []
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length() or 1))])
    number = F.aggregate(steps, F.lit(0), lambda n, s: F.when(
        (n + s <= len(cuts)) & (F.get(bounds, n + s - 1) <= F.col("doc_id")), n + s).otherwise(n))
    derived = derived or {}
    placed = docs.withColumns({"range": number} | derived)
    heads = ids.withColumn("range", number).groupBy("range").agg(F.max("doc_id").alias("head"))
    heads = sorted(heads.collect(), reverse=True)  # one row per range
    follower = {a.range: b.head for a, b in zip(heads, heads[1:] + heads[:1])}
    edges = docs.sparkSession.createDataFrame(list(follower.items()), "after int, doc_id bigint")
    edges = docs.join(F.broadcast(edges), "doc_id").withColumns(derived).select("after", *[F.col(c).alias(f"edge_{c}") for c in columns]).dropDuplicates(["after"])
    falling = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    following = {f"next_{c}": F.lead(c).over(falling) for c in columns}
    last = F.lead("doc_id").over(falling).isNull()
    placed = placed.withColumns(following | {"after": F.when(last, F.col("range"))})
    return (placed.join(F.broadcast(edges), "after", "left")
            .withColumns({f"next_{c}": F.when(F.col("after").isNull(), F.col(f"next_{c}")).otherwise(F.col(f"edge_{c}")) for c in columns})
            .select(*docs.columns, *derived, *following))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last third comes from the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next_text", third))
    return (with_next(docs, ["text", "fingerprint"], derived={"fingerprint": fingerprint(F.col("text"))})
            .select("doc_id", n.cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
                    "fingerprint", fingerprint(edited).alias("edited_fingerprint"), "next_fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
