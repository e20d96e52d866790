"""N-gram Jaccard join: link texts whose sets of word shingles are similar.

Signatures follow PartEnum. Two sets of similarity 0.75 or more differ in at
most a third of the smaller one's elements. So when the feature domain is cut
into more partitions than that, they agree on some whole partitions, and the
hash of a partition's elements is a signature that both share. How many parts
there are depends on the size band of the larger set, so a set signs for its
own band and, near the upper end, for the next one.

A set must share as many signatures as its non-empty partitions exceed the
possible differences. That count rules out almost every text that only quotes
a common passage. Of the others, just the rarest signatures are joined. Where
many texts share one, bitmaps of their sets rule out most pairs. Every link
found is checked exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.texts import mix, shingles
from termlens.operators.graphs import connected_components
from termlens.operators.joins import checked_broadcast
from termlens.session import materialize, saved_table
from termlens.sources.tables import read_table

WHOLE_SET = -1


def size_bands(size: int) -> set[int]:
    """The set's size band (a power of two), and the next one if similar sets may lie there."""
    band = size.bit_length() - 1
    return {band, band + (size >= 0.75 * 2 ** (band + 1))}


def partition_signatures(elements: np.ndarray) -> list[tuple[int, np.ndarray, int]]:
    """Per size band: its number, the set's signatures and how many of them a similar set must share.

    Small sets have one partition per element. A larger band has so many that
    a set fills clearly more of them than it may differ in; a set that by
    chance does not also signs with single elements.
    """
    size = len(elements)
    out, single = [], size < 64
    for b in size_bands(size):
        if b <= 5:
            continue
        cells = np.uint64(2 ** b * (0.84 if b >= 8 else 1.2))
        cell = ((elements >> np.uint64(32)) * cells) >> np.uint64(32)  # elements are sorted, so cells are too
        starts = np.flatnonzero(np.diff(cell, prepend=~cell[:1]))
        signatures = mix(np.add.reduceat(mix(elements ^ np.uint64(b)), starts) + np.uint64(b))
        out.append((b, signatures, len(starts) - size // 3))
        single = single or len(starts) <= size // 3
    if single:
        out.append((0, elements, size - size // 3))
    return out


def signature_rows(texts: DataFrame, size: int) -> DataFrame:
    """``key, id, band, need`` for each signature of each text; band -1 stands for the whole set, with its size as ``need``."""
    id_type = texts.schema["id"].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            rows, held = [], 0
            for i, text in enumerate(batch.column("text")):
                found = shingles((text.as_py() or "").encode(), size)
                whole = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little")
                parts = [(WHOLE_SET, np.array([whole], np.uint64), len(found))]
                for part in parts + (partition_signatures(found) if len(found) else []):
                    rows.append((i, *part))
                    held += len(part[1])
                if held > 200_000 or i == batch.num_rows - 1:
                    lengths = [len(r[2]) for r in rows]
                    spread = lambda values: np.repeat(np.array(values, np.int32), lengths)
                    yield pa.record_batch([
                        pa.array(np.concatenate([r[2] for r in rows]).view(np.int64)),
                        batch.column("id").take(pa.array(spread([r[0] for r in rows]))),
                        pa.array(spread([r[1] for r in rows])), pa.array(spread([r[3] for r in rows]))],
                        ["key", "id", "band", "need"])
                    rows, held = [], 0

    return texts.mapInArrow(sign, f"key bigint, id {id_type}, band int, need int")


def bitmaps(texts: DataFrame, size: int) -> DataFrame:
    """``id, band, n, bits``: for each size band of a text's set, its size and a bitmap that every element flips one bit of.

    Two sets differ in at least as many elements as their bitmaps do in bits.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def draw(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for i, text in enumerate(part.column("text")):
                    found = shingles((text.as_py() or "").encode(), size)
                    for band in size_bands(len(found)) if len(found) else ():
                        width = max(band + 3, 6)
                        flips = np.bincount((found >> np.uint64(64 - width)).astype(np.int64), minlength=2 ** width)
                        bits = np.packbits((flips & 1).astype(np.uint8), bitorder="little").view(np.int64)
                        rows.append((i, band, len(found), bits))
                at, bands, sizes, bits = zip(*rows) if rows else ((), (), (), ())
                yield pa.record_batch([
                    part.column("id").take(pa.array(at, pa.int32())), pa.array(bands, pa.int32()),
                    pa.array(sizes, pa.int32()), pa.array(bits, pa.list_(pa.int64()))], ["id", "band", "n", "bits"])

    return texts.mapInArrow(draw, f"id {id_type}, band int, n int, bits array<bigint>")


def compared(texts: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Each ``a, b`` of ``pairs`` with the sizes of their sets' intersection and union."""
    wanted = checked_broadcast(materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    id_type = texts.schema["id"].dataType.simpleString()

    def sets(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [shingles((t.as_py() or "").encode(), size).view(np.int64) for t in part.column("text")]
                yield pa.record_batch([part.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "elements"])

    sets_of = materialize(texts.join(wanted, "id", "left_semi").mapInArrow(sets, f"id {id_type}, elements array<bigint>"))
    one, two = (sets_of.select(F.col("id").alias(x), F.col("elements").alias(f"set_{x}")) for x in "ab")
    return (pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
            .select("a", "b", "common", (F.size("set_a") + F.size("set_b") - F.col("common")).alias("either")))


def linked(measured: DataFrame) -> DataFrame:
    """The compared pairs of similarity 0.75 or more, as edges."""
    return measured.where("common * 100 >= either * 75").select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """``id, n_shingles, component``: the texts' groups under Jaccard similarity of at least 0.75.

    Shingles are ``size`` consecutive words, with A-Z lower-cased and white
    space between words; a shorter text is one shingle. The component is the
    smallest id reachable by links. Texts without words link with nothing.
    Rows without an id are left out, and rows of equal id need equal texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    holders = Window.partitionBy("key", "band")
    shared = saved_table(signature_rows(texts, size)
                         .withColumn("holders", F.count("*").over(holders).cast("int"))
                         .withColumn("first", F.when(F.col("band") == WHOLE_SET, F.min("id").over(holders)))
                         .where(f"band = {WHOLE_SET} OR holders > 1"))
    whole = (shared.where(f"band = {WHOLE_SET}").select(
        "id", F.col("need").cast("long").alias("n_shingles"),
        F.when(F.col("need") > 0, F.col("first")).otherwise(F.col("id")).alias("first")))

    # Equal sets go on as their first text alone.
    copies = checked_broadcast(whole.where("id > first").select("id"))
    own = Window.partitionBy("id", "band")
    rare = Window.partitionBy("id", "band").orderBy("holders", "key")
    signed = saved_table(
        shared.where(f"band != {WHOLE_SET}").drop("first").join(copies, "id", "left_anti")
        .withColumn("spare", F.count("*").over(own) - F.greatest("need", F.lit(1)))
        .where("spare >= 0").withColumn("rank", F.row_number().over(rare))
        .where("rank <= spare + 1").select("key", "band", "id"))

    # Every text is compared with the first holder of each of its signatures.
    vertices = materialize(signed.select(F.col("id").alias("vertex")).distinct())
    firsts = signed.groupBy("key", "band").agg(F.min("id").alias("first"))
    placed = signed.join(firsts, ["key", "band"])
    pairs = placed.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    measured = saved_table(compared(texts, materialize(pairs), size))
    labels = materialize(connected_components(vertices, linked(measured)))

    # Texts that share a signature share its first holder. Most such groups are
    # one component now. In the others, texts of different components are
    # compared, unless their bitmaps show that they differ too much.
    groups = (measured.select(F.col("a").alias("first"), F.col("b").alias("id"))
              .unionByName(measured.select(F.col("a").alias("first"), F.col("a").alias("id")).distinct())
              .join(labels.withColumnRenamed("vertex", "id"), "id"))
    several = (groups.groupBy("first").agg(F.min("component").alias("x"), F.max("component").alias("y"))
               .where("x < y").select("first"))
    apart = materialize(groups.join(several, "first"))
    some = checked_broadcast(materialize(apart.select("id").distinct()))
    marked = saved_table(apart.join(bitmaps(texts.join(some, "id", "left_semi"), size), "id"))
    left, right = (marked.select("first", "band", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n", "bits")])
                   for x in "ab")
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    rest = (left.join(right, ["first", "band"])
            .where("id_a < id_b AND component_a != component_b").where(differing * 7 <= F.col("n_a") + F.col("n_b"))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
            .join(measured, ["a", "b"], "left_anti"))
    rest = materialize(rest)
    if not rest.isEmpty():
        labels = materialize(connected_components(vertices, linked(measured).unionByName(linked(compared(texts, rest, size)))))
    components = labels.select(F.col("vertex").alias("first"), "component").where("first != component")
    return (whole.join(components, "first", "left")
            .select("id", "n_shingles", F.coalesce("component", "first").alias("component")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates."""
    more = (near_duplicates(docs, id_col, text_col).where("id != component")
            .select(F.col("id").alias("__id")))
    return docs.join(more, F.col(id_col) == F.col("__id"), "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
