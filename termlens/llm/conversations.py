"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once would save.

A node is a distinct sequence of first turns, known by a digest that each turn
carries on. Most nodes belong to one conversation only. A count-min sketch of
the digests proves that for nearly all of them, since it never counts too low:
where it says one, the node is written where it stands. Only prefixes that may
be shared are grouped exactly, so a sketch that is full costs time but changes
nothing.

Sums over subtrees need no walk through the tree. What a node adds is booked to
its smallest member at the node's depth. Each conversation sums its entries from
the end up, and each node then sums its members.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.llm.bitsets import bit_set, holds
from termlens.session import saved_table

# The sketch has as many rows of counters, each as wide. A task gets one bit for each counter (8 MB).
SKETCH_ROWS, SKETCH_WIDTH = 2, 2 ** 25
NOTHING = hashlib.sha256(b"").hexdigest()
# Ids joined into one text at most.
IDS_PER_BLOCK = 65_536


def prefix_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, digest, parent, chars, last``: each prefix of each conversation, the empty one included.

    A task reads its conversations turn by turn and keeps one turn in memory,
    however long a conversation is.
    """
    turn_type = turns.schema["turn"].dataType
    # A hash, because Spark skips a repartition by the id itself where both parts of the union seem to
    # be dealt by it, although the parts' partitions may have been merged differently.
    by_conversation = F.xxhash64("conv_id")
    rows = (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(turn_type).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
            .unionByName(turns.where("conv_id IS NOT NULL").select(
                F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"), "turn",
                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
            .repartition(by_conversation).sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "text"))

    def digests(batches):
        held = None
        for batch in batches:
            out = []
            for conv, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text"))):
                if part:
                    said = role.encode()
                    digest = hashlib.blake2b(held[2] + len(said).to_bytes(4, "little") + said + text.encode(), digest_size=16).digest()
                    out.append((*held, False))
                    held = (conv, held[1] + 1, digest, held[2], len(text))
                else:
                    out += [(*held, True)] if held else []
                    held = (conv, 0, bytes(16), None, 0)
            yield table(out)
        if held:
            yield table([(*held, True)])

    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    names = ["conv_id", "depth", "digest", "parent", "chars", "last"]
    table = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)
    return rows.mapInArrow(digests, "conv_id bigint, depth int, digest binary, parent binary, chars bigint, last boolean")


def screened(prefixes: DataFrame) -> DataFrame:
    """Adds ``alone`` and ``parent_alone``: whether the sketch proves that a prefix, or its parent, has one member."""
    def counter(digest: Column, row: int) -> Column:
        return F.pmod(F.xxhash64(digest, F.lit(row)), F.lit(SKETCH_WIDTH)) + row * SKETCH_WIDTH

    counted = (prefixes.where("depth > 0").select(F.explode(F.array(*[counter(F.col("digest"), r) for r in range(SKETCH_ROWS)])).alias("counter"))
               .groupBy("counter").count().where("count > 1"))
    several = prefixes.sparkSession.sparkContext.broadcast(bit_set(counted, F.col("counter"), SKETCH_ROWS * SKETCH_WIDTH))

    @F.pandas_udf("boolean")
    def estimate_is_one(*counters: pd.Series) -> pd.Series:
        return pd.Series(~holds(several.value, pd.concat(counters, axis=1).to_numpy()).all(axis=1))

    alone = lambda digest, depth: (depth > 0) & estimate_is_one(*[counter(digest, r) for r in range(SKETCH_ROWS)])
    return prefixes.withColumns({"alone": alone(F.col("digest"), F.col("depth")),
                                 "parent_alone": alone(F.coalesce("parent", "digest"), F.col("depth") - 1)})


def id_digests(members: DataFrame) -> DataFrame:
    """``digest, ends_sha256``: of each digest's ``conv_id`` values in ascending order, comma-joined.

    The ids are sorted and joined in blocks, so only the hashing itself, which
    must see one text from its start to its end, is one task's work for a digest.
    """
    blocks = (members.groupBy("digest", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("digest").sortWithinPartitions("digest", "block"))

    def hashed(batches):
        held, running = None, None
        for digest, rows in groupby((r for b in batches for r in zip(b["digest"], b["ids"])), key=lambda r: r[0]):
            running = hashlib.sha256()
            for i, (_, ids) in enumerate(rows):
                running.update(f"{',' * (i > 0)}{ids}".encode())
            yield pd.DataFrame({"digest": [digest], "ends_sha256": [running.hexdigest()]})

    return blocks.mapInPandas(hashed, "digest binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id, turn, role, text``), from the empty prefix down.

    ``conversations`` (``conv_id``) also names conversations without turns. Turns
    are ordered by ``turn``, nulls first, then role and text; a null role or text
    is an empty one, and repeated rows are turns of their own. Rows without a
    ``conv_id`` are left out. Without conversations there is no node.

    Per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes
    in its subtree; ``saved_tokens``, the characters that its subtree repeats
    (each last text once less than the node has members); ``ends_sha256``, the
    digest of the ids of the members that end there.
    """
    prefixes = saved_table(screened(saved_table(prefix_digests(turns, turns if conversations is None else conversations))))
    single, shared = prefixes.where("alone"), prefixes.where("NOT alone")
    nodes = saved_table(shared.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.max("chars").alias("chars"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends")))

    none = F.lit(0).cast("long")
    entries = (nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                            F.when(F.col("ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("leaf"))
               .unionByName(single.where("last").select("conv_id", "depth", none.alias("saved"), (none + 1).alias("leaf"))))
    from_the_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    summed = (shared.select("conv_id", "depth", "digest", none.alias("saved"), none.alias("leaf"))
              .unionByName(entries.withColumn("digest", F.lit(None).cast("binary")))
              .select("digest", F.sum("saved").over(from_the_end).alias("saved"), F.sum("leaf").over(from_the_end).alias("leaves"))
              .where("digest IS NOT NULL").withColumn("child", none))
    children = (nodes.select("parent").unionByName(single.where("NOT parent_alone").select("parent")).where("parent IS NOT NULL")
                .select(F.col("parent").alias("digest"), none.alias("saved"), none.alias("leaves"), (none + 1).alias("child")))
    totals = summed.unionByName(children).groupBy("digest").agg(
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    result = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    grouped = (nodes.join(totals, "digest").join(id_digests(shared.where("last").select("digest", "conv_id")), "digest", "left")
               .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))).select(*result, "parent"))
    local = single.select(
        "conv_id", "depth", (none + 1).alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        (none + 1).alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(NOTHING)).alias("ends_sha256"),
        "parent", "parent_alone")
    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A parent that is not among the grouped nodes has one member, the node's own.
    attached = (grouped.unionByName(local.where("NOT parent_alone").drop("parent_alone")).join(parents, "parent", "left")
                .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))))
    tails = local.where("parent_alone").withColumn("parent_conv_id", F.col("conv_id"))
    return attached.select("parent_conv_id", *result).unionByName(tails.select("parent_conv_id", *result)).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *result[2:])
