"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

Texts are split into words by the tokenizer's pattern. The distinct words of
the whole corpus are counted in one shuffle and encoded once each. Their ids
are joined back to every position by a broadcast table, and each text's ids
are put together in text order. Words beyond the table's bound, which are the
rarest, are encoded where they stand. So the result is the same for any bound.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for java.util.regex, whose \s has only ASCII characters without the flag.
JVM_PATTERN = "(?U)" + PATTERN
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_encoding(ranks: dict[bytes, int]):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """The ids of known words; any other word is encoded when asked for.

    Defined here and not inside a task, where each class would keep its
    encoding in memory until Python's next full garbage collection.
    """

    def __init__(self, known: dict[str, bytes], encoding):
        super().__init__(known)
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()


def frequent_word_ids(docs: DataFrame, ranks, text_col: str = "text", max_words: int = 200_000) -> dict[str, bytes]:
    """The ids of the corpus' ``max_words`` most frequent words that occur at least twice.

    Ids are little-endian unsigned 32-bit integers. ``ranks`` is a broadcast
    of :func:`read_ranks`.
    """
    words = (docs.select(F.explode(F.expr(f"regexp_extract_all(`{text_col}`, r\"{JVM_PATTERN}\", 0)")).alias("word"))
             .where(F.length("word") <= 100)
             .groupBy("word").count().where("count > 1")
             .orderBy(F.desc("count"), "word").limit(max_words).select("word"))

    def encode(batches):
        encoding = byte_encoding(ranks.value)
        for batch in batches:
            found = batch.column(0).to_pylist()
            ids = [np.array(encoding.encode_ordinary(w), "<u4").tobytes() for w in found]
            yield pa.record_batch([pa.array(found, pa.string()), pa.array(ids, pa.binary())], ["word", "ids"])

    table = words.mapInArrow(encode, "word string, ids binary").toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("ids").to_pylist()))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", max_words: int = 200_000,
                 digests: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (array of int) to ``docs``.

    A null or empty text has no tokens. With ``digests`` the ids are decoded
    in the same pass and ``ids_sha256`` and ``decoded_sha256`` stand in place
    of ``token_ids``. Columns of these names in ``docs`` are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    known = docs.sparkSession.sparkContext.broadcast(frequent_word_ids(docs, ranks, text_col, max_words))
    added = "n_tokens bigint, " + ("ids_sha256 string, decoded_sha256 string" if digests else "token_ids array<int>")
    names = [x.split()[0] for x in added.split(", ")]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names])

    def encode(batches):
        import regex
        split = regex.compile(PATTERN).findall
        ids_of = WordIds(known.value, byte_encoding(ranks.value)).__getitem__
        token_bytes = dict(map(reversed, ranks.value.items())).__getitem__ if digests else None
        for batch in batches:
            out = []
            for text in batch.column(text_col):
                ids = b"".join(map(ids_of, split(text.as_py() or "")))
                if digests:
                    decoded = b"".join(map(token_bytes, np.frombuffer(ids, "<u4").tolist()))
                    out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                else:
                    out.append((len(ids) // 4, np.frombuffer(ids, "<u4").astype(np.int32)))
            kinds = [pa.int64()] + ([pa.string()] * 2 if digests else [pa.list_(pa.int32())])
            arrays = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            if digests:
                yield pa.record_batch([*batch.select(others).columns, *arrays], [*others, *names])
            else:
                yield pa.record_batch([*batch.columns, *arrays], [*batch.schema.names, *names])

    others = [c for c in kept.columns if c != text_col]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if not digests or f.name != text_col]
    return kept.mapInArrow(encode, ", ".join([*fields, added]))


def decode_tokens(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes of each row's tokens, joined by the token table.

    Null ids give null. An id outside the table is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        token_bytes = dict(map(reversed, ranks.value.items())).__getitem__
        return ids.map(lambda x: None if x is None else b"".join(map(token_bytes, x)))

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    return encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path, digests=True)
