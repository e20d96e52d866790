"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A group of three letters is
bound as the product of its letters' vectors, each rotated by its place. A
text is the sum of its groups, and a language's prototype the sum of its
texts. The nearest prototype by cosine gives the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.sources.tables import read_table

DIMENSIONS = 512
LETTERS = 64
# Letter groups whose vectors are held at once; scripts with many letters have far more.
GROUPS_AT_ONCE = 4096
UNDETERMINED = "und"


@cache
def letter_codes() -> np.ndarray:
    """A code of 1 to 63 for each letter and 0 for all else: a-z and Latin-1 letters have their own."""
    codes = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(len(codes)) if chr(c).isalpha()])
    codes[letters] = letters * 2654435761 % 2 ** 32 % (LETTERS - 1) + 1
    codes[97:123] = np.arange(1, 27)
    latin = letters[(letters >= 0xDF) & (letters <= 0xFF)]
    codes[latin] = np.arange(27, 27 + len(latin))
    return codes


def letter_groups(text: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct groups of three letters, word ends included, and their counts."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    code = np.concatenate(([0], codes[points], [0])).astype(np.int64)
    code = code[(code > 0) | (np.roll(code, 1) > 0)]  # one 0 after each word
    if len(code) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = np.concatenate(([0], code))
    return np.unique((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:], return_counts=True)


def text_vectors(texts: list[str | None], codes: np.ndarray) -> np.ndarray:
    """One vector of unit length per text; zeros for a text without letters."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    found = [letter_groups(t or "", codes) for t in texts]
    groups = np.unique(np.concatenate([g for g, _ in found]))
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(groups), GROUPS_AT_ONCE):
        some = groups[start:start + GROUPS_AT_ONCE]
        counts = np.zeros((len(texts), len(some)), np.float32)
        for row, (g, n) in zip(counts, found):
            first, last = np.searchsorted(g, (some[0], some[-1] + 1))
            row[np.searchsorted(some, g[first:last])] = np.sqrt(n[first:last])
        sums += counts @ (np.roll(vectors, 2, 1)[some // LETTERS ** 2] * np.roll(vectors, 1, 1)[some // LETTERS % LETTERS]
                          * vectors[some % LETTERS])
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def in_parts(batches, size: int = 256):
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def language_prototypes(texts: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language of ``texts`` (``text``, ``lang``), in order of name; null languages are left out.

    Only sums of fixed length leave the tasks, one per language.
    """
    def sums(batches):
        codes, total = letter_codes(), {}
        for part in in_parts(batches):
            langs = np.array(part.column("lang").to_pylist())
            found = text_vectors(part.column("text").to_pylist(), codes)
            for lang in np.unique(langs):
                total[str(lang)] = total.get(str(lang), 0) + found[langs == lang].sum(0)
        for lang, vector in total.items():
            yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                                   pa.array(vector.astype(np.float64))], ["lang", "at", "value"])

    rows = (texts.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
            .mapInArrow(sums, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    table = rows.pivot(index="lang", columns="at", values="value").sort_index()
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in zip(table.index, table.to_numpy())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its cosine ``score`` (0 to 1).

    A null text, one without letters, and any text when there is no prototype
    get ``und`` and 0.
    """
    names = list(prototypes)
    # What all languages have in common tells nothing about which one it is.
    matrix = np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS).astype(np.float32)
    common = matrix.mean(0) if len(names) > 1 else np.zeros(DIMENSIONS, np.float32)
    own = matrix - common
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = letter_codes()
        for texts in batches:
            langs, scores = [], []
            for start in range(0, len(texts), 256):
                found = text_vectors([None if pd.isna(t) else t for t in texts[start:start + 256]], codes)
                known = np.abs(found).sum(1) > 0
                rest = found - common
                cosines = (rest @ own.T) / np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-9)
                best = cosines.argmax(1) if names else np.zeros(len(found), int)
                langs += [names[b] if k and names else UNDETERMINED for b, k in zip(best, known)]
                scores += [float(np.clip(c[b], 0, 1)) if k and names else 0.0 for c, b, k in zip(cosines, best, known)]
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    return docs.withColumn("__found", nearest(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")], "__found.lang_pred", "__found.score")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by a hash of the id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = language_prototypes(docs.where(~held_out).select("text", "lang"))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes).drop("text")
