"""Join helpers: size-checked broadcasts and null-safe key joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.session import materialize

# Dimension tables and lexicons above this many rows are joined by shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows``.

    Beyond the bound the frame is returned unmarked and Spark plans a
    shuffle join (with AQE skew handling) instead. Meant for dimension
    tables and lexicons, whose check is a cheap bounded count.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def matching_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` occurs in ``keys``.

    The keys that both sides hold are found first, from the key columns
    alone. While they are few, the rows of ``table`` stay where they are.
    """
    shared = materialize(keys.select(key).distinct().join(table.select(key), key, "left_semi"))
    return table.join(checked_broadcast(shared), key, "left_semi")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on same-named ``keys`` where nulls match nulls; keeps one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
