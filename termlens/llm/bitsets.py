"""Sets of small numbers as bits, of a fixed size whatever the input, to be sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_set(rows: DataFrame, number: Column, size: int) -> np.ndarray:
    """The set of each row's ``number``, from 0 to ``size - 1``, as ``size / 8`` bytes.

    Built in the tasks, block by block; ``size`` must be a multiple of 32,768.
    """
    blocks = (rows.select((number + 1).alias("number"))
              .groupBy(F.bitmap_bucket_number("number").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")).toPandas())
    bits = np.zeros(size // 8, np.uint8)
    for block, some in zip(blocks["block"], blocks["bits"]):
        at = (block - 1) * len(some)
        bits[at:at + len(some)] = np.frombuffer(bytes(some), np.uint8)
    return bits


def holds(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of ``numbers`` are in the set."""
    return (bits[numbers >> 3] >> (numbers & 7).astype(np.uint8)) & 1 > 0
