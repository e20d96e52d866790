"""Words and word hashes of a text, shared by the operators of this package."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What stands between words made of ASCII letters, digits and all non-ASCII characters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = NOT_WORD.replace("[", "[^")


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, also where ``then`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), then), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def ascii_words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def byte_table(separators: bytes) -> np.ndarray:
    """Each byte as its lower-case value plus one; 0 for ``separators``."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: bytes, table: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in text order."""
    letters = table[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(letters > 0, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = letters[letters > 0]
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(first, lengths)], first))


def shingles(data: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    words = word_hashes(data)
    size = min(size, len(words))
    if not size:
        return words
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = mix(h * np.uint64(0x9FB21C651E98DF25) + words[i:len(words) - size + 1 + i])
    return np.unique(h)
