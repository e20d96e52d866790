"""Text helpers: the word tokenizer, name splitting and bigram columns.

Words are found after lower-casing, as maximal runs of pieces that touch:

* letters and combining marks starting with a letter, continuing across a
  single ``'``, ``’`` or ``.`` when a letter follows (``i’m``, ``u.s``);
* digits, continuing across a single ``.``, ``,``, ``;``, ``'`` or ``’`` when
  a digit follows (``1,000``, ``3.5``);
* underscores (``river_dhs``).

Katakana runs are tokens of their own, so ``covidー19`` gives
``covid``, ``ー``, ``19``. Every other character separates; ``#`` and ``@``
are dropped, hyphens split. Nothing else is normalised: no stemming, no
entity unescaping (``&gt;`` gives ``gt``) and no folding of curly quotes.

The quantifiers are possessive so that a token tens of thousands of
characters long does not exhaust the JVM stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Katakana letters U+30A1..U+30FA and the marks U+30FC..U+30FF stand alone.
KATAKANA_RUN = r"([\x{30A1}-\x{30FA}\x{30FC}-\x{30FF}]+)"

WORD_PATTERN = (
    r"(?:\p{L}[\p{L}\p{M}]*+(?:['’.]\p{L}[\p{L}\p{M}]*+)*+"
    r"|\p{Nd}++(?:[.,;'’]\p{Nd}++)*+"
    r"|_++)++"
)
# The same words in lower-case ASCII text, found in less time.
ASCII_WORD_PATTERN = r"(?:[a-z]++(?:['.][a-z]++)*+|[0-9]++(?:[.,;'][0-9]++)*+|_++)++"

# Terms dropped as numbers or link debris: any ASCII digit, anything holding
# "htt", and "t", any character, "co" (so "protocol" goes as well as "t.co").
EXCLUDED_TERM_PATTERN = r"[0-9]|htt|t.co"

# Name and place pieces: split at every run of characters that are not
# letters, digits or dots, so "J. R." gives "j." and "r.".
NAME_SEPARATOR = r"[^\p{L}\p{N}.]+"


def word_tokens(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``; empty for null or empty text."""
    col = F.col(text) if isinstance(text, str) else text
    ascii_words = F.regexp_extract_all(F.lower(col), F.lit(ASCII_WORD_PATTERN), 0)
    spaced = F.regexp_replace(F.lower(col), KATAKANA_RUN, " $1 ")
    words = F.regexp_extract_all(spaced, F.lit(WORD_PATTERN), 0)
    return F.coalesce(F.when(F.octet_length(col) == F.char_length(col), ascii_words).otherwise(words),
                      F.array().cast("array<string>"))


def name_pieces(value: Column | str) -> Column:
    """Lower-case, trim and split a name into its non-empty pieces."""
    col = F.col(value) if isinstance(value, str) else value
    trimmed = F.regexp_replace(F.lower(col), r"^\s+|\s+$", "")
    return F.filter(F.split(trimmed, NAME_SEPARATOR), lambda p: p != "")


def split_bigram(bigram: Column | str) -> tuple[Column, Column]:
    """The words before and after the single space of a bigram."""
    col = F.col(bigram) if isinstance(bigram, str) else bigram
    parts = F.split(col, " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def unite_bigram(word1: Column | str, word2: Column | str) -> Column:
    """Join two words with a single space (the inverse of :func:`split_bigram`)."""
    return F.concat_ws(" ", word1, word2)
