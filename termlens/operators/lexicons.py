"""Exclusion lexicons and the exclusion rules.

A word is excluded when it equals a stop word, contains an ASCII digit,
contains ``htt``, or contains ``t``, any character, ``co``. Author analyses
also exclude place words (region codes and the words of region names) and
person words (the words of the names of governors who have an original
post), for every author alike. A bigram is dropped when either of its words,
tested on its own, is excluded; removing a word never makes its neighbours
adjacent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import EXCLUDED_TERM_PATTERN, name_pieces
from termlens.operators.joins import MAX_BROADCAST_ROWS, checked_broadcast


def stop_word_list(stop_words: DataFrame) -> DataFrame:
    """One row per distinct stop word with ``lexicons``, the lists that hold it."""
    return (stop_words.groupBy("word")
            .agg(F.countDistinct("lexicon").alias("lexicons")))


def place_lexicon(places: DataFrame) -> DataFrame:
    """Place words from a gazetteer: ``kind`` 'code' for region codes, 'name' for name words."""
    regions = places.select(F.lower("state").alias("code"), F.lower("state_name").alias("name")).distinct()
    codes = regions.where(F.col("code").isNotNull()).select(F.col("code").alias("word"), F.lit("code").alias("kind"))
    names = (regions.select(F.explode(name_pieces(F.col("name"))).alias("word"))
             .select("word", F.lit("name").alias("kind")))
    return codes.unionByName(names).distinct()


def person_lexicon(original_posts: DataFrame) -> DataFrame:
    """Distinct words of the governor names found on original posts."""
    names = original_posts.where(F.col("governor").isNotNull()).select("governor").distinct()
    return names.select(F.explode(name_pieces(F.col("governor"))).alias("word")).distinct()


def entity_lexicon(places: DataFrame, original_posts: DataFrame) -> DataFrame:
    """Place and person words with their kind ('code', 'name' or 'person')."""
    people = person_lexicon(original_posts).select("word", F.lit("person").alias("kind"))
    return place_lexicon(places).unionByName(people).distinct()


def exclusion_words(stop_words: DataFrame, places: DataFrame | None = None,
                    original_posts: DataFrame | None = None) -> DataFrame:
    """The distinct listed words to exclude: stop words, plus entity words when given."""
    parts = [stop_words.select("word")]
    if places is not None:
        parts.append(place_lexicon(places).select("word"))
    if original_posts is not None:
        parts.append(person_lexicon(original_posts).select("word"))
    return reduce(DataFrame.unionByName, parts).where(F.col("word").isNotNull()).distinct()


def lexicon_bound(stop_words: DataFrame, places: DataFrame | None = None,
                  roster: DataFrame | None = None) -> int:
    """An upper bound on the size of :func:`exclusion_words`, from the dimension tables.

    The person words are drawn from the roster's names, so the bound needs
    only the small stop-word, gazetteer and roster tables, never the posts.
    """
    bound = stop_words.count()
    if places is not None:
        bound += place_lexicon(places).count()
    if roster is not None:
        bound += roster.select(F.explode(name_pieces(F.col("governor")))).count()
    return bound


def listed_side(lexicon: DataFrame, bound: int | None) -> DataFrame:
    """The lexicon as a join side: broadcast when its proven bound is small."""
    side = lexicon.select(F.col("word").alias("__lex"))
    if bound is None:
        return checked_broadcast(side)
    return F.broadcast(side) if bound <= MAX_BROADCAST_ROWS else side


def keep_term(col) -> F.Column:
    """True when a single word passes the pattern rules (digits, links)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.rlike(EXCLUDED_TERM_PATTERN)


def exclude_words(counts: DataFrame, lexicon: DataFrame, word: str = "word", bound: int | None = None) -> DataFrame:
    """Drop rows whose ``word`` breaks a pattern rule or is listed in ``lexicon``.

    ``bound`` is a proven upper bound on the lexicon size (see
    :func:`lexicon_bound`); without one the lexicon is counted.
    """
    listed = listed_side(lexicon, bound)
    kept = counts.where(keep_term(word))
    return kept.join(listed, kept[word] == listed["__lex"], "left_anti")


def exclude_bigrams(counts: DataFrame, lexicon: DataFrame, word1: str = "word1", word2: str = "word2",
                    bound: int | None = None) -> DataFrame:
    """Drop bigram rows where either word breaks a rule or is listed."""
    return drop_listed_pairs(counts.where(keep_term(word1) & keep_term(word2)), lexicon, word1, word2, bound)


def drop_listed_pairs(pairs: DataFrame, lexicon: DataFrame, word1: str = "word1", word2: str = "word2",
                      bound: int | None = None) -> DataFrame:
    """Drop rows where either word is listed; cheap enough for every occurrence of a pair."""
    listed = listed_side(lexicon, bound)
    kept = pairs.join(listed, pairs[word1] == listed["__lex"], "left_anti")
    return kept.join(listed, kept[word2] == listed["__lex"], "left_anti")
