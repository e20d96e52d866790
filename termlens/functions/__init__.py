"""Column helpers built from Spark's own expressions."""

from termlens.functions.text import (
    EXCLUDED_TERM_PATTERN, name_pieces, split_bigram, unite_bigram, word_tokens,
)
from termlens.functions.times import parse_created_at
from termlens.functions.labels import author_label, party_letter

__all__ = [
    "EXCLUDED_TERM_PATTERN", "name_pieces", "split_bigram", "unite_bigram", "word_tokens",
    "parse_created_at", "author_label", "party_letter",
]
