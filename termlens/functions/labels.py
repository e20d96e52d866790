"""Author labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def party_letter(party: Column | str) -> Column:
    """First character of the party name (null stays null)."""
    col = F.col(party) if isinstance(party, str) else party
    return F.substring(col, 1, 1)


def author_label(governor: Column | str, abbreviation: Column | str, letter: Column | str) -> Column:
    """``Name (ST-P)``, each missing part written ``NA``, nothing trimmed."""
    def na(c):
        return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("NA"))
    return F.concat(na(governor), F.lit(" ("), na(abbreviation), F.lit("-"), na(letter), F.lit(")"))
