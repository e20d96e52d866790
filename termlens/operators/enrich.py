"""Enrichment of posts with the governor roster, and the author label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions.labels import author_label, party_letter
from termlens.functions.times import parse_created_at, trim_space, utc_day
from termlens.operators.joins import checked_broadcast

ROSTER_COLUMNS = ["governor", "date_assumed_office", "party_affiliation"]


def enrich_with_roster(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Left-join posts to the roster on ``abbreviation = state_abbrev``, exactly.

    A post matched by k roster rows yields k rows; an unmatched post keeps
    one row with null roster columns. The roster's governor, party and
    office date replace the post's own; ``office_title`` is dropped; the
    speaker label ``Name (ST-P)`` and the party letter are added and
    ``created_at`` is parsed to a UTC timestamp.
    """
    r = roster.select(
        F.col("state_abbrev").alias("__abbrev"),
        *[(F.col(c) if c in roster.columns else F.lit(None).cast("string")).alias(f"__r_{c}")
          for c in ROSTER_COLUMNS],
    )
    joined = posts.join(checked_broadcast(r), posts["abbreviation"] == F.col("__abbrev"), "left")
    letter = party_letter(F.col("__r_party_affiliation"))
    passthrough = [c for c in posts.columns
                   if c not in ("party_affiliation", "date_assumed_office", "office_title")]
    cols = []
    for c in passthrough:
        if c == "created_at":
            cols.append(parse_created_at(F.col("created_at")).alias("created_at"))
        else:
            cols.append(F.col(c))
    return joined.select(
        author_label(F.col("__r_governor"), F.col("abbreviation"), letter).alias("speaker"),
        *cols,
        F.col("__r_governor").alias("governor"),
        F.col("__r_date_assumed_office").alias("date_assumed_office"),
        F.col("__r_party_affiliation").alias("party_affiliation"),
        letter.alias("party_abbrev"),
    )


def region_code(code: Column) -> Column:
    """A region code without surrounding white space, in capitals."""
    return F.upper(trim_space(code))


def office_start(date: Column) -> Column:
    """The day of a ``YYYY-MM-DD`` or ``M/D/YYYY`` date; null for anything else."""
    written = trim_space(date)
    return (F.when(written.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(written, "yyyy-MM-dd"))
            .when(written.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(written, "M/d/yyyy")))


def enrich_with_officeholder(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Like :func:`enrich_with_roster`, but each post gets one roster row: the governor in office on its day.

    Region codes match however they are padded or capitalised. A post's day is
    that of its creation, or of its capture if that is unknown. Of several
    governors who took office by then, the last one counts; one without a
    readable date took office before all others. Of equal dates, the first by
    governor, party and date counts.
    """
    order = ["governor", "party_affiliation", "date_assumed_office"]
    details = [c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name).alias(name))]
    start = F.coalesce(F.unix_date(office_start(F.col("date_assumed_office"))), F.lit(-(2 ** 31) + 1))
    holders = (roster.select(region_code(F.col("state_abbrev")).alias("__code"), F.struct((-start).alias("minus_start"), *details).alias("row"))
               .where(F.col("__code").isNotNull()).groupBy("__code").agg(F.sort_array(F.collect_list("row")).alias("__rows")))
    day = F.unix_date(utc_day(F.coalesce(parse_created_at("created_at"), F.col("collected_at"))))
    chosen = (posts.withColumns({"abbreviation": region_code(F.col("abbreviation")), "__day": day})
              .join(checked_broadcast(holders), F.col("abbreviation") == F.col("__code"), "left")
              .withColumn("__holder", F.get(F.filter("__rows", lambda r: -r["minus_start"] <= F.col("__day")), 0)))
    letter = party_letter(F.col("__holder.party_affiliation"))
    kept = [c for c in posts.columns if c not in ("party_affiliation", "date_assumed_office", "office_title")]
    return chosen.select(
        author_label(F.col("__holder.governor"), "abbreviation", letter).alias("speaker"),
        *[parse_created_at(c).alias(c) if c == "created_at" else F.col(c) for c in kept],
        *[F.col(f"__holder.{c}").alias(c) for c in ROSTER_COLUMNS], letter.alias("party_abbrev"))


def roster_speakers(roster: DataFrame) -> DataFrame:
    """The roster reduced to one row per distinct speaker label of a code.

    Joining posts to it gives each (post, speaker) once even where two
    roster rows would print the same label.
    """
    return (roster.withColumn("__letter", party_letter("party_affiliation"))
            .dropDuplicates(["state_abbrev", "governor", "__letter"])
            .drop("__letter"))
