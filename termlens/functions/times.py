"""Creation-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes after trimming: 'YYYY-MM-DD HH:MM:SS' (UTC),
# 'YYYY-MM-DDTHH:MM:SSZ' (UTC) and 'YYYY-MM-DDTHH:MM:SS+hh:mm' / '-hh:mm'.
CREATED_AT_SHAPE = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2}))$"


def trim_space(col: Column) -> Column:
    """Remove surrounding white space (tabs and new lines too, unlike ``trim``)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_created_at(value: Column | str) -> Column:
    """Parse raw creation-time text to a UTC timestamp; anything else is null.

    Zone-less values are read as UTC whatever the session time zone, and
    impossible calendar values (February 30, all-zero dates) give null.
    """
    col = F.col(value) if isinstance(value, str) else value
    s = trim_space(col)
    with_zone = F.when(s.contains(" "), F.concat(F.regexp_replace(s, " ", "T"), F.lit("Z"))).otherwise(s)
    return F.when(s.rlike(CREATED_AT_SHAPE), F.try_to_timestamp(with_zone))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (UTC) that starts the ISO week of a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)
