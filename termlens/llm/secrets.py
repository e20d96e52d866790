"""Secret scan: credentials in texts, told from copied examples by who else publishes them.

Patterns find candidates. Whether one is a live secret shows only across the
corpus: the key of a tutorial or a test suite turns up with many owners, a
leaked one with the owner that leaked it. So each value is hashed and counted
by distinct owners and repositories.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.joins import checked_broadcast
from termlens.session import saved_table
from termlens.sources.tables import read_table

# Always reported: pattern, the group that holds the value, and its least length.
BASE_RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
# Reported only if no more than a few owners hold the value.
OWNED_RULES = {
    # Tokens that services mark with a prefix.
    "key": (re.compile(r"\b(?:gh[oprsu]_|github_pat_|glpat-|npm_|hf_|[rs]k_live_|xox[abprs]-|AIza|SG\.)[A-Za-z0-9_.-]{16,}", re.ASCII), 0, 20),
    # Signed JSON tokens: three parts, of which the first two are encoded objects.
    "signed": (re.compile(r"\beyJ[A-Za-z0-9_-]{5,}\.eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]{10,}", re.ASCII), 0, 30),
    "private": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END", re.ASCII), 0, 60),
    # The password in scheme://user:password@host.
    "login": (re.compile(r"[a-z]://[^\s:/@]{1,80}:([^\s:/@]{6,200})@", re.ASCII), 1, 6),
    "random": (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 0, 20),
}
KINDS = [*BASE_RULES, *OWNED_RULES]


def looks_random(value: str) -> bool:
    """Whether capitals, small letters and digits are mixed as in a generated key."""
    kinds = (str.isupper, str.islower, str.isdigit)
    if not all(any(map(kind, value)) for kind in kinds):
        return False
    spread = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return spread >= 3.5 and turns >= 4


def candidates(text: str) -> list[tuple[int, int, int, bytes]]:
    """``kind, start, end, value hash`` of each find, by start and kind; kinds are numbered as in ``KINDS``.

    What overlaps an earlier find of another rule counts once, except that the
    base rules stand for themselves.
    """
    found = []
    for kind, (pattern, group, least) in enumerate([*BASE_RULES.values(), *OWNED_RULES.values()]):
        earlier = [f[1:3] for f in found]
        for m in pattern.finditer(text):
            value, (start, end) = m[group], m.span()
            if len(value) < least or kind >= len(BASE_RULES) and any(start < e and s < end for s, e in earlier):
                continue
            if KINDS[kind] != "random" or looks_random(value):
                found.append((kind, start, end, hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).digest()))
    return sorted(found, key=lambda f: (f[1], f[0]))


CANDIDATES = "array<struct<kind: int, start: int, end: int, value: binary>>"


def all_candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("kind", "start", "end", "value"), f)) for f in candidates(t or "")] for t in texts])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repo_col: str | None = None, max_owners: int = 1, max_repos: int = 10) -> DataFrame:
    """``id_col`` and ``secrets``, one row per row of ``docs``.

    ``secrets`` lists, by start, the ``kind``, ``start`` and ``end`` (in code
    points) of each find and whether it is ``owned``: its value is found with at
    most ``max_owners`` owners and in at most ``max_repos`` repositories.
    Finds of the base rules are always listed, others only if owned.

    Without ``repo_col`` each document is a repository of its own. Documents
    without an owner count as one owner's. Repeated rows are one place. A null or
    empty text has no finds. Texts are read whole.
    """
    found = saved_table(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.col(repo_col or id_col).cast("string").alias("repo"),
        F.pandas_udf(all_candidates, CANDIDATES)(F.col(text_col)).alias("found"))
        .withColumn("row", F.monotonically_increasing_id()))
    finds = found.select("row", "owner", "repo", F.explode("found").alias("find"))
    copied = (finds.groupBy(F.col("find.value").alias("value"))
              .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repo").alias("repos"))
              .where((F.col("owners") > max_owners) | (F.col("repos") > max_repos)).select("value", F.lit(True).alias("copied")))
    # A value that many texts hold is on the large side of this join, whose hot partitions Spark splits.
    judged = (finds.select("row", "find.*").join(checked_broadcast(saved_table(copied)), "value", "left")
              .withColumn("owned", F.col("copied").isNull()).where(F.col("owned") | (F.col("kind") < len(BASE_RULES)))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owned"))).alias("finds")))
    kind_names = F.array(*[F.lit(k) for k in KINDS])
    secrets = F.transform("finds", lambda f: F.struct(
        F.get(kind_names, f["kind"]).alias("kind"), f["start"].alias("start"), f["end"].alias("end"), f["owned"].alias("owned")))
    empty = F.array().cast("array<struct<kind: string, start: int, end: int, owned: boolean>>")
    return found.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce(secrets, empty).alias("secrets"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, and how many of them are their owner's alone."""
    found = find_secrets(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_RULES],
        F.sha2(listed(of_kind(*BASE_RULES)).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["owned"])).cast("long").alias("n_owned"))
