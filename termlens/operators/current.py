"""Current posts: the latest capture of every post across daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_capture(posts: DataFrame, key: str = "post_id", version: str = "collected_at",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows tied on the greatest version are copies, so any of them serves;
    the struct maximum picks one deterministically. This is an aggregate,
    so copies and repeated captures are combined map-side before the
    shuffle on ``key``; a post captured many times never lands whole in
    one task. Applying exports in any order or grouping, or re-applying
    one, gives the same result (max is associative, commutative and
    idempotent).

    ``columns`` limits the carried columns to those a later step needs, so
    the scan and the shuffle read no more than that.
    """
    if columns is not None:
        posts = posts.select(*[c for c in posts.columns if c in {key, version, *columns}])
    others = [c for c in posts.columns if c not in (key, version)]
    packed = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in others])
    best = posts.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(
        *[F.col(key) if c == key else
          F.col("__best.__v").alias(version) if c == version else
          F.col(f"__best.{c}").alias(c)
          for c in posts.columns]
    )
