"""Histories of changing rows: runs of equal captures become versions with the period in which they held.

A version also keeps when each of its captures was made. So when an export
comes late, its rows can be fitted in between: a version is split where the late
capture differs, and two are merged where it closes the gap between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.operators.joins import checked_broadcast, matching_rows
from termlens.session import materialize
from termlens.sources.outputs import read_if_written, write_once

# After so many exports, one writes all histories anew, and readers skip what lies before it.
WHOLE_EVERY = 16


def versions(captures: DataFrame, key: str = "post_id", order: tuple[str, str] = ("collected_at", "snapshot")) -> DataFrame:
    """``key, version, valid_from, valid_to, captures``, the other columns as captured, and ``seen``.

    Captures of a key are ordered by ``order``. A version is a longest run of
    them that agree in all other columns, null being equal to null. It holds
    from its first capture to that of the next version. Repeated rows are one
    capture. ``seen`` lists the ``order`` values of the version's captures.
    """
    others = [c for c in captures.columns if c not in (key, *order)]
    by_time = Window.partitionBy(key).orderBy(*order, *others)
    values = F.struct(*others)
    # Dealt by key first, so that rows move only once.
    runs = (captures.repartition(key).distinct()
            .withColumn("starts", F.when(values.eqNullSafe(F.lag(values).over(by_time)), 0).otherwise(1))
            .withColumn("version", F.sum("starts").over(by_time).cast("int")))
    grouped = runs.groupBy(key, "version").agg(
        F.min(order[0]).alias("valid_from"), F.count("*").alias("captures"), F.first(values).alias("row"),
        F.sort_array(F.collect_list(F.struct(*order))).alias("seen"))
    return grouped.select(
        key, "version", "valid_from", F.lead("valid_from").over(Window.partitionBy(key).orderBy("version")).alias("valid_to"),
        "captures", "row.*", "seen")


def captures_of(history: DataFrame) -> DataFrame:
    """The distinct captures that a history was made from."""
    return history.drop("version", "valid_from", "valid_to", "captures").withColumn("seen", F.explode("seen")).select("*", "seen.*").drop("seen")


def _steps(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """What was written since all histories were last written anew; None before the first export."""
    steps = read_if_written(spark, f"{state_dir}/history")
    if steps is None:
        return None
    whole = steps.where("whole = 1").agg(F.max("step")).first()[0] or 0
    return steps.where(F.col("step") >= whole)


def _newest(steps: DataFrame, key: str) -> DataFrame:
    """The newest history of each key. Only rows of keys that were written more than once are looked up."""
    renewed = materialize(steps.groupBy(key).agg(F.min("step").alias("first"), F.max("step").alias("last"))
                          .where("first < last").drop("first"))
    return (steps.join(checked_broadcast(renewed), key, "left").where("last IS NULL OR step = last")
            .drop("last", "step", "whole", "export"))


def read_history(spark: SparkSession, state_dir: str, key: str = "post_id") -> DataFrame | None:
    """The history table kept in ``state_dir``; None before the first export."""
    steps = _steps(spark, state_dir)
    return None if steps is None else _newest(steps, key)


def applied_exports(spark: SparkSession, state_dir: str) -> dict[str, int]:
    """The exports that the history in ``state_dir`` contains, with the step that each was."""
    steps = read_if_written(spark, f"{state_dir}/history")
    rows = [] if steps is None else steps.select("export", "step").distinct().collect()
    return {str(r.export): r.step for r in rows}


def add_export(rows: DataFrame, export: str, state_dir: str, key: str = "post_id", done: dict[str, int] | None = None) -> None:
    """Fit the rows of one export into the history kept in ``state_dir``.

    Only the histories of posts that the export holds are computed and
    written, as one step that appears whole or not at all. Exports may come in
    any order, and one that is already in changes nothing. ``done`` are the
    :func:`applied_exports`, if they are known already; the new one joins them.
    """
    spark = rows.sparkSession
    done = applied_exports(spark, state_dir) if done is None else done
    if export in done:
        return
    step, captures, steps = max(done.values(), default=0) + 1, rows, _steps(spark, state_dir)
    whole = step % WHOLE_EVERY == 0
    if steps is not None:
        captures = rows.unionByName(captures_of(_newest(steps if whole else matching_rows(steps, rows, key), key)))
    out = versions(captures).withColumns({"whole": F.lit(int(whole)), "export": F.lit(export)})
    write_once(spark, f"{state_dir}/history/step={step}", out.write.partitionBy("whole").parquet)
    done[export] = step
