"""Version histories against a brute-force one, with exports applied in any order."""
import datetime as dt
import random

import pytest

from termlens.operators import history as H

DAY = dt.datetime(2020, 3, 16)
SCHEMA = "post_id long, snapshot string, collected_at timestamp, text string, likes long"


def brute_force(rows):
    out, posts = [], {}
    for r in set(rows):
        posts.setdefault(r[0], []).append(r)
    for post, captures in posts.items():
        runs = []
        for r in sorted(captures, key=lambda r: (r[2], r[1])):
            if runs and runs[-1][-1][3:] == r[3:]:
                runs[-1].append(r)
            else:
                runs.append([r])
        for i, run in enumerate(runs):
            until = runs[i + 1][0][2] if i + 1 < len(runs) else None
            out.append((post, i + 1, run[0][2], until, len(run), *run[0][3:]))
    return sorted(out, key=str)


def made_up_rows(days):
    draw = random.Random(4)
    rows = [(post, f"day {d:02}", DAY + dt.timedelta(days=d), draw.choice(["a", "b", None]), draw.choice([1, None]))
            for d in range(days) for post in range(25) if draw.random() < 0.7]
    # Rows may repeat, and two exports may capture a post at the same time.
    return rows + rows[:20] + [(99, "day 00", DAY, "x", 1), (99, "day 01", DAY, "y", 1), (99, "day 02", DAY, "x", 1)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [3, 0, 5, 1, 4, 2], [5, 4, 3, 2, 1, 0]])
def test_exports_in_any_order(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(H, "WHOLE_EVERY", 3)
    rows, state = made_up_rows(6), str(tmp_path)
    for i, day in enumerate(order):
        name = f"day {day:02}"
        export = spark.createDataFrame([r for r in rows if r[1] == name], SCHEMA)
        H.add_export(export, name, state)
        if i == 2:
            H.add_export(export, name, state)  # once more
            known = [r for r in rows if int(r[1][4:]) in order[:3]]
            assert sorted((tuple(r) for r in H.read_history(spark, state).drop("seen").collect()), key=str) == brute_force(known)
    got = sorted((tuple(r) for r in H.read_history(spark, state).drop("seen").collect()), key=str)
    assert got == brute_force(rows) and len(got) > 60
    assert len(H.applied_exports(spark, state)) == 6


def test_captures_come_back(spark):
    rows = made_up_rows(4)
    captures = H.captures_of(H.versions(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, captures.select("post_id", "snapshot", "collected_at", "text", "likes").collect()), key=str) \
        == sorted(set(rows), key=str)


def test_no_captures(spark):
    assert H.versions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_reading_moves_no_rows_of_posts_while_few_are_renewed(spark, tmp_path):
    rows, state = made_up_rows(2), str(tmp_path)
    for day in range(2):
        H.add_export(spark.createDataFrame([r for r in rows if r[1] == f"day {day:02}"], SCHEMA), f"day {day:02}", state)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = H.read_history(spark, state)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
