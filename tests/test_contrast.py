"""Laws of the contrast measures on made-up counts and posts."""
import datetime as dt

import pytest

from termlens.plans.contrast import engagement, log_odds, trends

DAY = dt.date(2020, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_trends_count_calendar_days(spark):
    rows = [(day(0), "a", 3), (day(0), "b", 1), (day(7), "a", 2), (day(8), "a", 1), (day(8), "c", 1), (day(20), "a", 5)]
    got = {(r.day, r.word): r[3:] for r in trends(spark.createDataFrame(rows, "day date, word string, n long")).collect()}
    assert got == {
        (day(0), "a"): (0.75, None, None), (day(0), "b"): (0.25, None, None),
        (day(7), "a"): (1.0, 0.75, 1 / 0.75),
        (day(8), "a"): (0.5, 1.0, 0.5), (day(8), "c"): (0.5, 0.0, None),  # day 0 is eight days back
        (day(20), "a"): (1.0, None, None)}


def test_two_groups_have_opposite_scores(spark):
    rows = [("x", "a", 30), ("y", "a", 5), ("x", "b", 4), ("y", "c", 40), ("y", "b", 4)]
    got = {(r.party, r.word): r for r in log_odds(spark.createDataFrame(rows, "party string, word string, n long")).collect()}
    assert len(got) == 6 and got["x", "c"].n == 0 and got["x", "a"].z > 0
    assert all(got["x", w].z == pytest.approx(-got["y", w].z) for w in "abc")


def test_one_group_with_one_word_has_no_odds(spark):
    (row,) = log_odds(spark.createDataFrame([("x", "a", 3)], "party string, word string, n long")).collect()
    assert row.log_odds is None and row.z is None


def test_engagement_ignores_how_popular_an_account_is(spark):
    def lifts(factor):
        posts = [("big", 10 * factor, 0, "tax tax plan"), ("big", 30 * factor, 0, "school"), ("big", 20 * factor, 0, ""), ("big", None, 1, "plan"),
                 ("small", 1, 1, "school"), ("small", 2, 4, "plan"), ("silent", 0, 0, "plan")]
        df = spark.createDataFrame(posts, "screen_name string, retweet_count long, favorite_count long, text string")
        stop = spark.createDataFrame([("the",)], "word string")
        return {r.word: (r.posts, r.accounts, round(r.lift, 9)) for r in engagement(df, stop).collect()}
    assert lifts(1) == lifts(100) == {"tax": (1, 1, 0.5), "plan": (2, 2, 1.0), "school": (2, 2, 1.0)}
