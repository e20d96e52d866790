"""Words in contrast: against the week before, against other parties, against an account's usual
reactions, and in the posts that they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.functions.times import parse_created_at, utc_day
from termlens.operators.enrich import enrich_with_roster, roster_speakers
from termlens.operators.joins import checked_broadcast
from termlens.operators.lexicons import exclude_words, exclusion_words, lexicon_bound
from termlens.operators.tokens import explode_words, tokenize_posts
from termlens.plans import analysis as A
from termlens.plans.author import author_corpus
from termlens.plans.inputs import (
    ANALYSIS_COLUMNS, CURRENT_POSTS_SQL, ENRICHED_POSTS_SQL, EXCLUDED_TERM_SQL, TOKENS_SQL, current_posts, enriched_posts,
    original_posts, places, roster, stop_words,
)
from termlens.plans.party import clean_word_counts_by_party
from termlens.session import materialize

WEEK = 7


def trends(counts: DataFrame, days_before: int = WEEK) -> DataFrame:
    """``day, word, n, share, base_share, lift`` from each word's count ``n`` per ``day``.

    ``share`` is the word's part of all words of the day, ``base_share`` its
    part of all words of the ``days_before`` calendar days before: 0 for a new
    word, null if those days have no words at all. ``lift`` is share by base
    share, null where that is 0 or null.
    """
    day_number = F.unix_date("day")
    before = Window.partitionBy("word").orderBy(day_number).rangeBetween(-days_before, -1)
    totals = materialize(counts.groupBy("day").agg(F.sum("n").alias("total")))
    # Each day's total counts towards the days after it.
    bases = (totals.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days_before))).alias("day"), "total")
             .groupBy("day").agg(F.sum("total").alias("base_total")))
    shares = (counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(checked_broadcast(totals.join(bases, "day", "left")), "day")
              .withColumns({"share": F.col("n") / F.col("total"), "base_share": F.col("earlier") / F.col("base_total")}))
    return shares.select("day", "word", "n", "share", "base_share", F.try_divide("share", "base_share").alias("lift"))


def word_trends_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned word per day of creation, over all authors, against the week before."""
    posts = current_posts(spark, folder, ["post_id", "created_at", "text", "retweet_text"])
    dated = (original_posts(posts).select(utc_day(parse_created_at("created_at")).alias("day"), "text")
             .where(F.col("day").isNotNull()))
    counts = explode_words(tokenize_posts(dated), ["day"]).groupBy("day", "word").agg(F.count("*").alias("n"))
    stop = stop_words(spark, folder)
    return trends(materialize(exclude_words(counts, exclusion_words(stop), "word", lexicon_bound(stop))))


def log_odds(counts: DataFrame, group: str = "party", term: str = "word") -> DataFrame:
    """``group, term, n, all_n, log_odds, z`` for every group and every term that any group uses.

    Compares the odds of the term in the group with those in all other groups
    together, with its count over all groups as the prior of both sides. Both
    values are rounded to 9 decimals and null where a group has no other terms.
    There must be so few groups that one row can list them.
    """
    sums = counts.groupBy(group).agg(F.sum("n").alias("size"))
    listed = sums.agg(F.collect_list(F.struct(group, "size")).alias("groups"), F.sum("size").alias("everything"))
    terms = counts.groupBy(term).agg(
        F.map_from_entries(F.collect_list(F.struct(group, "n"))).alias("used"), F.sum("n").alias("all_n"))
    rows = (terms.join(F.broadcast(listed)).select(term, "used", "all_n", "everything", F.explode("groups").alias("of"))
            .select(F.col(f"of.{group}").alias(group), term, F.coalesce(F.try_element_at("used", F.col(f"of.{group}")), F.lit(0)).alias("n"),
                    "all_n", F.col("of.size").alias("size"), "everything"))
    here, there = F.col("n") + F.col("all_n"), 2 * F.col("all_n") - F.col("n")
    odds = lambda some, size: F.try_divide(some.cast("double"), size + F.col("everything") - some)
    ratio = F.log(odds(here, F.col("size"))) - F.log(odds(there, F.col("everything") - F.col("size")))
    return rows.withColumn("ratio", ratio).select(
        group, term, "n", "all_n", F.round("ratio", 9).alias("log_odds"),
        F.round(F.col("ratio") / F.sqrt(1 / here + 1 / there), 9).alias("z"))


def party_word_log_odds(spark: SparkSession, folder: str) -> DataFrame:
    """How much each party favours each cleaned word over the other parties."""
    counts = clean_word_counts_by_party(spark, folder).where(F.col(A.GROUP).isNotNull())
    return log_odds(materialize(counts.select(F.col(A.GROUP).alias("party"), "word", "n")))


def engagement(posts: DataFrame, lexicon: DataFrame, bound: int | None = None) -> DataFrame:
    """``word, posts, accounts, lift`` from posts with ``screen_name``, ``text``, ``retweet_count`` and ``favorite_count``.

    ``lift`` is the mean, over the posts with the word, of the post's reactions
    by the mean reactions of its account. Posts without a count and accounts
    without any reaction are left out.
    """
    rated = (posts.withColumn("reaction", F.col("retweet_count") + F.col("favorite_count")).where(F.col("reaction").isNotNull())
             .select("screen_name", "reaction", "text"))
    usual = rated.groupBy("screen_name").agg(F.avg("reaction").alias("usual")).where(F.col("usual") > 0)
    relative = rated.join(checked_broadcast(materialize(usual)), "screen_name").withColumn("relative", F.col("reaction") / F.col("usual"))
    tokens = tokenize_posts(relative, keep=["screen_name", "relative"]).withColumn("tokens", F.array_distinct("tokens"))
    # First by account, so that a word that one account always uses is not sent row by row.
    by_account = (explode_words(tokens, ["screen_name", "relative"]).groupBy("word", "screen_name")
                  .agg(F.count("*").alias("posts"), F.sum("relative").alias("relative")))
    by_word = by_account.groupBy("word").agg(F.sum("posts").alias("posts"), F.count("*").alias("accounts"),
                                             (F.sum("relative") / F.sum("posts")).alias("lift"))
    return exclude_words(by_word, lexicon, "word", bound).select("word", "posts", "accounts", "lift")


def engagement_by_word(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned words by how the reactions to their posts compare with their accounts' usual ones."""
    posts = current_posts(spark, folder, ["screen_name", "text", "retweet_text", "retweet_count", "favorite_count"])
    stop, gazetteer, officials = stop_words(spark, folder), places(spark, folder), roster(spark, folder)
    authors = original_posts(enriched_posts(spark, folder, ["retweet_text"]))
    return engagement(original_posts(posts), exclusion_words(stop, gazetteer, authors), lexicon_bound(stop, gazetteer, officials))


def language_shift(counts: DataFrame) -> DataFrame:
    """``speaker, day, shift, words_before, words_after, risen_word`` from each word's count ``n`` per speaker and day.

    A speaker's words are cut in two at a day. ``shift`` is the entropy of all
    of them less the mean entropy of both parts, weighted by their sizes. The day
    with the greatest shift is taken, of equal ones the first; ``risen_word`` is
    the word whose share grew most. Values are compared rounded to 9 decimals.
    Speakers with words on one day only have no row.
    """
    # A part's entropy is ln(size) - sum(c ln c) / size over its words' counts c. On a day, only
    # the words said then change their term of that sum, so the sums of all days come from running totals.
    by_day = Window.partitionBy(A.GROUP, "word").orderBy("day")
    term = lambda c: F.when(c > 0, c * F.log(F.greatest(c, F.lit(1)))).otherwise(0.0)
    said, all_said = F.col("until") - F.col("n"), F.sum("n").over(Window.partitionBy(A.GROUP, "word"))
    changes = (counts.withColumns({"until": F.sum("n").over(by_day), "all_said": all_said})
               .select(A.GROUP, "day", "n", (term(F.col("until")) - term(said)).alias("gained"),
                       (term(F.col("all_said") - said) - term(F.col("all_said") - F.col("until"))).alias("lost"))
               .groupBy(A.GROUP, "day").agg(*[F.sum(c).alias(c) for c in ("n", "gained", "lost")]))
    # From here on there is one row for each speaker and day.
    earlier = Window.partitionBy(A.GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(A.GROUP).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(A.GROUP)
    b, a, size = F.col("words_before"), F.col("words_after"), F.col("words_before") + F.col("words_after")
    entropy_sum = lambda n, terms: n * F.log(n) - terms  # the entropy times the size
    shift = (entropy_sum(size, F.col("all_terms")) - entropy_sum(b, F.col("terms_before")) - entropy_sum(a, F.col("terms_after"))) / size
    days = (changes.select(A.GROUP, "day", F.sum("n").over(earlier).alias("words_before"), F.sum("n").over(later).alias("words_after"),
                           F.sum("gained").over(earlier).alias("terms_before"), F.sum("lost").over(later).alias("terms_after"),
                           F.sum("gained").over(whole).alias("all_terms"))
            .where("words_before > 0").withColumn("shift", F.round(shift, 9)))
    first = F.row_number().over(Window.partitionBy(A.GROUP).orderBy(F.desc("shift"), "day"))
    chosen = materialize(days.withColumn("at", first).where("at = 1").select(A.GROUP, F.col("day").alias("turn"), "shift", "words_before", "words_after"))
    before, after = (F.sum(F.when(side, F.col("n")).otherwise(0)) for side in (F.col("day") < F.col("turn"), F.col("day") >= F.col("turn")))
    rises = (counts.join(checked_broadcast(chosen), A.GROUP).groupBy(A.GROUP, "turn", "shift", "words_before", "words_after", "word")
             .agg(before.alias("b"), after.alias("a")).withColumn("rise", F.round(F.col("a") / F.col("words_after") - F.col("b") / F.col("words_before"), 9)))
    most = F.row_number().over(Window.partitionBy(A.GROUP).orderBy(F.desc("rise"), "word"))
    return (rises.withColumn("place", most).where("place = 1")
            .select(A.GROUP, F.col("turn").alias("day"), "shift", "words_before", "words_after", F.col("word").alias("risen_word")))


def author_language_shift(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each author's cleaned words changed most, and the word that rose most then."""
    officials, stop, gazetteer = roster(spark, folder), stop_words(spark, folder), places(spark, folder)
    posts = original_posts(enrich_with_roster(current_posts(spark, folder, [*ANALYSIS_COLUMNS, "created_at"]), roster_speakers(officials)))
    dated = posts.select(A.GROUP, utc_day("created_at").alias("day"), "text").where(F.col("day").isNotNull())
    counts = explode_words(tokenize_posts(dated), [A.GROUP, "day"]).groupBy(A.GROUP, "day", "word").agg(F.count("*").alias("n"))
    lexicon = exclusion_words(stop, gazetteer, posts)
    return language_shift(materialize(exclude_words(counts, lexicon, "word", lexicon_bound(stop, gazetteer, officials))))


def party_likeness(words: DataFrame) -> DataFrame:
    """``speaker, party, words, score``: how much each speaker's words are those of each party.

    ``words`` has one row for each word of a post and its ``n``, with the
    distinct ``speakers`` and ``parties`` that the post belongs to. A speaker's
    own posts do not count for a party. A word's score for a party is its share
    of the party's words by the sum of these shares over the parties; ``score``
    is its mean over the speaker's words that some party uses. There must be so
    few parties that one row can list them.
    """
    per = lambda *keys: words.withColumns({k: F.explode(c) for k, c in (("speaker", "speakers"), ("party", "parties")) if k in keys})
    listed = lambda rows, *keys: rows.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("party", "n"))).alias("of"))
    total = F.sum("n").alias("n")
    own, used = per("speaker").groupBy(A.GROUP, "word").agg(total), per("party").groupBy("party", "word").agg(total)
    shared = materialize(per("speaker", "party").groupBy(A.GROUP, "party", "word").agg(total))
    used = materialize(used)
    sizes = used.groupBy("party").agg(total).agg(F.collect_list(F.struct("party", "n")).alias("parties"))
    joined = (own.join(listed(used, "word").withColumnRenamed("of", "used"), "word")
              .join(listed(shared, A.GROUP, "word").withColumnRenamed("of", "shared"), [A.GROUP, "word"], "left")
              .join(checked_broadcast(listed(shared.groupBy(A.GROUP, "party").agg(total), A.GROUP).withColumnRenamed("of", "own_size")), A.GROUP, "left")
              .join(F.broadcast(sizes)))
    among = lambda held, party: F.coalesce(F.try_element_at(F.col(held), party), F.lit(0))
    shares = F.transform(F.filter("parties", lambda p: p["n"] > among("own_size", p["party"])), lambda p: F.struct(
        p["party"].alias("party"), ((among("used", p["party"]) - among("shared", p["party"])) / (p["n"] - among("own_size", p["party"]))).alias("share")))
    rated = (joined.select(A.GROUP, "n", shares.alias("shares"))
             .withColumn("all", F.aggregate("shares", F.lit(0.0), lambda s, x: s + x["share"])).where("all > 0")
             .select(A.GROUP, "n", "all", F.explode("shares").alias("at")))
    return rated.groupBy(A.GROUP, F.col("at.party").alias("party")).agg(
        F.sum("n").alias("words"), (F.sum(F.col("n") * F.col("at.share") / F.col("all")) / F.sum("n")).alias("score"))


def author_party_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Which party's language each author's posts resemble, also where the author's own party is unknown."""
    officials, stop, gazetteer = roster(spark, folder), stop_words(spark, folder), places(spark, folder)
    posts = original_posts(enriched_posts(spark, folder, ANALYSIS_COLUMNS))
    belongs = posts.groupBy("post_id").agg(F.collect_set(A.GROUP).alias("speakers"), F.collect_set("party_affiliation").alias("parties"))
    texts = tokenize_posts(original_posts(current_posts(spark, folder, ["text", "retweet_text"])), keep=["post_id"])
    # Posts of the same speakers and parties are counted together.
    counts = (explode_words(texts.join(belongs, "post_id"), ["speakers", "parties"])
              .withColumns({c: F.sort_array(c) for c in ("speakers", "parties")})
              .groupBy("speakers", "parties", "word").agg(F.count("*").alias("n")))
    lexicon = exclusion_words(stop, gazetteer, posts)
    return party_likeness(materialize(exclude_words(counts, lexicon, "word", lexicon_bound(stop, gazetteer, officials))))


def companions(posts: DataFrame, k: int = 10) -> DataFrame:
    """``word, companion, place, posts, strength``: the ``k`` words that each word most markedly shares posts with.

    ``posts`` has the distinct ``terms`` of each post. Companions share more
    posts than chance would have it; ``strength`` is the log-likelihood ratio
    of that, rounded to 4 decimals. Ties go to more shared posts, then by word.
    """
    posts = posts.where(F.size("terms") > 0)
    totals = posts.agg(F.count("*").cast("double").alias("all_posts"))
    held = materialize(posts.select(F.explode("terms").alias("word")).groupBy("word").agg(F.count("*").alias("n")))
    # Exploded in two steps, so that the pairs of a very long post are never held at once.
    pairs = (posts.select(F.explode("terms").alias("a"), "terms").select("a", F.explode("terms").alias("b")).where("a < b")
             .groupBy("a", "b").agg(F.count("*").alias("both")))
    of = lambda word: checked_broadcast(held.select(F.col("word").alias(word), F.col("n").alias(f"n_{word}")))
    counted = (pairs.join(of("a"), "a").join(of("b"), "b").join(F.broadcast(totals))
               .where(F.col("both") * F.col("all_posts") > F.col("n_a") * F.col("n_b")))
    n, a, b, both = (F.col(c).cast("double") for c in ("all_posts", "n_a", "n_b", "both"))
    cell = lambda seen, row, column: F.when(seen > 0, seen * F.log(F.greatest(seen, F.lit(1.0)) * n / (row * column))).otherwise(0.0)
    ratio = 2 * (cell(both, a, b) + cell(a - both, a, n - b) + cell(b - both, n - a, b) + cell(n - a - b + both, n - a, n - b))
    sides = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("companion")),
                              F.struct(F.col("b").alias("word"), F.col("a").alias("companion"))))
    rows = counted.select(sides.alias("of"), F.col("both").alias("posts"), F.round(ratio, 4).alias("strength")).select("of.*", "posts", "strength")
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("strength"), F.desc("posts"), "companion"))
    return rows.withColumn("place", place).where(F.col("place") <= k).select("word", "companion", "place", "posts", "strength")


def words_used_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that each cleaned word most markedly keeps company with in original posts."""
    stop = stop_words(spark, folder)
    posts = tokenize_posts(original_posts(current_posts(spark, folder, ["text", "retweet_text"])), keep=["post_id"])
    words = explode_words(posts.withColumn("tokens", F.array_distinct("tokens")), ["post_id"])
    kept = exclude_words(words, exclusion_words(stop), "word", lexicon_bound(stop))
    return companions(materialize(kept.groupBy("post_id").agg(F.collect_list("word").alias("terms"))))


def report_word_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinctive word of each author with the author's most liked original post that uses it.

    Of equally liked posts the first by id is taken; a missing count is the lowest.
    """
    report = materialize(A.tfidf_report(A.clean_word_counts(author_corpus(spark, folder)), "word").select(A.GROUP, "word", "tf_idf"))
    listed = report.groupBy(A.GROUP).agg(F.collect_list("word").alias("listed"))
    columns = [*ANALYSIS_COLUMNS, "created_at", "favorite_count"]
    posts = original_posts(enrich_with_roster(current_posts(spark, folder, columns), roster_speakers(roster(spark, folder))))
    # Only the words of the report leave a post's word list, and no text is sent along.
    uses = (tokenize_posts(posts, keep=[A.GROUP, "post_id", "favorite_count"]).join(checked_broadcast(listed), A.GROUP)
            .select(A.GROUP, "post_id", "favorite_count", F.explode(F.array_intersect("tokens", "listed")).alias("word")))
    chosen = (uses.groupBy(A.GROUP, "word")
              .agg(F.count_distinct("post_id").alias("posts"),
                   F.max(F.struct("favorite_count", (-F.col("post_id")).alias("minus_id"))).alias("best"))
              .withColumn("post_id", -F.col("best.minus_id")))
    found = materialize(report.join(chosen, [A.GROUP, "word"]))
    return (posts.select(A.GROUP, "post_id", "created_at", "favorite_count", "text").join(checked_broadcast(found), [A.GROUP, "post_id"])
            .select(A.GROUP, "word", "tf_idf", "posts", "post_id", "created_at", "favorite_count", "text"))


# ---- reference SQL (DuckDB) ---------------------------------------------------

WORD_TRENDS_BY_DAY_SQL = "WITH " + ENRICHED_POSTS_SQL + """,
tok AS (SELECT CAST(created_at AS DATE) AS day, unnest(""" + TOKENS_SQL.format(c="text") + """) AS word
        FROM (SELECT DISTINCT post_id, created_at, text FROM originals) WHERE created_at IS NOT NULL),
counts AS (SELECT day, word, count(*) AS n FROM tok
           WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word") + """ AND word NOT IN (SELECT word FROM stop_words) GROUP BY day, word),
totals AS (SELECT day, sum(n) AS total FROM counts GROUP BY day),
bases AS (SELECT d.day, (SELECT sum(t.total) FROM totals t WHERE t.day BETWEEN d.day - 7 AND d.day - 1) AS base FROM totals d),
words AS (SELECT c.*, coalesce(sum(n) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                                           AND INTERVAL 1 DAY PRECEDING), 0) AS earlier FROM counts c)
SELECT day, word, n, n / total AS share, earlier / base AS base_share, (n / total) / nullif(earlier / base, 0) AS lift
FROM words JOIN totals USING (day) JOIN bases USING (day)"""

PARTY_WORD_LOG_ODDS_SQL = A.PARTY_TERMS_SQL + """,
c AS (SELECT speaker AS party, word, n FROM clean_words WHERE speaker IS NOT NULL),
sized AS (
  SELECT p.party, w.word, coalesce(c.n, 0) AS n, w.all_n, p.size, t.everything
  FROM (SELECT party, sum(n) AS size FROM c GROUP BY party) p
  CROSS JOIN (SELECT word, sum(n) AS all_n FROM c GROUP BY word) w
  CROSS JOIN (SELECT sum(n) AS everything FROM c) t LEFT JOIN c ON c.party = p.party AND c.word = w.word),
odds AS (SELECT *, ln((n + all_n) / nullif(size + everything - n - all_n, 0))
                 - ln((2 * all_n - n) / nullif(2 * everything - size - 2 * all_n + n, 0)) AS ratio FROM sized)
SELECT party, word, CAST(n AS BIGINT) AS n, CAST(all_n AS BIGINT) AS all_n, round(ratio, 9) AS log_odds,
       round(ratio / sqrt(1 / (n + all_n) + 1 / (2 * all_n - n)), 9) AS z FROM odds"""

AUTHOR_LANGUAGE_SHIFT_SQL = A.AUTHOR_TERMS_SQL + """,
said AS (SELECT speaker, CAST(created_at AS DATE) AS day, unnest(""" + TOKENS_SQL.format(c="text") + """) AS word
         FROM (SELECT DISTINCT speaker, post_id, created_at, text FROM originals WHERE created_at IS NOT NULL)),
kept AS (SELECT speaker, day, word, count(*) AS n FROM said
         WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word") + """ AND word NOT IN (SELECT word FROM lexicon) GROUP BY ALL),
cut AS (SELECT d.speaker, d.day, k.word, sum(k.n) AS c, coalesce(sum(k.n) FILTER (k.day < d.day), 0) AS cb, coalesce(sum(k.n) FILTER (k.day >= d.day), 0) AS ca
        FROM (SELECT DISTINCT speaker, day FROM kept) d JOIN kept k USING (speaker) GROUP BY ALL),
shares AS (SELECT *, sum(c) OVER w AS t, sum(cb) OVER w AS b, sum(ca) OVER w AS a FROM cut WINDOW w AS (PARTITION BY speaker, day)),
shifts AS (SELECT speaker, day, any_value(b) AS b, any_value(a) AS a, round(
             -sum(c / t * ln(c / t)) + any_value(b / t) * sum(CASE WHEN cb > 0 THEN cb / b * ln(cb / b) ELSE 0 END)
             + any_value(a / t) * sum(CASE WHEN ca > 0 THEN ca / a * ln(ca / a) ELSE 0 END), 9) AS shift
           FROM shares WHERE b > 0 GROUP BY speaker, day
           QUALIFY row_number() OVER (PARTITION BY speaker ORDER BY shift DESC, day) = 1)
SELECT speaker, day, shift, CAST(s.b AS BIGINT) AS words_before, CAST(s.a AS BIGINT) AS words_after, word AS risen_word
FROM shifts s JOIN shares h USING (speaker, day)
QUALIFY row_number() OVER (PARTITION BY speaker ORDER BY round(ca / h.a - cb / h.b, 9) DESC, word) = 1"""

AUTHOR_PARTY_LIKENESS_SQL = A.AUTHOR_TERMS_SQL + """,
said AS (SELECT post_id, unnest(""" + TOKENS_SQL.format(c="text") + """) AS word FROM (SELECT DISTINCT post_id, text FROM originals)),
kept AS (SELECT post_id, word, count(*) AS n FROM said
         WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word") + """ AND word NOT IN (SELECT word FROM lexicon) GROUP BY ALL),
speakers AS (SELECT DISTINCT speaker, post_id FROM originals),
parties AS (SELECT DISTINCT party_affiliation AS party, post_id FROM originals WHERE party_affiliation IS NOT NULL),
others AS (SELECT s.speaker, p.party, k.word, sum(k.n) AS n
           FROM (SELECT DISTINCT speaker FROM speakers) s CROSS JOIN parties p JOIN kept k USING (post_id)
           WHERE NOT EXISTS (SELECT 1 FROM speakers x WHERE x.speaker = s.speaker AND x.post_id = p.post_id) GROUP BY ALL),
shares AS (SELECT speaker, party, word, n / sum(n) OVER (PARTITION BY speaker, party) AS share FROM others),
own AS (SELECT speaker, word, sum(n) AS n FROM speakers JOIN kept USING (post_id) GROUP BY ALL),
used AS (SELECT o.speaker, o.word, o.n, sum(h.share) AS all_shares FROM own o JOIN shares h USING (speaker, word) GROUP BY ALL)
SELECT u.speaker, p.party, CAST(sum(u.n) AS BIGINT) AS words, sum(u.n * coalesce(h.share, 0) / u.all_shares) / sum(u.n) AS score
FROM used u JOIN (SELECT DISTINCT speaker, party FROM others) p USING (speaker)
  LEFT JOIN shares h ON h.speaker = u.speaker AND h.party = p.party AND h.word = u.word
GROUP BY u.speaker, p.party"""

WORDS_USED_TOGETHER_SQL = "WITH " + CURRENT_POSTS_SQL + """,
said AS (SELECT DISTINCT post_id, unnest(""" + TOKENS_SQL.format(c="text") + """) AS word FROM current_posts WHERE retweet_text IS NULL),
kept AS (SELECT * FROM said WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word") + """ AND word NOT IN (SELECT word FROM stop_words)),
sizes AS (SELECT word, count(*)::DOUBLE AS n FROM kept GROUP BY word),
pairs AS (SELECT x.word, y.word AS companion, count(*)::DOUBLE AS o FROM kept x JOIN kept y ON x.post_id = y.post_id AND x.word <> y.word GROUP BY ALL),
cells AS (SELECT p.word, companion, o, a.n AS a, b.n AS b, (SELECT count(DISTINCT post_id) FROM kept)::DOUBLE AS n
          FROM pairs p JOIN sizes a ON a.word = p.word JOIN sizes b ON b.word = p.companion),
scored AS (SELECT word, companion, o, round(2 * (o * ln(o * n / (a * b))
    + CASE WHEN a > o THEN (a - o) * ln((a - o) * n / (a * (n - b))) ELSE 0 END + CASE WHEN b > o THEN (b - o) * ln((b - o) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) * n / ((n - a) * (n - b))) ELSE 0 END), 4) AS strength
  FROM cells WHERE o * n > a * b)
SELECT word, companion, CAST(row_number() OVER best AS INTEGER) AS place, CAST(o AS BIGINT) AS posts, strength FROM scored
WINDOW best AS (PARTITION BY word ORDER BY strength DESC, o DESC, companion) QUALIFY place <= 10"""

ENGAGEMENT_BY_WORD_SQL = A.AUTHOR_TERMS_SQL + """,
rated AS (SELECT post_id, screen_name, text, retweet_count + favorite_count AS reaction FROM current_posts
          WHERE retweet_text IS NULL AND retweet_count + favorite_count IS NOT NULL),
relative AS (SELECT post_id, screen_name, text, reaction / nullif(avg(reaction) OVER (PARTITION BY screen_name), 0) AS r FROM rated),
used AS (SELECT DISTINCT post_id, screen_name, r, unnest(""" + TOKENS_SQL.format(c="text") + """) AS word FROM relative WHERE r IS NOT NULL)
SELECT word, count(*) AS posts, count(DISTINCT screen_name) AS accounts, avg(r) AS lift FROM used
WHERE NOT """ + EXCLUDED_TERM_SQL.format(c="word") + """ AND word NOT IN (SELECT word FROM lexicon) GROUP BY word"""

REPORT_WORD_EXAMPLES_SQL = "WITH report AS (" + A.TFIDF_WORDS_BY_AUTHOR_SQL + "), " + ENRICHED_POSTS_SQL + """,
uses AS (SELECT DISTINCT speaker, post_id, created_at, favorite_count, text, unnest(""" + TOKENS_SQL.format(c="text") + """) AS word FROM originals)
SELECT speaker, word, r.tf_idf, count(*) OVER (PARTITION BY speaker, word) AS posts, post_id, created_at, favorite_count, text
FROM report r JOIN uses u USING (speaker, word)
QUALIFY row_number() OVER (PARTITION BY speaker, word ORDER BY favorite_count DESC NULLS LAST, post_id) = 1"""
