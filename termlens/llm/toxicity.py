"""Toxicity as graded severity, by cumulative-link ordinal regression.

One weight per text feature is shared by all grades; ordered thresholds cut
the score into grades 0 (clean), 1 (mild) and 2 (severe). A text's severity is
the expected grade. The labels only say toxic or not, so toxic examples are
graded by how many distinct marked features they hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.session import materialize
from termlens.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
# Texts of at least this expected grade count as toxic.
TOXIC_FROM = 0.5


def word_features(word: str) -> list[str]:
    """A word and its first letters, marked with ``*``, which stand for its inflected forms."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


@dataclass
class SeverityModel:
    """Feature weights and rising thresholds; with no features every text has severity 0."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def scorer(self):
        """A function from texts to expected grades."""
        weights = self.weights

        class Marked(dict):
            def __missing__(self, word):
                if len(self) > 500_000:
                    self.clear()
                self[word] = found = [f for f in word_features(word) if f in weights]
                return found

        marked = Marked()

        def severity(text: str | None) -> float:
            present = {f for w in set(LETTERS.findall((text or "").lower())) for f in marked[w]}
            if not present:
                return 0.0
            score = sum(weights[f] for f in sorted(present))
            return float((1 / (1 + np.exp(self.thresholds - score))).sum())

        return severity


def fit_ordinal(row: np.ndarray, feature: np.ndarray, n_features: int, grade: np.ndarray, steps: int = 400,
                penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and two thresholds of the cumulative logit model, by gradient ascent on the log likelihood.

    ``row`` and ``feature`` list which rows hold which features. Clean and
    toxic rows weigh the same in total, however many there are of each.
    """
    share = np.where(grade == 0, 0.5 / max((grade == 0).sum(), 1), 0.5 / max((grade > 0).sum(), 1))
    p = np.zeros(n_features + 2)
    p[-2], p[-1] = 2.0, 0.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, steps + 1):
        low, gap = p[-2], np.exp(p[-1])
        score = np.bincount(row, p[feature], len(grade))
        above0, above1 = 1 / (1 + np.exp(low - score)), 1 / (1 + np.exp(low + gap - score))
        middle = np.maximum(above0 - above1, 1e-7)
        by_score = share * np.select([grade == 0, grade == 1], [-above0, 1 - above0 - above1], 1 - above1)
        by_high = share * np.select([grade == 0, grade == 1], [0, above1 * (1 - above1) / middle], above1 - 1)
        g = np.append(np.bincount(feature, by_score[row], n_features) - penalty * p[:-2], [-by_score.sum(), (by_high * gap).sum()])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p = p + 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return p[:-2], np.array([p[-2], p[-2] + np.exp(p[-1])])


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, min_docs: int = 5) -> SeverityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Takes at most ``max_rows`` labelled rows, chosen by a hash of their id. A
    text is toxic if any of its rows says so. Features are all that occur in
    ``min_docs`` toxic texts and clearly more often there than in clean ones.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                        .where("text IS NOT NULL").groupBy("text").agg(F.max("toxic").alias("toxic")))
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return SeverityModel({}, np.array([0.0, 1.0]))

    @F.pandas_udf("array<string>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: sorted({f for w in set(LETTERS.findall(t.lower())) for f in word_features(w)}))

    bad, good = F.sum("toxic") + 0.5, F.count("*") - F.sum("toxic") + 0.5
    surplus = F.log(bad / totals[1]) - F.log(good / totals[0])
    least = surplus - 2 * F.sqrt(1 / bad + 1 / good)
    chosen = (texts.select("toxic", F.explode(features("text")).alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("n"), least.alias("least")).where((F.col("n") >= min_docs) & (F.col("least") > 2)))
    column = {f: i for i, f in enumerate(sorted(r.feature for r in chosen.select("feature").collect()))}
    if not column:
        return SeverityModel({}, np.array([0.0, 1.0]))

    @F.pandas_udf("array<int>")
    def columns(text: pd.Series) -> pd.Series:
        return text.map(lambda t: sorted({column[f] for w in set(LETTERS.findall(t.lower()))
                                          for f in word_features(w) if f in column}))

    rows = texts.select("toxic", columns("text").alias("at")).toPandas()
    toxic, held = rows["toxic"].to_numpy(), rows["at"].map(len).to_numpy()
    grade = np.where(toxic == 0, 0, 1 + (held > np.median(held[toxic == 1])))
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows)), held), np.concatenate(rows["at"]).astype(int), len(column), grade)
    return SeverityModel({f: float(weights[i]) for f, i in column.items()}, thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected grade, 0 to 2; a null text has grade 0."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.scorer()).astype(float)

    return score(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", severity(F.col("text"), model).alias("severity"))
            .select("doc_id", "severity", F.round("severity").cast("int").alias("grade"),
                    (F.col("severity") >= TOXIC_FROM).alias("toxic")))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without those that count as toxic."""
    return docs.where(severity(F.col("text"), model) < TOXIC_FROM)
