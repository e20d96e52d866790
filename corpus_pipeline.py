"""From raw documents to token ids: the stages of corpus preparation.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last keep the columns of ``docs``. :func:`run` writes each result to the shared
checkpoint folder and reads it back, so a lost executor repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.benchmarks import drop_contaminated
from termlens.llm.lines import drop_shared_lines
from termlens.llm.near_duplicates import keep_one_of_each
from termlens.llm.tokens import MULTILINGUAL_RANKS, encode_texts
from termlens.llm.toxicity import drop_toxic, fit_severity
from termlens.session import work_path
from termlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model does not reject."""
    return drop_toxic(docs, fit_severity(docs, read_table(spark, folder, "labels")))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier document holds."""
    return drop_shared_lines(docs).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    return encode_texts(docs.select("doc_id", "text"), path).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_shared_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
