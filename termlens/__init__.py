"""termlens: comparative text analytics on Spark.

Given a table of posts and a roster of their authors, termlens finds the words
and two-word phrases that each author or group uses most, and those that set
them apart from the rest (TF-IDF, where a group's posts form one document).

Layout:
  sources/    reading and writing tables (Parquet, CSV, typed checkpoints)
  functions/  Column-level helpers (tokenizer, time parsing, labels, patterns)
  operators/  DataFrame -> DataFrame building blocks (dedup, enrichment,
              lexicons, term counts, TF-IDF, ranking, audits, sketches, graphs)
  plans/      end-to-end jobs that read a folder of tables and return results
  streaming/  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's Python functions by value, so that Python
    workers run pandas UDFs without termlens installed on the executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
