"""End-to-end jobs. Each public job takes a SparkSession and the folder
holding the Parquet tables (``posts``, ``officials``, ``places``,
``stop_words``) and returns a DataFrame."""
