"""Reading and writing tables: Parquet inputs, CSV in and out, typed checkpoints."""

from termlens.sources.tables import POSTS_COLUMNS, POSTS_SCHEMA, read_table
from termlens.sources.csv import read_csv_inferred, read_csv_strings, write_csv
from termlens.sources.checkpoint import read_checkpoint, write_checkpoint

__all__ = [
    "POSTS_COLUMNS", "POSTS_SCHEMA", "read_table",
    "read_csv_inferred", "read_csv_strings", "write_csv",
    "read_checkpoint", "write_checkpoint",
]
