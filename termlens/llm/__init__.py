"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a thin
job of ``(spark, folder)`` that applies it to a table of that folder.
Operators read only the columns they name, so further columns of any name do
no harm.
"""
