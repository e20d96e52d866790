"""Structured Streaming versions of the ingest and counting jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch with ``foreachBatch`` into a keyed change log (one folder per
batch id, written whole or not at all and kept if the batch is replayed, so a
restart neither loses nor doubles rows). Readers compact the log by key: the latest
capture of a post, or the sum of signed count changes.
"""
