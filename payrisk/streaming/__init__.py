"""Structured Streaming jobs.

Every job reads its table as a file stream and processes micro-batches with
``foreachBatch``.  Output of batch *b* is written to partition ``batch=b`` with
overwrite, so a batch replayed after a failure replaces its own output instead
of duplicating it; progress lives in the stream's checkpoint folder.  Final
tables are the union of all batch partitions (or the latest version of a
versioned table).
"""
