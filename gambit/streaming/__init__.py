"""Structured Streaming jobs that keep Bronze, Silver and reports current as data arrives.

Every job reads a file stream with a declared schema and applies each
micro-batch with ``foreachBatch``. Batch effects are idempotent (months are
replaced, never appended twice; report deltas are stored per batch id), so
the at-least-once replay of a batch after a restart neither loses nor repeats
anything. Progress lives in the query's checkpoint folder.
"""

#: Input of one micro-batch. Each batch looks up the months merged before, so many small ones would read and send them again and again.
BATCH_BYTES = 1 << 30
