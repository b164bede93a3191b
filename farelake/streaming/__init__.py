"""Incremental jobs on Structured Streaming.

Each job reads its input as a file stream and applies every micro-batch
with ``foreachBatch`` as an idempotent upsert into stored tables: rows are
keyed, already stored keys are skipped, and derived tables are rebuilt only
for the partitions a batch touches.  A replayed batch or a restart from the
checkpoint therefore leaves the stored tables as a single run would.
"""
