"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and output locations and
returns started queries; each keeps its state and progress in its own
checkpoint folder, so a restart resumes where it stopped. Sinks are either
Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writes to a new folder per batch and attempt; a batch replayed after a failure
adds identical rows that the ``read_*`` functions, which merge these tables on
read, remove. Nothing is overwritten or deleted.
"""
