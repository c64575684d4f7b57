"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function starts a query over a file source (a folder or a glob of
new files) and returns the running ``StreamingQuery``.  Progress is kept in the
checkpoint folder, so a stopped query restarts where it left off: file sinks commit
each micro-batch exactly once, and stateful steps (deduplication, windows,
sessions) keep their state in the checkpoint.  The ``run_*`` helpers drain all
available input once (``availableNow``) and return the output as a batch
DataFrame.
"""
