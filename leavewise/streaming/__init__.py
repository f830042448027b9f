"""Structured Streaming jobs over arriving leave records and uploaded files.

Sources are file streams; sinks are written from ``foreachBatch`` keyed by
the micro-batch id, so a batch replayed after a failure rewrites the same
output instead of adding it twice, and the checkpoint location lets a stopped
query resume where it left off.
"""
