"""Structured Streaming forms of the status ingest and the occupancy measures.

Each job reads landed files incrementally, keeps its progress and state in a
checkpoint folder, and writes to a file sink through Spark's exactly-once
commit log, so a stopped job restarts where it left off without losing or
repeating rows.  ``trigger(availableNow=True)`` processes what has landed and
stops; a long-running deployment uses a processing-time trigger instead.
"""
