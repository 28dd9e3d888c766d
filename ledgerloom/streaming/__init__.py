"""Structured Streaming jobs that update stored tables incrementally. Late data is never dropped.

Every batch handler is idempotent, so replaying a micro-batch after a restart causes no data loss or duplicates.
"""
