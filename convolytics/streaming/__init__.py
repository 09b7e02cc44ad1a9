"""Structured Streaming versions of ingest and the live metrics.

Streams read files as they arrive (``readStream``) and keep progress in a checkpoint,
so a restarted query resumes without loss or duplicates.
"""
