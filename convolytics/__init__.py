"""Conversation analytics for AI agents on Apache Spark.

The library turns raw tracking logs (event envelopes, attached files, model token
deltas, feedback and edits) into validated tables, and offers DataFrame operators
to search conversations, assemble transcripts, apply bulk edits, catalogue
attachments and compute dashboard metrics.  Every operator takes and returns
Spark DataFrames covering many conversations at once.
"""

__version__ = "0.1.0"
