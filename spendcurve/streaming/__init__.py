"""Structured Streaming jobs that incrementally update tables as rows or files arrive.

Each ``maintain_...`` function takes any streaming DataFrame and a directory for its checkpoints and
tables, and starts the query. Without an ``interval``, it processes all available data and stops.
When restarted with the same directory, it resumes from its checkpoint with exactly-once semantics.
No job uses a watermark, because campaign rows must be counted however late they arrive.

The functions that take a data directory replay a stored table through one of these jobs.
"""
