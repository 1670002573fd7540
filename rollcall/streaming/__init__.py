"""Structured Streaming jobs that incrementally update tables as files arrive.

On restart, Spark replays the micro-batch that was in progress. All jobs in this package write
batches idempotently, so a restart neither loses nor duplicates rows.
"""
