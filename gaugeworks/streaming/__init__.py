"""Structured Streaming jobs: event-time buckets, detection and alert throttling.

Whatever the order and size of the batches, a stream's tables equal those of one batch over
the same rows.
"""
