"""Structured Streaming jobs.

Each ``start_*`` function takes a :class:`~gaugemill.streaming.run.StreamRun`, the streaming
records and its output locations, starts its queries and returns without blocking.
"""
