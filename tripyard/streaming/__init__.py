"""Structured Streaming jobs that update tables incrementally as files arrive.

Each call processes the data that has arrived since its checkpoint and returns, so it can be
scheduled at any frequency. No job sets a watermark: event times can be decades off and redelivered
trips arrive months late, yet no row may be dropped. Per-trip state is therefore stored in tables
partitioned by month, where it can grow without bound, rather than in executor memory.
"""
