"""Structured Streaming jobs that incrementally update the tables as fetches, pages and results arrive.

Late data is never dropped, so no job uses a watermark. Every sink is idempotent per micro-batch,
so restarting a job from its checkpoint neither loses nor duplicates rows.
"""
