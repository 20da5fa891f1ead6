"""Structured Streaming jobs that upsert arriving data into stored tables."""
