"""Structured Streaming jobs built on ``foreachBatch``."""
