"""Readers: stored tables, text and CSV files, topic and queue streams."""
