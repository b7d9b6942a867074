"""Operators that turn crawled pages and raw documents into language-model training data."""
