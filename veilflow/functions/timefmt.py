"""Timestamp rendering that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_text(ts: Column, pattern: str) -> Column:
    """Render an instant as UTC wall-clock text with a datetime pattern."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def jdbc_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC, as JDBC prints timestamps.

    The fraction shows the milliseconds with trailing zeros removed but at
    least one digit kept: ``.0``, ``.5``, ``.12``, ``.123``.
    """
    text = utc_text(ts, "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(text, "0{1,2}$", "")


def log_time_text(ts: Column) -> Column:
    """``MM-dd-yyyy HH:mm:ss`` in UTC, the batch log's time format."""
    return utc_text(ts, "MM-dd-yyyy HH:mm:ss")
