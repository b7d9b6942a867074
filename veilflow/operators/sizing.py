"""Broadcasting a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows of ``df``, so it stops early
    on a large input.  Beyond the bound the plain frame is returned and Spark
    plans a shuffle join, which adaptive execution can still split when a key
    is skewed.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
