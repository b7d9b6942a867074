"""Queue messages landed as files, read as one stream per queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.schemas import QUEUE_MESSAGE
from veilflow.sources.tables import read_table_stream


def read_queue_backlog(spark: SparkSession, path: str, queue_name: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed messages of one queue (or of all) as a stream.

    The files are only read: nothing is moved, archived or deleted, so the
    backlog stays in place.  Run the query with ``availableNow`` to read what
    has landed and stop.
    """
    stream = read_table_stream(spark, path, QUEUE_MESSAGE, max_files_per_trigger)
    if queue_name is not None:
        stream = stream.where(F.col("queue_name") == queue_name)
    return stream


def queue_streams(spark: SparkSession, path: str, queue_names: list[str | None],
                  max_files_per_trigger: int | None = None) -> list[DataFrame]:
    """One stream per queue, each with its own source in the query; None stands for messages without a queue name."""
    return [read_queue_backlog(spark, path, name, max_files_per_trigger) if name is not None
            else read_queue_backlog(spark, path, None, max_files_per_trigger).where("queue_name is null")
            for name in queue_names]
