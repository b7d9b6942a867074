"""Running a per-batch computation over a stream, restartably."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def skip_empty_batches(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so a batch without rows writes nothing at all."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        handler(batch, epoch_id)
    return run


def process_batches(stream: DataFrame, handler: BatchHandler, checkpoint: str,
                    interval: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler``.

    With ``interval`` (e.g. ``"1 second"``) batches are cut every interval;
    without it the query reads what is available now and stops.  The
    checkpoint holds the source position, so a restart on the same checkpoint
    carries on where the last committed batch ended and replays an unfinished
    one with the same id.  Where the source's rows carry no ``batch_id``, as
    those of a live topic, the micro-batch's id is added under that name.
    """
    def numbered(batch: DataFrame, epoch_id: int) -> None:
        if "batch_id" not in batch.columns:
            batch = batch.withColumn("batch_id", F.lit(epoch_id).cast("long"))
        handler(batch, epoch_id)

    writer = (stream.writeStream.foreachBatch(numbered)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_available(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process everything the sources hold now, then return."""
    query = process_batches(stream, handler, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def resume_stream(start: Callable[[], StreamingQuery], max_restarts: int = 3) -> None:
    """Run a query to its end, restarting it on its checkpoint after a failure.

    ``start`` must start the query on the same checkpoint each time.
    """
    for attempt in range(max_restarts + 1):
        query = start()
        try:
            query.awaitTermination()
            if query.exception() is None:
                return
        except Exception:
            if attempt == max_restarts:
                raise
    raise RuntimeError("stream failed after restarts")
