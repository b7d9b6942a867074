"""Writing rows to an external store table through Spark's data source API."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilflow.sources.tables import path_exists
from veilflow.streaming.batches import process_batches


def write_store_table(df: DataFrame, fmt: str, options: dict[str, str], mode: str = "append") -> None:
    """Write ``df`` to a store table in ``append`` or ``overwrite`` mode."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    df.write.format(fmt).options(**options).mode(mode).save()


class StoreBatchWriter:
    """``foreachBatch`` handler that writes each micro-batch to a store table once.

    A table of files (``options`` hold its ``path``) gets a partition column
    ``stream_batch`` that names the stream and micro-batch, and a replayed
    micro-batch replaces its own partition; such a table is written by streams
    alone.  Other stores get a marker per written micro-batch under
    ``ledger``, and a replayed micro-batch whose marker exists is skipped.
    There the marker follows the write, so a failure between the two repeats
    that one batch, unless the store has keys and upserts.
    """

    def __init__(self, fmt: str, options: dict[str, str], ledger: str):
        self.fmt = fmt
        self.options = options
        self.ledger = ledger.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if "path" in self.options:
            stream = hashlib.md5(self.ledger.encode()).hexdigest()[:12]
            (batch.withColumn("stream_batch", F.lit(f"{stream}-{epoch_id}")).write.format(self.fmt)
             .options(**self.options, partitionOverwriteMode="dynamic").partitionBy("stream_batch")
             .mode("overwrite").save())
            return
        marker = f"{self.ledger}/epoch={epoch_id}"
        if path_exists(batch.sparkSession, f"{marker}/_SUCCESS"):
            return
        write_store_table(batch, self.fmt, self.options, "append")
        batch.sparkSession.createDataFrame([(epoch_id,)], "epoch long").write.mode("overwrite").parquet(marker)


def write_store_stream(stream: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
                       interval: str | None = None):
    """Append a stream's micro-batches to a store table, each batch once."""
    writer = StoreBatchWriter(fmt, options, f"{checkpoint.rstrip('/')}/_store_batches")
    columns = stream.columns  # a batch number that the runner adds isn't for the store
    return process_batches(stream, lambda batch, epoch_id: writer(batch.select(*columns), epoch_id), checkpoint, interval)
