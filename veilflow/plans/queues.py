"""Jobs over landed queue messages: decoding, filters, counts and the monitor.

The streaming jobs read the landed messages as a file stream (one source
per queue where the job merges queues), run until what has landed is read,
and return what they wrote.  The landed files are only read, never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.operators import messages as ms
from veilflow.session import new_run_dir, table_path
from veilflow.sources.queues import queue_streams, read_queue_backlog as backlog_stream
from veilflow.sources.tables import read_table
from veilflow.streaming.batches import run_available
from veilflow.streaming.monitor import (
    BatchArchive,
    MessagesOnce,
    QueuePreview,
    QueueMonitor,
    SlidingCounts,
    shown_messages,
)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_messages")


def queue_names(spark: SparkSession, tables_dir: str) -> list[str | None]:
    """Names of the queues that have landed messages (a handful); None if some messages have no name."""
    rows = messages(spark, tables_dir).select("queue_name").distinct().collect()
    return sorted((r["queue_name"] for r in rows), key=lambda name: (name is None, name))


def decode_binary_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as text; bytes messages decoded as ISO-8859-1."""
    return ms.decode_binary_messages(messages(spark, tables_dir))


def filter_messages(spark: SparkSession, tables_dir: str, keyword: str = "Transfer") -> DataFrame:
    """Messages whose text contains ``keyword``, case-sensitive."""
    return ms.filter_messages(messages(spark, tables_dir), keyword)


def keyword_message_count(spark: SparkSession, tables_dir: str, keyword: str = "Transfer") -> DataFrame:
    """Per landed batch, the messages whose text contains ``keyword``."""
    return ms.keyword_message_count(messages(spark, tables_dir), keyword)


def count_token(spark: SparkSession, tables_dir: str, token: str = "Type") -> DataFrame:
    """Text messages with the number of space-separated pieces equal to ``token``."""
    return ms.count_token(messages(spark, tables_dir), token)


def _per_queue(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return queue_streams(spark, table_path(tables_dir, "queue_messages"),
                         queue_names(spark, tables_dir))


def _sink_parquet(stream: DataFrame, out: str) -> DataFrame:
    """Write a stream to parquet until the sources are read; read it back."""
    query = (stream.writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{out}/data")


def union_streams(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each queue read as its own stream, merged with duplicates kept."""
    out = out_dir or new_run_dir(spark, "union-streams")
    merged = ms.union_streams(*_per_queue(spark, tables_dir))
    return _sink_parquet(merged, out)


def read_queue_backlog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The landed backlog read once as a stream: id, queue, arrival time, body."""
    out = out_dir or new_run_dir(spark, "queue-backlog")
    stream = backlog_stream(spark, table_path(tables_dir, "queue_messages"))
    return _sink_parquet(stream.select("msg_id", "queue_name", "arrival_ts", "body"), out)


def queue_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  token: str = "Type", show_rows: int | None = None) -> DataFrame:
    """Merge the queues and show every message with its ``token`` count."""
    out = out_dir or new_run_dir(spark, "queue-monitor")
    merged = ms.union_streams(*_per_queue(spark, tables_dir))
    run_available(merged, QueueMonitor(out, token, show_rows), f"{out}/_checkpoint")
    return shown_messages(spark, out)


def queue_preview(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  n: int = 10, show: bool = False) -> DataFrame:
    """The first ``n`` text messages of each landed batch."""
    out = out_dir or new_run_dir(spark, "queue-preview")
    preview = QueuePreview(out, n, show)
    stream = backlog_stream(spark, table_path(tables_dir, "queue_messages"))
    run_available(stream, preview, f"{out}/_checkpoint")
    return preview.preview(spark)


def _sliding(spark: SparkSession, tables_dir: str, keyword: str | None, out_dir: str | None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "sliding-count")
    counts = SlidingCounts(out, keyword)
    stream = backlog_stream(spark, table_path(tables_dir, "queue_messages"))
    run_available(stream, counts, f"{out}/_checkpoint")
    return counts.totals(spark)


def sliding_message_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages per 60-second window, a window starting every 3 seconds."""
    return _sliding(spark, tables_dir, None, out_dir)


def sliding_keyword_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          keyword: str = "Transfer") -> DataFrame:
    """Messages containing ``keyword`` per 60-second window every 3 seconds."""
    return _sliding(spark, tables_dir, keyword, out_dir)


def queue_messages_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each queue message once, from its earliest arrival; a rerun on the same ``out_dir`` reads only what is new."""
    out = out_dir or new_run_dir(spark, "messages-once")
    once = MessagesOnce(out)
    run_available(backlog_stream(spark, table_path(tables_dir, "queue_messages")), once, f"{out}/_checkpoint")
    return once.delivered(spark)


def message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of messages each queue carries, how often and since when."""
    return ms.message_patterns(read_table(spark, tables_dir, "queue_messages"))


def archive_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save each landed batch's message text to a folder of its own; read it back."""
    out = out_dir or new_run_dir(spark, "archive")
    archive = BatchArchive(f"{out}/batches")
    stream = backlog_stream(spark, table_path(tables_dir, "queue_messages"))
    run_available(stream, archive, f"{out}/_checkpoint")
    return archive.read_back(spark)
