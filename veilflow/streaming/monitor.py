"""The queue monitor and the other per-batch jobs over landed queue messages.

Every handler writes its micro-batch's result into a folder keyed by the
micro-batch id and replaces that folder when the micro-batch is replayed, so
a restart on the same checkpoint never shows a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.functions.text import from_one_line, one_line
from veilflow.operators.messages import (
    first_deliveries,
    monitor_rows,
    ranked_text_messages,
    sliding_keyword_count,
    sliding_message_count,
    union_streams,
    with_text,
)
from veilflow.sinks.versioned_text import read_lines, write_folder_files
from veilflow.sources.tables import read_written
from veilflow.streaming.batches import process_batches

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
SHOWN = "msg_id long, queue_name string, batch_id long, text string, token_count int, epoch long"


def _write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    (df.withColumn("epoch", F.lit(epoch_id).cast("long"))
     .write.mode("overwrite").options(**DYNAMIC).partitionBy("epoch").parquet(folder))


class QueueMonitor:
    """Shows each message with its ``token`` count and records what was shown.

    The table of shown messages is the display.  ``show_rows`` also prints
    that many rows of each micro-batch, untruncated, on the Spark driver's
    console (None prints nothing).
    """

    def __init__(self, out_dir: str, token: str = "Type", show_rows: int | None = None):
        self.out = out_dir.rstrip("/")
        self.token = token
        self.show_rows = show_rows

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = monitor_rows(batch, self.token)
        if self.show_rows:
            rows.show(self.show_rows, truncate=False)
        _write_epoch(rows, f"{self.out}/shown", epoch_id)


class QueuePreview:
    """Keeps the first ``n`` text messages of each landed batch.

    Each micro-batch keeps its own top ``n`` per batch; ``preview`` ranks
    those candidates again, which gives the exact top ``n`` even when a batch
    arrives over several micro-batches.  ``show`` also prints every landed
    batch's rows, untruncated.
    """

    def __init__(self, out_dir: str, n: int = 10, show: bool = False):
        self.out = out_dir.rstrip("/")
        self.n = n
        self.show = show

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        candidates = ranked_text_messages(batch, self.n)
        if self.show:
            for row in candidates.orderBy("batch_id", "rank").toLocalIterator():  # a partition at a time
                print(row["batch_id"], row["rank"], row["msg_id"], row["body"], sep="\t")
        _write_epoch(candidates, f"{self.out}/preview", epoch_id)

    def preview(self, spark: SparkSession) -> DataFrame:
        candidates = read_written(spark, f"{self.out}/preview", "batch_id long, arrival_ts timestamp, msg_id long, "
                                                                "body string, rank int, epoch long")
        order = Window.partitionBy("batch_id").orderBy("arrival_ts", "msg_id", "epoch", "rank")
        ranked = candidates.withColumn("r", F.row_number().over(order)).where(F.col("r") <= self.n)
        return ranked.select("batch_id", F.col("r").cast("int").alias("rank"), "msg_id", "body")


class SlidingCounts:
    """Partial sliding-window counts per micro-batch; ``totals`` merges them.

    No state is kept between micro-batches and no message is dropped for
    being late: a late message adds to its windows' partial counts.
    """

    def __init__(self, out_dir: str, keyword: str | None = None, size: str = "60 seconds",
                 slide: str = "3 seconds"):
        self.out = out_dir.rstrip("/")
        self.keyword = keyword
        self.size = size
        self.slide = slide

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if self.keyword is None:
            counts = sliding_message_count(batch, self.size, self.slide)
        else:
            counts = sliding_keyword_count(batch, self.keyword, self.size, self.slide)
        _write_epoch(counts, f"{self.out}/windows", epoch_id)

    def totals(self, spark: SparkSession) -> DataFrame:
        parts = read_written(spark, f"{self.out}/windows",
                             "window_start timestamp, window_end timestamp, n long, epoch long")
        return (parts.groupBy("window_start", "window_end")
                .agg(F.sum("n").cast("long").alias("n")))


class MessagesOnce:
    """Delivers each queue message once, although a restarted browse stores messages again.

    Each micro-batch keeps its earliest row per message, and ``delivered``
    merges them, so repeats may come in any order and however late, and no
    state grows in the stream.
    """

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(first_deliveries(with_text(batch)), f"{self.out}/first", epoch_id)

    def delivered(self, spark: SparkSession) -> DataFrame:
        return first_deliveries(read_written(spark, f"{self.out}/first", "queue_name string, msg_id long, "
                                                                         "arrival_ts timestamp, text string, epoch long"))


class BatchArchive:
    """Saves each landed batch's raw message text under a folder of its own, a line for each message.

    Line breaks within a message are escaped (see ``one_line``) and come back
    when the archive is read.
    Folders are ``batch_id=N``, with files ``epoch-M-part-K.txt`` for each
    micro-batch M that brought rows of the batch; a replayed micro-batch
    replaces only its own files.  They have no folders of their own, as making
    one takes about as long as writing a few lines.  A part is written by one task
    while it has at most ``rows_per_file`` rows; a larger one is split into
    slices of about that size, written by separate tasks into the same
    folder, so a hot batch never lands on one task.  ``rows_per_file`` must
    stay the same when a run restarts on its checkpoint.

    Batches are many and mostly small, so ``_index/`` lists where their lines
    are, which spares readers a search through all folders.
    """

    def __init__(self, out_dir: str, rows_per_file: int = 1_000_000):
        self.out = out_dir.rstrip("/")
        self.rows_per_file = rows_per_file

    def named_lines(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """The micro-batch's messages as lines, each with the name of its file."""
        rows = with_text(batch).select("batch_id", "msg_id", one_line(F.coalesce("text", F.lit(""))).alias("line"))
        rows = rows.where(F.col("batch_id").isNotNull())
        # Only batches too large for one file are counted out: at most one for
        # each ``rows_per_file`` messages, so they are safe to broadcast.
        large = (rows.groupBy("batch_id").count().where(F.col("count") > self.rows_per_file)
                 .select("batch_id", F.ceil(F.col("count") / self.rows_per_file).cast("int").alias("slices")))
        part = F.pmod(F.xxhash64("msg_id", "line"), F.coalesce("slices", F.lit(1)))
        name = F.format_string(f"batch_id=%d/epoch-{epoch_id}-part-%05d.txt", "batch_id", part)
        return rows.join(F.broadcast(large), "batch_id", "left").select("batch_id", name.alias("name"), "line")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        # The task count is fixed rather than left to adaptive coalescing:
        # the cost here is one file per batch, so folders are spread over all
        # tasks even when the rows themselves are few.
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lines = self.named_lines(batch, epoch_id)
        _write_epoch(write_folder_files(lines, self.out, tasks), f"{self.out}/_index/places", epoch_id)

    def read_back(self, spark: SparkSession) -> DataFrame:
        places = read_written(spark, f"{self.out}/_index/places",
                              "batch_id long, path string, start long, size long, epoch long").drop("epoch")
        return read_lines(places).select("batch_id", from_one_line(F.col("line")).alias("text"))


def queue_monitor(streams: list[DataFrame], out_dir: str, checkpoint: str | None = None,
                  token: str = "Type", interval: str | None = None, show_rows: int | None = None):
    """Merge queue streams and start the monitor over them."""
    handler = QueueMonitor(out_dir, token, show_rows)
    return process_batches(union_streams(*streams), handler,
                           checkpoint or f"{out_dir.rstrip('/')}/_checkpoint", interval)


def shown_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the monitor has shown: msg_id, queue_name, batch_id, text, token_count."""
    return read_written(spark, f"{out_dir.rstrip('/')}/shown", SHOWN).select(
        "msg_id", "queue_name", "batch_id", "text", "token_count")


def preview_batches(stream: DataFrame, n: int = 10, checkpoint: str | None = None):
    """Print the first ``n`` rows of each micro-batch, untruncated, on the console."""
    writer = (stream.writeStream.format("console").option("numRows", str(n))
              .option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
