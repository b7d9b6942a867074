"""Queue messages: text, keyword filters, token counts, windows, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilflow.functions.text import decode_latin1
from veilflow.functions.tokens import token_count as token_count_expr


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``text``: the body, or for a bytes message its ISO-8859-1 payload."""
    text = F.when(F.col("body").isNotNull(), F.col("body")).otherwise(decode_latin1(F.col("payload")))
    return messages.withColumn("text", text)


def decode_binary_messages(messages: DataFrame) -> DataFrame:
    """msg_id, batch_id and the text of every message."""
    return with_text(messages).select("msg_id", "batch_id", "text")


def filter_messages(messages: DataFrame, keyword: str = "Transfer") -> DataFrame:
    """Messages whose text contains ``keyword`` (case-sensitive substring)."""
    return (with_text(messages).where(F.col("text").contains(keyword))
            .select("msg_id", "queue_name", "batch_id", "text"))


def keyword_message_count(messages: DataFrame, keyword: str = "Transfer") -> DataFrame:
    """Per batch, how many messages contain ``keyword``; 0 when none do."""
    hit = F.coalesce(F.col("text").contains(keyword), F.lit(False))
    return (with_text(messages).groupBy("batch_id")
            .agg(F.count_if(hit).alias("matches")))


def count_token(messages: DataFrame, token: str = "Type") -> DataFrame:
    """Text messages with how many space-separated pieces equal ``token``."""
    return (messages.where(F.col("body").isNotNull())
            .select("msg_id", "batch_id", "body",
                    token_count_expr(F.col("body"), token).alias("token_count")))


def monitor_rows(messages: DataFrame, token: str = "Type") -> DataFrame:
    """Each message's text with its ``token`` count, as the queue monitor shows it."""
    return (with_text(messages)
            .select("msg_id", "queue_name", "batch_id", "text",
                    F.coalesce(token_count_expr(F.col("text"), token), F.lit(0)).alias("token_count")))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each message (queue_name, msg_id) once, with the ``text`` and time of its earliest arrival.

    A row without a time counts as the latest.  Results over parts of the
    messages can be merged by calling this function on them again.
    """
    arrival = F.struct(F.col("arrival_ts").isNull().alias("undated"), "arrival_ts", "text")
    first = messages.groupBy("queue_name", "msg_id").agg(F.min(arrival).alias("first"))
    return first.select("queue_name", "msg_id", "first.arrival_ts", "first.text")


def message_patterns(messages: DataFrame) -> DataFrame:
    """The kinds of messages in each queue: texts that differ only in their numbers.

    Each run of ASCII digits becomes one ``#``.  Every message counts once,
    as it first arrived; ``example`` is the text of the earliest.
    """
    once = first_deliveries(with_text(messages)).where("text is not null")
    return once.groupBy("queue_name", F.regexp_replace("text", "[0-9]+", "#").alias("pattern")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"), F.min_by("text", F.struct("arrival_ts", "msg_id")).alias("example"))


def union_streams(*frames: DataFrame) -> DataFrame:
    """Merge frames (batch or streaming) by column name, keeping duplicates."""
    if not frames:
        raise ValueError("union_streams needs at least one frame")
    return reduce(DataFrame.unionByName, frames)


def rebalance_stream(df: DataFrame, n: int = 3) -> DataFrame:
    """Spread rows evenly over ``n`` partitions."""
    return df.repartition(n)


def _is_multiple(size: str, slide: str) -> bool:
    """Whether ``size`` (such as ``60 seconds``) is a whole number of slides, in the same unit."""
    (long, unit), (short, other) = size.split(), slide.split()
    return unit.rstrip("s") == other.rstrip("s") and int(long) % int(short) == 0


def sliding_message_count(messages: DataFrame, size: str = "60 seconds", slide: str = "3 seconds",
                          ts: str = "arrival_ts") -> DataFrame:
    """Messages per sliding window of ``size`` starting every ``slide``.

    Windows are aligned to the epoch, and a message falls into every window
    holding its time, however late it comes.  Windows without messages have no
    row.  Messages are counted per slide first, and only these counts are
    spread over the windows.
    """
    pane = F.window(F.col(ts), slide if _is_multiple(size, slide) else "1 microsecond")
    panes = messages.groupBy(pane.alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    panes = panes.select(F.col("pane.start").alias("at"), "n")
    return (panes.groupBy(F.window("at", size, slide).alias("w")).agg(F.sum("n").alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def sliding_keyword_count(messages: DataFrame, keyword: str = "Transfer", size: str = "60 seconds",
                          slide: str = "3 seconds", ts: str = "arrival_ts") -> DataFrame:
    """Messages containing ``keyword`` per sliding window (see above)."""
    matching = with_text(messages).where(F.col("text").contains(keyword))
    return sliding_message_count(matching, size, slide, ts)


def ranked_text_messages(messages: DataFrame, n: int = 10) -> DataFrame:
    """Text messages ranked within their batch by arrival time, then id; top ``n``.

    The ``rank <= n`` filter over ``row_number`` lets Spark keep only the top
    rows of each batch on the map side before the shuffle, so a large batch
    is never sorted in one task.  Keeps ``arrival_ts`` for re-ranking.
    """
    order = Window.partitionBy("batch_id").orderBy("arrival_ts", "msg_id")
    ranked = (messages.where(F.col("body").isNotNull())
              .select("batch_id", "arrival_ts", "msg_id", "body",
                      F.row_number().over(order).alias("rank")))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))
