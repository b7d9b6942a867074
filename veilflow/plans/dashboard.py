"""The click dashboard run over the landed click topic.

The stored ``click_records`` table is read as a file stream, each landed
batch (``batch_id``) is published as the dashboard does live, and the jobs
return what was published.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.operators.geo import load_country_lookup
from veilflow.operators.points import snapshot_points
from veilflow.session import new_run_dir, table_path
from veilflow.sources.tables import read_table
from veilflow.sources.topic import read_landed_topic
from veilflow.streaming.batches import run_available
from veilflow.streaming.dashboard import (
    ClickDashboard,
    batch_log,
    final_locations,
    heat_cells,
    location_snapshots,
    log_lines,
    published_files,
)

# Landed data that one micro-batch takes at most, but for a single larger file.
MICRO_BATCH_BYTES = 16 << 30


def run_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  micro_batch: int = MICRO_BATCH_BYTES, live: bool = False) -> str:
    """Run the dashboard over everything landed; return its output folder.

    A backlog is read in micro-batches of about ``micro_batch`` bytes.  A run
    on the ``out_dir`` of an earlier one adds what has landed since.  With
    ``live`` the records are read as a live topic gives them, without batch
    numbers, and each micro-batch is a batch.
    """
    out = out_dir or new_run_dir(spark, "click-dashboard")
    lookup = load_country_lookup(read_table(spark, tables_dir, "country_lines"))
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    stream = read_landed_topic(spark, table_path(tables_dir, "click_records"), max_bytes_per_trigger=micro_batch)
    if live:
        stream = stream.drop("batch_id")
    try:
        run_available(stream, ClickDashboard(lookup, out), f"{out}/_checkpoint")
    finally:
        lookup.unpersist()
    return out


def click_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard; return the final location snapshot."""
    return final_locations(spark, run_dashboard(spark, tables_dir, out_dir))


def publish_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard; return every published location snapshot."""
    return location_snapshots(spark, run_dashboard(spark, tables_dir, out_dir))


def heat_layer_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard; return the map points of every published location snapshot.

    One row per published batch and known location whose coordinates parse:
    batch_id, lat, lon, weight (the hits so far) and the map-point literal,
    so the map can be replayed batch by batch as it evolved.
    """
    snapshots = location_snapshots(spark, run_dashboard(spark, tables_dir, out_dir))
    return snapshot_points(snapshots).select("batch_id", "lat", "lon", "weight", "point")


def write_batch_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard; return its batch log."""
    return batch_log(spark, run_dashboard(spark, tables_dir, out_dir))


def batch_log_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard; return the lines of its text log, also without the time of writing."""
    lines = log_lines(spark, run_dashboard(spark, tables_dir, out_dir))
    return lines.withColumn("untimed", F.regexp_replace("line", r"^\d\d-\d\d-\d{4} \d\d:\d\d:\d\d", ""))


def published_batch_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard; return the lines of the website's three text files for each batch."""
    return published_files(spark, run_dashboard(spark, tables_dir, out_dir)).select("batch_id", "file_name", "line")


def live_click_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dashboard on records without batch numbers; return hits by location and clicks by day and hour."""
    out = run_dashboard(spark, tables_dir, out_dir, live=True)
    hits = final_locations(spark, out).select(F.lit("location").alias("panel"), F.col("lat").alias("x"),
                                              F.col("lon").alias("y"), F.col("hits").alias("value"))
    return hits.union(heat_cells(spark, out).select(F.lit("website"), "day", "hour", "value"))


def read_topic_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the landed topic as a stream from its start into a table; return it.

    A new checkpoint starts at the earliest record; the checkpoint then holds
    the position, so a rerun on it reads only what landed since.
    """
    out = out_dir or new_run_dir(spark, "topic-stream")
    stream = read_landed_topic(spark, table_path(tables_dir, "click_records"))
    query = (stream.select("topic", "partition", "offset", "arrived_at", "key", "value")
             .writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(stream.select("topic", "partition", "offset", "arrived_at", "key", "value").schema
                             ).parquet(f"{out}/data")
