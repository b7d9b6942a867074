"""The live click dashboard.

After every micro-batch the dashboard publishes, for each non-empty landed
batch (``batch_id``), one version made of three text files and a log entry:

* ``geoData.txt``: every known location with its hits so far, ``lat,lon,hits``;
* ``website_stat.txt``: that batch's day-hour heat map, with a header line;
* ``usercount.txt``: that batch's number of distinct users;
* a log entry with the time, the raw record count and the users.

A micro-batch may hold many landed batches, or only a part of one, and a
landed batch may come late.  So each micro-batch also stores what it adds
(record counts, hits per location, heat-map cells and users, by landed batch).
If it adds to batches that are out already, they and those after them are
published again; in the usual order nothing earlier is touched.

The new files, the log segment and the additions lie in folders of their own
and count once the manifest names them (see ``veilflow.streaming.state``).  A
summary of the latest totals goes with each micro-batch, so reading them
costs the same however long the dashboard has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.functions.timefmt import log_time_text
from veilflow.operators.clicks import click_rows
from veilflow.operators.geo import (
    changed_totals, current_locations, known_locations, numbered_batches, totals_by_batch)
from veilflow.operators.sizing import bounded_broadcast
from veilflow.sinks.versioned_text import read_lines, write_batch_files, write_log_segment
from veilflow.streaming.batches import process_batches
from veilflow.streaming.state import Manifest, Part, merge_parts, read_manifest, read_parts, swap_manifest

HEAT_HEADER = "day,hour,value"
FILES = ("geoData.txt", "website_stat.txt", "usercount.txt")
ADDITION = "kind string, batch_id long, a string, b string, n long"
SUMMARY = "kind string, a string, b string, n long"
OUTPUT = ("kind string, batch_id long, epoch long, path string, start long, size long, logged_at timestamp, "
          "records long, online_users long")


def log_text(logged_at: Column, records: Column, users: Column) -> Column:
    """The two-line log entry of a batch."""
    return F.concat(log_time_text(logged_at), F.lit(" :  Records Processed : "),
                    records.cast("string"), F.lit("\nOnline Users: "), users.cast("string"))


def additions(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """What ``records`` add to the dashboard, by landed batch, counted in one pass.

    ``a`` and ``b`` hold lat and lon (hits), day and hour (cell) or the user.
    Records without a batch number count as batch -1.
    """
    def entry(kind: str, a: str | None = None, b: str | None = None) -> Column:
        text = lambda name: (F.col(name) if name else F.lit(None).cast("string"))
        return F.struct(F.lit(kind).alias("kind"), text(a).alias("a"), text(b).alias("b"))

    entries = F.when(F.col("is_click"), F.array(entry("records"), entry("code", "country_code"),
                                                entry("cell", "day", "hour"), entry("user", "user_id"))
                     ).otherwise(F.array(entry("records")))
    batch_id = F.coalesce(F.col("batch_id").cast("long"), F.lit(-1)).alias("batch_id")
    counts = click_rows(records).select(batch_id, F.explode(entries).alias("e")).groupBy("batch_id", "e").agg(
        F.count(F.lit(1)).alias("n"))
    codes = current_locations(lookup).select(F.lit("code").alias("kind"), F.col("country_code").alias("a"), "lat", "lon")
    found = counts.select("e.*", "batch_id", "n").join(bounded_broadcast(codes), ["kind", "a"], "left")
    known = F.col("lat").isNotNull()
    return found.filter(known | (F.col("kind") != "code")).select(
        F.when(known, "hits").otherwise(F.col("kind")).alias("kind"), "batch_id",
        F.when(known, F.col("lat")).otherwise(F.col("a")).alias("a"),
        F.when(known, F.col("lon")).otherwise(F.col("b")).alias("b"), "n")


def batch_stats(rows: DataFrame) -> DataFrame:
    """Records and distinct users of each batch in stored additions."""
    return rows.filter("kind in ('records', 'user')").groupBy("batch_id").agg(
        F.sum(F.when(F.col("kind") == "records", F.col("n"))).alias("records"),
        F.count_distinct(F.when(F.col("kind") == "user", F.col("a"))).alias("online_users"))


def hits(rows: DataFrame, *keep: str) -> DataFrame:
    """The location counts among stored rows: lat, lon and n."""
    return rows.filter("kind = 'hits'").select(*keep, F.col("a").alias("lat"), F.col("b").alias("lon"), "n")


def website_lines(rows: DataFrame, stats: DataFrame, changes: DataFrame) -> DataFrame:
    """What to write into the three files of each batch, as ``write_batch_files`` takes it.

    A location's line stays in the first file of later batches until ``changes`` has a new one.
    """
    def lines(df: DataFrame, name: str, place: int, line: Column, key: Column | None = None) -> DataFrame:
        key = F.lit(None).cast("string") if key is None else key
        return df.select("batch_id", F.lit(name).alias("file_name"), F.lit(place).alias("ord"), key.alias("key"),
                         line.alias("line"))

    cells = rows.filter("kind = 'cell'").groupBy("batch_id", "a", "b").agg(F.sum("n").alias("n"))
    return (lines(changes, FILES[0], 0, F.concat_ws(",", "lat", "lon", "hits"), F.to_json(F.struct("lat", "lon")))
            .union(lines(stats, FILES[1], 1, F.lit(HEAT_HEADER)))
            .union(lines(cells, FILES[1], 2, F.concat_ws(",", "a", "b", "n")))
            .union(lines(stats, FILES[2], 3, F.col("online_users").cast("string"))))


class ClickDashboard:
    """``foreachBatch`` handler that publishes the dashboard after each micro-batch.

    ``lookup`` is the parsed country lookup (see ``load_country_lookup``).
    ``out_dir`` receives the manifest and, beside it, ``published/`` (the text
    files), ``log/`` (a segment for each micro-batch), ``additions/``,
    ``outputs/`` (where each batch's files and log entry are) and
    ``summaries/``.  Folders that newer ones replace stay for readers that
    still use them.
    """

    def __init__(self, lookup: DataFrame, out_dir: str):
        self.lookup = lookup
        self.out = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, manifest = batch.sparkSession, dashboard_manifest(batch.sparkSession, self.out)
        if epoch_id <= manifest.epoch or batch.isEmpty():
            return
        name = f"{epoch_id:010d}-{uuid.uuid4().hex[:12]}"
        additions(batch, self.lookup).write.parquet(f"{self.out}/additions/{name}")
        new = read_parts(spark, f"{self.out}/additions", [name], ADDITION)
        low, high = new.agg(F.min("batch_id"), F.max("batch_id")).first()

        # Batches from the first one touched on are published; the totals before them come from the summary.
        reopened = [part.name for part in manifest.parts if part.high >= low]
        later = read_parts(spark, f"{self.out}/additions", reopened, ADDITION).filter(F.col("batch_id") >= low)
        summary = self.summary(spark, manifest)
        self.publish(new, later, summary, name, epoch_id)
        self.summarize(summary, new).write.parquet(f"{self.out}/summaries/{name}")

        parts = merge_parts([*manifest.parts, Part(name, 1, low, high)], lambda same, into: self.merge(spark, same, into))
        newest = read_parts(spark, f"{self.out}/outputs", [name], OUTPUT).filter("kind = 'files'").agg(
            F.max_by("path", "batch_id")).first()[0]
        swap_manifest(spark, f"{self.out}/manifest.json", Manifest(epoch_id, parts, name, newest))

    def summary(self, spark: SparkSession, manifest: Manifest) -> DataFrame:
        """The totals so far, with every known location."""
        stored = read_parts(spark, f"{self.out}/summaries", [manifest.summary] if manifest.summary else [], SUMMARY)
        places = known_locations(self.lookup).select(F.lit("hits"), "lat", "lon", F.lit(0).cast("long"))
        return stored.union(places)

    def summarize(self, summary: DataFrame, new: DataFrame) -> DataFrame:
        """The totals after ``new``: hits by location and clicks by day and hour, which many batches don't make longer."""
        added = new.filter("kind in ('hits', 'cell')").select("kind", "a", "b", "n")
        return summary.union(added).groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))

    def publish(self, new: DataFrame, later: DataFrame, summary: DataFrame, name: str, epoch_id: int) -> None:
        """Write the files of all batches in ``new`` and ``later``, log those in ``new``, and list both."""
        rows = new.union(later)
        stats = numbered_batches(batch_stats(rows)).persist()  # a row per batch, read by several steps
        before = hits(summary).union(hits(later).withColumn("n", -F.col("n"))).groupBy("lat", "lon").agg(
            F.sum("n").alias("n")).persist()  # a row per location
        tasks = min(stats.count(), int(new.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        numbered = bounded_broadcast(stats.select("batch_id", "place", "block"))
        changes = changed_totals(hits(rows, "batch_id"), numbered, before, tasks).join(numbered, "place")
        lines = website_lines(rows, stats, changes).join(numbered, "batch_id")
        writers = min(tasks, 4 * stats.select("block").distinct().count())  # few share a task by chance, and few are idle
        files = write_batch_files(lines, f"{self.out}/published/{name}", FILES[0], writers)

        logged = new.filter("kind = 'records'").select("batch_id").distinct()
        entries = stats.drop("place", "block").join(logged, "batch_id", "left_semi").withColumn("logged_at", F.current_timestamp())
        entries = write_log_segment(entries.withColumn("text", log_text(
            F.col("logged_at"), F.col("records"), F.col("online_users"))), f"{self.out}/log/{name}")
        outputs = files.withColumn("kind", F.lit("files")).unionByName(
            entries.withColumn("kind", F.lit("log")), allowMissingColumns=True)
        outputs.withColumn("epoch", F.lit(epoch_id).cast("long")).write.parquet(f"{self.out}/outputs/{name}")
        stats.unpersist()
        before.unpersist()

    def merge(self, spark: SparkSession, parts: list[Part], into: str) -> None:
        """Write some parts as one: additions summed, and of outputs the latest for each batch."""
        names = [part.name for part in parts]
        read_parts(spark, f"{self.out}/additions", names, ADDITION).groupBy("kind", "batch_id", "a", "b").agg(
            F.sum("n").alias("n")).write.parquet(f"{self.out}/additions/{into}")
        latest(read_parts(spark, f"{self.out}/outputs", names, OUTPUT)).write.parquet(f"{self.out}/outputs/{into}")


def latest(outputs: DataFrame) -> DataFrame:
    """Of each batch's files and log entries the latest, as a later one corrects the earlier."""
    return outputs.groupBy("kind", "batch_id").agg(F.max_by(F.struct(*outputs.columns), "epoch").alias("o")).select("o.*")


def dashboard_manifest(spark: SparkSession, out_dir: str) -> Manifest:
    """What the dashboard in ``out_dir`` has published; ``newest`` is the folder with the newest batch's three files."""
    return read_manifest(spark, f"{out_dir.rstrip('/')}/manifest.json")


def committed(spark: SparkSession, out_dir: str, folder: str, schema: str) -> DataFrame:
    """All rows of the parts that count, in ``additions`` or ``outputs``."""
    names = [part.name for part in dashboard_manifest(spark, out_dir).parts]
    return read_parts(spark, f"{out_dir.rstrip('/')}/{folder}", names, schema)


def totals(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The latest totals of one kind (hits or cell): a, b, n."""
    name = dashboard_manifest(spark, out_dir).summary
    return read_parts(spark, f"{out_dir.rstrip('/')}/summaries", [name] if name else [], SUMMARY).filter(
        F.col("kind") == kind).drop("kind")


def final_locations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest location snapshot: lat, lon, hits."""
    return totals(spark, out_dir, "hits").select(F.col("a").alias("lat"), F.col("b").alias("lon"), F.col("n").alias("hits"))


def heat_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid clicks by day and hour over all batches: day, hour, value."""
    return totals(spark, out_dir, "cell").select(F.col("a").alias("day"), F.col("b").alias("hour"), F.col("n").alias("value"))


def location_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """All published location snapshots as a table: batch_id, lat, lon, hits."""
    rows = committed(spark, out_dir, "additions", ADDITION)
    places = final_locations(spark, out_dir).select("lat", "lon", F.lit(0).cast("long").alias("n"))
    return totals_by_batch(hits(rows, "batch_id"), rows.filter("kind = 'records'").select("batch_id").distinct(), places,
                           int(spark.conf.get("spark.sql.shuffle.partitions")))


def published_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of every batch's current text files, as read from them: batch_id, file_name, at (from 0), line."""
    folders = latest(committed(spark, out_dir, "outputs", OUTPUT).filter("kind = 'files'"))
    names = F.explode(F.array(*map(F.lit, FILES)))
    places = folders.select("batch_id", "path", names.alias("file_name"))
    return read_lines(places.select("batch_id", "file_name", F.concat_ws("/", "path", "file_name").alias("path")))


def log_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Where each batch's current log entry is, and what it says."""
    return latest(committed(spark, out_dir, "outputs", OUTPUT).filter("kind = 'log'"))


def batch_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Log entries: batch_id, logged_at, records, online_users, text."""
    return log_entries(spark, out_dir).select("batch_id", "logged_at", "records", "online_users", log_text(
        F.col("logged_at"), F.col("records"), F.col("online_users")).alias("text"))


def log_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The text log as read from its segments, in batch order: line_no, batch_id, line."""
    place = F.row_number().over(Window.orderBy("batch_id"))  # one row per batch
    entries = log_entries(spark, out_dir).select("batch_id", place.alias("entry"), "path", "start", "size")
    return read_lines(entries).select((F.col("entry") * 2 - 1 + F.col("at")).cast("long").alias("line_no"),
                                      "batch_id", "line")


def click_dashboard(records: DataFrame, lookup: DataFrame, out_dir: str, checkpoint: str | None = None,
                    interval: str | None = None):
    """Start the dashboard over a stream of topic records.

    The records may be landed ones, with a ``batch_id``, or those of a live
    topic, whose micro-batches then count as batches.  ``checkpoint`` defaults
    to a folder inside ``out_dir``, which ties the outputs to one checkpoint:
    batch ids restart with a new checkpoint.
    """
    handler = ClickDashboard(lookup, out_dir)
    return process_batches(records, handler, checkpoint or f"{out_dir.rstrip('/')}/_checkpoint", interval)
