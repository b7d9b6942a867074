"""Location snapshots: the newest visible file of each snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilflow.functions.text import split_fields
from veilflow.operators.sizing import bounded_broadcast


def visible_files(files: DataFrame) -> DataFrame:
    """Files whose names start with neither '.' nor '_' and that are not empty."""
    name = F.col("file_name")
    return files.where(~name.startswith(".") & ~name.startswith("_") & (F.col("size_bytes") > 0))


def latest_visible_files(files: DataFrame) -> DataFrame:
    """For each folder, its visible file with the latest modification time.

    Ties go to the greater file name.  One aggregate per folder, so no folder
    is sorted as a whole.
    """
    newest = F.max_by(F.struct("file_id", "file_name"), F.struct("modified_at", "file_name"))
    return (visible_files(files).groupBy("dir_path").agg(newest.alias("f"))
            .select("dir_path", F.col("f.file_id").alias("file_id"),
                    F.col("f.file_name").alias("file_name")))


def latest_snapshot_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of each folder's newest visible file, from a listing and its lines.

    ``files`` is a listing (file_id, dir_path, file_name, modified_at,
    size_bytes) and ``lines`` holds (file_id, line_no, value).  The chosen
    files number one per folder; they are broadcast when that count is small.
    """
    chosen = bounded_broadcast(latest_visible_files(files))
    return lines.join(chosen, "file_id").select("dir_path", "file_name", "line_no", "value")


def snapshot_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The hits that each visible snapshot file gives for a location: dir_path, file, lat, lon, hits.

    ``file`` has what puts the files of a folder in order.  Lines that are not
    ``lat,lon,number`` are left out; of several for a location the last counts.
    """
    fields = split_fields(F.col("value"))
    parsed = lines.select("file_id", "line_no", fields.alias("f")).where(
        (F.size("f") == 3) & F.get(F.col("f"), 2).rlike(r"^[0-9]{1,15}\z"))
    order = F.struct("modified_at", "file_name", "file_id").alias("file")
    return parsed.join(bounded_broadcast(visible_files(files)), "file_id").groupBy(
        "dir_path", order, F.get(F.col("f"), 0).alias("lat"), F.get(F.col("f"), 1).alias("lon")).agg(
        F.max_by(F.get(F.col("f"), 2).cast("long"), "line_no").alias("hits"))


def recover_location_totals(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each location's hits over all runs of the dashboard that wrote a folder's snapshots.

    Hits only grow while a dashboard runs, so a file in which a location has
    fewer than in the file before it begins a new run, which counts from zero.
    Returns dir_path, lat, lon, hits (the sum of each run's highest) and
    restarts.
    """
    counts = snapshot_counts(files, lines)
    in_order = Window.partitionBy("dir_path").orderBy("file")  # a row per file
    numbers = counts.select("dir_path", "file").distinct().withColumn("number", F.row_number().over(in_order))
    counts = counts.join(bounded_broadcast(numbers), ["dir_path", "file"]).drop("file")
    before = Window.partitionBy("dir_path", "lat", "lon").orderBy("number")
    fell = (F.lag("number").over(before) == F.col("number") - 1) & (F.col("hits") < F.lag("hits").over(before))
    runs = counts.select("dir_path", "number", F.coalesce(fell, F.lit(False)).cast("int").alias("fell")).groupBy(
        "dir_path", "number").agg(F.max("fell").alias("begins"))
    runs = runs.select("dir_path", "number", F.sum("begins").over(
        Window.partitionBy("dir_path").orderBy("number")).alias("run"))
    runs = runs.withColumn("restarts", F.max("run").over(Window.partitionBy("dir_path")))
    highest = counts.join(bounded_broadcast(runs), ["dir_path", "number"]).groupBy(
        "dir_path", "restarts", "lat", "lon", "run").agg(F.max("hits").alias("hits"))
    return highest.groupBy("dir_path", "restarts", "lat", "lon").agg(F.sum("hits").alias("hits")).select(
        "dir_path", "lat", "lon", "hits", "restarts")


def list_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of a real folder: path, name, modification time and size.

    File contents are not read.  Spark's file listing already leaves out
    names starting with '.' or '_'.
    """
    listing = (spark.read.format("binaryFile").load(folder)
               .select("path", "modificationTime", "length"))
    return listing.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir_path"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("path"), F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"))


def scan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the newest visible file of a real folder (``value``), or none.

    Only the chosen file's path passes through the driver.
    """
    listing = visible_files(list_snapshot_folder(spark, folder))
    newest = listing.orderBy(F.col("modified_at").desc(), F.col("file_name").desc()).limit(1)
    row = newest.select("path").first()
    if row is None:
        return spark.createDataFrame([], "value STRING")
    return spark.read.text(row["path"])
