"""Heat-layer export: the newest location snapshot of each folder as map points.

``snapshot_files`` lists the snapshot folders and ``snapshot_lines`` holds
the lines of those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.operators.points import format_heat_points as with_points
from veilflow.operators.points import parse_geo_points as parse_points
from veilflow.session import new_run_dir
from veilflow.sources.snapshots import latest_snapshot_lines
from veilflow.sources.snapshots import recover_location_totals as recovered_totals
from veilflow.sources.snapshots import scan_latest_snapshot as newest_file_lines
from veilflow.sources.tables import read_table

# SQL (DuckDB) stating which lines scan_latest_snapshot returns.
SCAN_LATEST_SNAPSHOT_SQL = """
WITH visible AS (
  SELECT * FROM snapshot_files
  WHERE NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_') AND size_bytes > 0),
newest AS (
  SELECT dir_path, file_id, file_name FROM visible
  QUALIFY row_number() OVER (PARTITION BY dir_path ORDER BY modified_at DESC, file_name DESC) = 1)
SELECT dir_path, file_name, line_no, value FROM newest JOIN snapshot_lines USING (file_id)"""

# SQL (DuckDB) stating what recover_location_totals returns.
RECOVER_LOCATION_TOTALS_SQL = """
WITH visible AS (
  SELECT * FROM snapshot_files
  WHERE NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_') AND size_bytes > 0),
f AS (SELECT file_id, line_no, string_split(rtrim(value, ','), ',') AS f FROM snapshot_lines),
counts AS (
  SELECT dir_path, modified_at, file_name, file_id, f[1] AS lat, f[2] AS lon, f[3]::BIGINT AS hits
  FROM visible JOIN f USING (file_id) WHERE len(f) = 3 AND regexp_full_match(f[3], '[0-9]{1,15}')
  QUALIFY row_number() OVER (PARTITION BY file_id, f[1], f[2] ORDER BY line_no DESC) = 1),
placed AS (
  SELECT *, dense_rank() OVER (PARTITION BY dir_path ORDER BY modified_at, file_name, file_id) AS place FROM counts),
fallen AS (
  SELECT DISTINCT b.dir_path, b.place FROM placed a JOIN placed b
  ON a.dir_path = b.dir_path AND a.lat = b.lat AND a.lon = b.lon AND a.place + 1 = b.place AND b.hits < a.hits),
runs AS (
  SELECT p.*, (SELECT count(*) FROM fallen x WHERE x.dir_path = p.dir_path AND x.place <= p.place) AS run FROM placed p),
best AS (SELECT dir_path, lat, lon, run, max(hits) AS hits FROM runs GROUP BY ALL)
SELECT dir_path, lat, lon, sum(hits)::BIGINT AS hits,
       (SELECT count(*) FROM fallen x WHERE x.dir_path = best.dir_path) AS restarts
FROM best GROUP BY dir_path, lat, lon"""

# SQL (DuckDB) stating what parse_geo_points returns.
PARSE_GEO_POINTS_SQL = """
WITH f AS (SELECT file_id, line_no, string_split(rtrim(value, ','), ',') AS f FROM snapshot_lines),
p AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(f[1]) AS FLOAT) END AS lat,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(f[2]) AS FLOAT) END AS lon,
         f[3] AS weight
  FROM f WHERE len(f) = 3)
SELECT file_id, line_no, lat, lon, weight FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL"""


def scan_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each folder's newest visible snapshot file."""
    return latest_snapshot_lines(read_table(spark, tables_dir, "snapshot_files"),
                                 read_table(spark, tables_dir, "snapshot_lines"))


def parse_geo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot line that parses as lat,lon,weight."""
    lines = read_table(spark, tables_dir, "snapshot_lines")
    return parse_points(lines).select("file_id", "line_no", "lat", "lon", "weight")


def format_heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed snapshot line rendered as a weighted map point."""
    lines = read_table(spark, tables_dir, "snapshot_lines")
    return with_points(parse_points(lines)).select("file_id", "line_no", "point")


def export_heat_layer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn each folder's newest snapshot into map points; write one per line.

    The points are written as text (one ``point`` per line) and as a table,
    which is returned.
    """
    out = out_dir or new_run_dir(spark, "heat-layer")
    lines = scan_latest_snapshot(spark, tables_dir)
    points = with_points(parse_points(lines)).select("dir_path", "line_no", "lat", "lon", "weight", "point")
    points.write.mode("overwrite").parquet(f"{out}/points")
    stored = spark.read.parquet(f"{out}/points")
    stored.select("point").write.mode("overwrite").text(f"{out}/text")
    return stored


def export_heat_layer_folder(spark: SparkSession, snapshot_dir: str, dst: str) -> None:
    """Write the map points of a real folder's newest visible snapshot to ``dst``."""
    points = with_points(parse_points(newest_file_lines(spark, snapshot_dir)))
    points.select(F.col("point").alias("value")).write.mode("overwrite").text(dst)


def recover_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's hits over all runs of the dashboard, from the snapshots it left in each folder."""
    return recovered_totals(read_table(spark, tables_dir, "snapshot_files"), read_table(spark, tables_dir, "snapshot_lines"))
