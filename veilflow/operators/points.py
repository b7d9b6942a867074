"""Location snapshot lines ``lat,lon,hits`` as weighted map points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilflow.functions.numbers import decimal_float, float_text, heat_point, heat_point_text
from veilflow.functions.text import split_fields
from veilflow.operators.sizing import bounded_broadcast


def parse_geo_points(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines of three fields with decimal coordinates.

    lat and lon become 32-bit floats; the weight stays raw text.  Header,
    empty, two- and four-field and non-numeric lines give no row.  Other
    columns of ``lines`` are kept.
    """
    keep = [c for c in lines.columns if c != value]
    fields = split_fields(F.col(value))
    parsed = lines.select(*keep, fields.alias("f")).where(F.size("f") == 3)
    points = parsed.select(*keep, decimal_float(F.get(F.col("f"), 0)).alias("lat"),
                           decimal_float(F.get(F.col("f"), 1)).alias("lon"),
                           F.get(F.col("f"), 2).alias("weight"))
    return points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def format_heat_points(points: DataFrame) -> DataFrame:
    """Add ``point``, the map-point literal of each parsed point."""
    return points.withColumn("point", heat_point(F.col("lat"), F.col("lon"), F.col("weight")))


def snapshot_points(snapshots: DataFrame, lat: str = "lat", lon: str = "lon", weight: str = "hits") -> DataFrame:
    """Map points of location snapshot rows that hold coordinate text and a weight.

    A row is kept when its line ``lat,lon,weight`` parses as a point (see
    ``parse_geo_points``); the weight must be non-empty text without commas,
    such as a hit count.  Snapshots repeat the same few locations batch after
    batch, so each distinct coordinate pair is parsed and rendered once, and
    the pairs (a size-checked broadcast) are joined back to every row, where
    the literal is put together without leaving the JVM.

    Returns the other columns of ``snapshots`` with lat and lon as floats,
    ``weight`` as text and ``point``.
    """
    keep = [c for c in snapshots.columns if c not in (lat, lon, weight)]
    # The weight never changes how a line splits, so a stand-in weight
    # parses each pair exactly as its published lines would.  The line is
    # made inside the aggregate so the parse stays above it and runs once
    # per pair; a filter on grouping columns alone would be pushed below.
    probe = F.concat_ws(",", F.col(lat), F.col(lon), F.lit("0"))
    pairs = (snapshots.groupBy(F.col(lat).alias("lat_text"), F.col(lon).alias("lon_text"))
             .agg(F.min(probe).alias("value")))
    parsed = parse_geo_points(pairs)
    rendered = parsed.select("lat_text", "lon_text", "lat", "lon",
                             float_text(F.col("lat")).alias("lat_point"),
                             float_text(F.col("lon")).alias("lon_point"))
    rows = snapshots.select(*keep, F.col(lat).alias("lat_text"), F.col(lon).alias("lon_text"),
                            F.col(weight).cast("string").alias("weight"))
    joined = rows.join(bounded_broadcast(rendered), ["lat_text", "lon_text"])
    return joined.select(*keep, "lat", "lon", "weight",
                         heat_point_text(F.col("lat_point"), F.col("lon_point"), F.col("weight")).alias("point"))
