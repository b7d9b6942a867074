"""Country lookup, location totals and map points.

The lookup is a CSV file of ``country_code,lat,lon`` lines.  Every parsed line
is a known location; a code's current location is the one on its last line.
Location totals are keyed by the (lat, lon) text, so codes that share
coordinates add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilflow.functions.numbers import decimal_float, heat_point
from veilflow.functions.text import csv_field_count, first_csv_fields
from veilflow.operators.sizing import bounded_broadcast
from veilflow.schemas import COUNTRY_DDL
from veilflow.sources.customers import CSV_OPTIONS

# Batches whose running totals one task works out for a location.
BATCHES_PER_BLOCK = 1000


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Lookup lines (line_no, value) as line_no, country_code, lat, lon.

    Fields are untrimmed CSV with double quotes.  Lines with fewer than three
    fields are skipped, fields after the third are ignored, and a header line
    is data.  Empty fields are empty text.
    """
    parsed = F.from_csv(first_csv_fields(F.col("value"), 3), COUNTRY_DDL, CSV_OPTIONS)
    return (lines.where(csv_field_count(F.col("value")) >= 3)
            .select("line_no", parsed.alias("r"))
            .select(F.col("line_no").cast("long").alias("line_no"),
                    *[F.coalesce(F.col(f"r.{c}"), F.lit("")).alias(c)
                      for c in ("country_code", "lat", "lon")]))


def load_country_lookup(lines: DataFrame) -> DataFrame:
    """Every parsed lookup line, with ``is_current`` on each code's last line."""
    parsed = parse_country_lines(lines)
    last = F.max("line_no").over(Window.partitionBy("country_code"))
    return parsed.withColumn("is_current", F.col("line_no") == last)


def current_locations(lookup: DataFrame) -> DataFrame:
    """One row per code: its current (lat, lon)."""
    return lookup.where("is_current").select("country_code", "lat", "lon")


def known_locations(lookup: DataFrame) -> DataFrame:
    """Distinct (lat, lon) texts of all lookup lines."""
    return lookup.select("lat", "lon").distinct()


def geo_enrich(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicks with the current location of their code; unknown codes drop out.

    The lookup side is broadcast when its size check passes, so the click side
    is never shuffled and a hot code does not skew a task.
    """
    return clicks.join(bounded_broadcast(current_locations(lookup)), "country_code")


def code_counts(clicks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Valid clicks per country code (and ``by`` columns), before any join."""
    return clicks.groupBy(*by, "country_code").agg(F.count(F.lit(1)).alias("hits"))


def geo_running_totals(clicks: DataFrame, lookup: DataFrame,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Hits per location (and ``by`` columns) of clicks with a known code.

    Clicks are first counted per code, so only one row per code reaches the
    join with the lookup, however many clicks there are.
    """
    per_code = code_counts(clicks, by)
    located = per_code.join(bounded_broadcast(current_locations(lookup)), "country_code")
    return located.groupBy(*by, "lat", "lon").agg(F.sum("hits").cast("long").alias("hits"))


def zero_fill_locations(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every known location with its hits, 0 when it has none."""
    known = known_locations(lookup)
    return (known.join(totals, ["lat", "lon"], "left")
            .select("lat", "lon", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def location_hits(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hits of every known location, including those with none."""
    return zero_fill_locations(geo_running_totals(clicks, lookup), lookup)


def numbered_batches(batches: DataFrame) -> DataFrame:
    """``batches`` with ``place``, their number by ``batch_id`` from 0, and ``block``, a range of places."""
    number = (F.row_number().over(Window.orderBy("batch_id")) - 1).cast("long")  # one row per batch
    return batches.withColumn("place", number).withColumn("block", F.floor(F.col("place") / BATCHES_PER_BLOCK))


def changed_totals(hits: DataFrame, numbered: DataFrame, before: DataFrame, tasks: int) -> DataFrame:
    """Every location's hits so far at the first batch of each block and wherever they change.

    ``hits`` (batch_id, lat, lon, n) has the counts of single batches,
    ``numbered`` their ids, places and blocks, and ``before`` (lat, lon, n)
    every location with its hits before the first of them.  Returns lat, lon,
    hits and the places they hold for, from ``place`` to before ``next``.
    Sums of whole blocks are carried over first, and then each location's
    running total within a block is a piece of work of its own, so no task
    holds a location's whole history.
    """
    counts = hits.join(numbered, "batch_id").select("lat", "lon", "block", "place", "n")
    blocks = numbered.groupBy("block").agg((F.max("place") + 1).alias("end")).crossJoin(before.select("lat", "lon"))
    sums = counts.groupBy("lat", "lon", "block").agg(F.sum("n").alias("n")).union(
        before.select("lat", "lon", F.lit(-1).cast("long"), "n"))
    earlier = Window.partitionBy("lat", "lon").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("lat", "lon", "block", "end", F.lit(0).cast("long").alias("n")).unionByName(
        sums.withColumn("end", F.lit(None).cast("long"))).withColumn("n", F.sum("n").over(earlier)).filter("end is not null")

    # A block of a location stays in one task from here on.
    rows = carried.select("lat", "lon", "block", (F.col("block") * BATCHES_PER_BLOCK).alias("place"), "n", "end").union(
        counts.select("*", F.lit(None).cast("long"))).repartition(tasks, "lat", "lon", "block")
    in_block = Window.partitionBy("lat", "lon", "block")
    return rows.groupBy("lat", "lon", "block", "place").agg(F.sum("n").alias("n"), F.max("end").alias("end")).select(
        "lat", "lon", "place", F.sum("n").over(in_block.orderBy("place")).alias("hits"),
        F.coalesce(F.lead("place").over(in_block.orderBy("place")), F.max("end").over(in_block)).alias("next"))


def totals_by_batch(hits: DataFrame, batches: DataFrame, before: DataFrame, tasks: int) -> DataFrame:
    """Every location's hits up to and including each batch: batch_id, lat, lon, hits.

    Takes what ``changed_totals`` takes, with the ids of ``batches`` alone.
    Only batches in which a location has hits are sorted; its total is then
    repeated for the batches up to the next one, by ``tasks`` tasks, as the
    rows become many only there.
    """
    numbered = bounded_broadcast(numbered_batches(batches.select("batch_id")))
    runs = changed_totals(hits, numbered, before, tasks)
    return runs.select("lat", "lon", "hits", F.explode(F.sequence("place", F.col("next") - 1)).alias("place")).join(
        numbered, "place").select("batch_id", "lat", "lon", "hits")


def heat_points_from_clicks(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """The weighted map layer: each known, numeric location with its hits."""
    hits = location_hits(clicks, lookup)
    points = hits.select(F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon"),
                         decimal_float(F.col("lat")).alias("lat"),
                         decimal_float(F.col("lon")).alias("lon"), "hits")
    points = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return points.withColumn("point", heat_point(F.col("lat"), F.col("lon"), F.col("hits")))


def unknown_country_codes(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes of valid clicks that the lookup lacks, with click and user counts."""
    codes = bounded_broadcast(lookup.select("country_code").distinct())
    unknown = clicks.join(codes, "country_code", "left_anti")
    return unknown.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def country_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Codes defined on two or more lines, with the location that wins."""
    current = F.max_by(F.struct("lat", "lon"), F.col("line_no"))
    grouped = lookup.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("lat", "lon").alias("locations"),
        current.alias("cur"))
    return grouped.where(F.col("lines") >= 2).select(
        "country_code", "lines", "locations",
        F.col("cur.lat").alias("lat"), F.col("cur.lon").alias("lon"))
