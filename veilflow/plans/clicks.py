"""Batch jobs over the stored click topic and the country lookup file.

Each function reads ``click_records`` and/or ``country_lines`` from a tables
folder and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.operators import clicks as ck
from veilflow.operators import geo, visits
from veilflow.session import new_run_dir
from veilflow.sources.tables import read_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_records")


def lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.load_country_lookup(read_table(spark, tables_dir, "country_lines"))


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.parse_clicks(records(spark, tables_dir))


def parse_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks split into their five raw-text fields."""
    return clicks(spark, tables_dir)


def message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click record's payload as text, key dropped."""
    return ck.message_text(records(spark, tables_dir))


def geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks with the current location of their country code."""
    out = geo.geo_enrich(clicks(spark, tables_dir), lookup(spark, tables_dir))
    return out.select("batch_id", "partition", "offset", "day", "hour", "user_id",
                      "country_code", "lat", "lon")


def geo_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per location over the whole click stream."""
    return geo.geo_running_totals(clicks(spark, tables_dir), lookup(spark, tables_dir))


def location_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every known location, including those with none."""
    return geo.location_hits(clicks(spark, tables_dir), lookup(spark, tables_dir))


def heat_points_from_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted map layer built straight from the clicks."""
    return geo.heat_points_from_clicks(clicks(spark, tables_dir), lookup(spark, tables_dir))


def heatmap_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks per batch, day and hour."""
    return ck.heatmap_cells(clicks(spark, tables_dir))


def online_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the valid clicks of each non-empty batch."""
    return ck.online_users(records(spark, tables_dir))


def online_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per batch (HyperLogLog)."""
    return ck.online_users_approx(records(spark, tables_dir))


def distinct_users_total_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users over the whole stream (HyperLogLog)."""
    return ck.distinct_users_total_approx(records(spark, tables_dir))


def batch_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per batch."""
    return ck.batch_record_count(records(spark, tables_dir))


def unknown_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of valid clicks missing from the lookup, with click and user counts."""
    return geo.unknown_country_codes(clicks(spark, tables_dir), lookup(spark, tables_dir))


def click_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that are not valid clicks to a quarantine table; return it."""
    out = out_dir or new_run_dir(spark, "click-quarantine")
    ck.click_quarantine(records(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost and repeated records of each topic partition; both falsify the dashboard's counts."""
    return ck.topic_delivery_audit(records(spark, tables_dir))


def load_country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed lookup line, with each code's current line marked."""
    return lookup(spark, tables_dir)


def country_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes defined on more than one lookup line, with the winning location."""
    return geo.country_lookup_conflicts(lookup(spark, tables_dir))


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, which a pause of more than 30 minutes separates."""
    return visits.click_visits(visits.single_clicks(records(spark, tables_dir)))


def location_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' moves between locations from one click to the next."""
    located = geo.geo_enrich(visits.single_clicks(records(spark, tables_dir)), lookup(spark, tables_dir))
    return visits.location_flows(located)


def peak_online_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's highest number of users online at the same time; a click keeps a user online for five minutes."""
    return visits.peak_online_users(visits.single_clicks(records(spark, tables_dir)))
