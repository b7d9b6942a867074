"""Synthetic customer rows for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.functions.timefmt import jdbc_timestamp_text

# The constant customer of the generated file: card, cell.
GENERATED_CARD = "222334455553322"
GENERATED_CELL = "9100911101"


def generate_customers(spark: SparkSession, n: int, day_of_month: int,
                       vary: bool = False, partitions: int | None = None) -> DataFrame:
    """``n`` customer rows (card, cell, ts) generated on the executors.

    Every row has the same card and cell.  ``ts`` is JDBC text of the instant
    ``day_of_month + 1`` milliseconds after the epoch; with ``vary`` the row
    number is added instead of 1, so rows differ.
    """
    ids = spark.range(0, n, numPartitions=partitions)
    millis = F.lit(day_of_month) + (F.col("id") if vary else F.lit(1))
    return ids.select(F.lit(GENERATED_CARD).alias("card"), F.lit(GENERATED_CELL).alias("cell"),
                      jdbc_timestamp_text(F.timestamp_millis(millis)).alias("ts"))
