"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as ``value``, unchanged."""
    return spark.read.text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small text files with their 1-based number within the file.

    Each file is read whole and split at line breaks, so use it for lookup
    files (whose line order matters), not for large data.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), "value")
    lines = files.select("file", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")))
    return lines.select("file", (F.col("pos") + 1).cast("long").alias("line_no"),
                        F.regexp_replace("col", r"\r\z", "").alias("value"))
