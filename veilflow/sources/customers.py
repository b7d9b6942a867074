"""The customer export: headerless CSV lines ``"card","cell","ts"``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.functions.text import first_csv_fields
from veilflow.schemas import CUSTOMER, CUSTOMER_DDL

# CSV dialect of the export: double quotes, a doubled quote inside a quoted
# field stands for one quote, backslash is an ordinary character, fields are
# not trimmed.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def scan_customer_csv(spark: SparkSession, path: str, escape: str = '"',
                      multi_line: bool = False) -> DataFrame:
    """Read customer CSV files: card, cell, ts; extra columns are ignored.

    One record per line keeps files splittable and gives what
    ``parse_customer_lines`` makes of each line.  ``multi_line`` accepts line
    breaks inside quotes at the cost of reading each file in one task; with
    it, or with another ``escape``, Spark's CSV reader takes at most 20,480
    fields in a line.
    """
    if escape == '"' and not multi_line:
        return parse_customer_lines(spark.read.text(path))
    reader = spark.read.schema(CUSTOMER).options(**{**CSV_OPTIONS, "escape": escape})
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def parsed_customer(line: Column) -> Column:
    """The first three fields of a customer line as card, cell and ts, however many follow."""
    return F.from_csv(first_csv_fields(line, 3), CUSTOMER_DDL, CSV_OPTIONS)


def parse_customer_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse customer lines held in a column into card, cell and ts.

    Empty lines give no row; missing and empty fields are null; fields after
    the third are ignored.  Other columns of ``lines`` are kept.
    """
    parsed = parsed_customer(F.col(value))
    keep = [c for c in lines.columns if c != value]
    return (lines.where(F.col(value) != "")
            .select(*keep, parsed.alias("_row"))
            .select(*keep, *[F.nullif(F.col(f"_row.{c}"), F.lit("")).alias(c)
                             for c in ("card", "cell", "ts")]))
