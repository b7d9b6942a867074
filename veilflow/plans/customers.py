"""Customer anonymization jobs over the customer export.

The export arrives as text lines of headerless CSV ``"card","cell","ts"``.
The jobs mask card and cell numbers, tag rows with random tokens and write
tuple text or quoted CSV.  All of them are narrow: one pass over the lines
with no shuffle.  Rows carrying random tokens are written once and read
back, so every reader sees the same tokens.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.functions.text import is_plain_csv
from veilflow.operators import customers as cu
from veilflow.operators.people import link_people
from veilflow.session import new_run_dir
from veilflow.sinks.files import (
    quoted_csv_line,
    tuple_line,
    write_quoted_csv as write_quoted_csv_files,
    write_tuple_text as write_tuple_text_files,
)
from veilflow.sources.customers import parse_customer_lines
from veilflow.sources.customers import scan_customer_csv as read_customer_csv
from veilflow.sources.tables import read_table

# SQL (DuckDB) stating what scan_text_lines returns.
SCAN_TEXT_LINES_SQL = "SELECT line_id, value FROM customer_lines"

EXPORT_COLUMNS = ["CheckSum", "CreditCard_Number", "Cell_Number", "Timestamp"]


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_lines")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_customer_lines(lines(spark, tables_dir))


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer export as plain text, one row per line, unchanged."""
    return lines(spark, tables_dir).select("line_id", "value")


def scan_customer_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lines parsed into card, cell and ts."""
    return parsed(spark, tables_dir)


def mask_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card numbers with only the last four characters readable."""
    return cu.mask_card(parsed(spark, tables_dir), out="card_masked").select("line_id", "card_masked")


def mask_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell numbers with only the last four characters readable."""
    return cu.mask_phone(parsed(spark, tables_dir), out="cell_masked").select("line_id", "cell_masked")


def add_row_token(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A random token for every customer line, written once and read back."""
    out = out_dir or new_run_dir(spark, "row-tokens")
    cu.add_row_token(lines(spark, tables_dir).select("line_id")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stamp_processing_time(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Every customer line stamped with one processing instant as JDBC text."""
    return cu.stamp_processing_time(lines(spark, tables_dir).select("line_id"), as_of)


def anonymize_customer_files(spark: SparkSession, src: str, dst: str, run_id: str | None = None) -> None:
    """Read customer CSV files, mask them, add tokens, write tuple text to ``dst``.

    The input ts is kept.  Fails if ``dst`` exists.
    """
    rows = cu.anonymize(read_customer_csv(spark, src), run_id)
    write_tuple_text_files(rows, dst, ["checksum", "card", "cell", "ts"])


def anonymize_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Mask, tokenize and write the customer export as tuple text.

    The anonymized rows (with line_id) are written as parquet under
    ``rows/``, and the tuple text ``(checksum,card,cell,ts)`` under
    ``text/`` is written from them.  Returns the rows.
    """
    out = out_dir or new_run_dir(spark, "anonymized")
    rows = cu.anonymize(parsed(spark, tables_dir), run_id)
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_tuple_text_files(stored, f"{out}/text", ["checksum", "card", "cell", "ts"])
    return stored


def export_anonymized_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          run_id: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Export masked customers as quoted CSV with a header and processing time.

    Null masks are written as empty strings.  Every row carries the same
    processing instant.  Returns the exported rows with their line_id.
    """
    out = out_dir or new_run_dir(spark, "export")
    rows = cu.anonymize(parsed(spark, tables_dir), run_id, null_as="")
    rows = cu.stamp_processing_time(rows, as_of, out="Timestamp")
    rows = rows.select("line_id", F.col("checksum").alias("CheckSum"),
                       F.col("card").alias("CreditCard_Number"),
                       F.col("cell").alias("Cell_Number"), "Timestamp")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_quoted_csv_files(stored.select(*EXPORT_COLUMNS), f"{out}/csv", header=True)
    return stored


def write_tuple_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed customers as ``(card,cell,ts)`` lines; return the lines."""
    out = out_dir or new_run_dir(spark, "tuple-text")
    rows = parsed(spark, tables_dir)
    write_tuple_text_files(rows, out, ["card", "cell", "ts"])
    return rows.select("line_id", tuple_line(F.col("card"), F.col("cell"), F.col("ts")).alias("line"))


def write_quoted_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     header: bool = True) -> DataFrame:
    """Write parsed customers as fully quoted CSV; return the data lines."""
    out = out_dir or new_run_dir(spark, "quoted-csv")
    rows = parsed(spark, tables_dir)
    write_quoted_csv_files(rows.select("card", "cell", "ts"), out, header=header)
    return rows.select("line_id", quoted_csv_line(F.col("card"), F.col("cell"), F.col("ts")).alias("line"))


def masking_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well masking hides customers; lines with ambiguous quoting are left out."""
    plain = lines(spark, tables_dir).where(is_plain_csv(F.col("value")))
    return cu.masking_risk(parse_customer_lines(plain))


def safe_customer_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None, least: int = 5) -> DataFrame:
    """Write the masked customer lines in which at least ``least`` customers share every pair; return them.

    Lines with ambiguous quoting are left out.
    """
    out = out_dir or new_run_dir(spark, "safe-release")
    plain = parse_customer_lines(lines(spark, tables_dir).where(is_plain_csv(F.col("value"))))
    released = cu.safe_release(plain, f"{out}/steps", least)
    released.write.parquet(f"{out}/released")
    return spark.read.schema(released.schema).parquet(f"{out}/released")


def link_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a random token for every customer line, the same on all lines of one person; return the rows.

    Lines with ambiguous quoting and empty lines are left out.
    """
    out = out_dir or new_run_dir(spark, "linked-customers")
    plain = lines(spark, tables_dir).where(is_plain_csv(F.col("value")) & (F.col("value") != ""))
    linked = link_people(parse_customer_lines(plain), out, uuid.uuid4().hex)
    linked.write.parquet(f"{out}/lines")
    return spark.read.schema(linked.schema).parquet(f"{out}/lines")


def customer_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines the export cannot mask, with a reason; return them."""
    out = out_dir or new_run_dir(spark, "customer-quarantine")
    cu.customer_line_quarantine(lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
