"""Reading and writing tables of an external store.

The store is reached through Spark's data source API (``format`` plus
options), so the same jobs serve JDBC databases and file-based tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.operators.customers import anonymize
from veilflow.session import new_run_dir, table_path
from veilflow.sinks.store import write_store_table as write_rows
from veilflow.sources.store import read_store_table as read_rows

LINE_ID_MAX = 2**63 - 1

# SQL (DuckDB) stating what read_store_table and write_store_table return.
READ_STORE_TABLE_SQL = "SELECT line_id, value FROM customer_lines WHERE line_id BETWEEN 0 AND 9223372036854775807"
WRITE_STORE_TABLE_SQL = "SELECT line_id, value FROM customer_lines"


def read_store_table(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = LINE_ID_MAX,
                     ranges: int = 4) -> DataFrame:
    """The customer lines with ``lo <= line_id <= hi``, read as a store table in parallel ranges of line_id.

    The range filters and the column list reach the parquet scans, so row
    groups outside a range are skipped.  The table's own lowest and highest
    id, which parquet footers hold, set the stride.
    """
    source = {"path": table_path(tables_dir, "customer_lines")}
    first, last = read_rows(spark, "parquet", source).agg(F.min("line_id"), F.max("line_id")).first()
    return read_rows(spark, "parquet", source, columns=["line_id", "value"], where=F.col("line_id").between(lo, hi),
                     partition_column="line_id", lower_bound=max(lo, first or 0), upper_bound=min(hi, last or 0),
                     num_partitions=ranges)


def write_store_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """Write the customer lines to a store table; return the table read back."""
    target = {"path": out_dir or new_run_dir(spark, "store-table")}
    rows = spark.read.parquet(table_path(tables_dir, "customer_lines")).select("line_id", "value")
    write_rows(rows, "parquet", target, mode)
    return read_rows(spark, "parquet", target)


def anonymize_store_table(spark: SparkSession, source_format: str, source_options: dict[str, str],
                          target_format: str, target_options: dict[str, str],
                          run_id: str | None = None, mode: str = "overwrite",
                          partition_column: str | None = None, lower_bound: int | None = None,
                          upper_bound: int | None = None, num_partitions: int | None = None) -> None:
    """Read customers from a store table, mask and tokenize them, write another.

    The source has card, cell and ts columns (and any key columns, which are
    kept).  For JDBC sources the read is split into ranges of
    ``partition_column``.
    """
    rows = read_rows(spark, source_format, source_options, partition_column=partition_column,
                     lower_bound=lower_bound, upper_bound=upper_bound, num_partitions=num_partitions)
    write_rows(anonymize(rows, run_id), target_format, target_options, mode)
