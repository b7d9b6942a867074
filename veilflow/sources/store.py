"""Tables of an external store, read through Spark's data source API."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_store_table(spark: SparkSession, fmt: str, options: dict[str, str],
                     columns: list[str] | None = None, where: Column | str | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a store table in parallel, with a column list and a row filter.

    With ``partition_column`` the read is split into ``num_partitions`` ranges
    of that column between the bounds.  The bounds only set the stride: rows
    outside them, or without a value, are still read, each exactly once.  A
    database answers one query per range.  A file-based table is scanned once
    per range if its files follow the column's order, as each scan then skips
    the other ranges.  A table in another order is scanned once and its rows
    are dealt to the ranges.
    """
    reader = spark.read.format(fmt).options(**options)
    if partition_column and (lower_bound is None or upper_bound is None or not num_partitions):
        raise ValueError("a partitioned read needs bounds and num_partitions")
    if fmt == "jdbc" and partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if where is not None:
        df = df.where(where)
    if fmt != "jdbc" and partition_column:
        ranges = column_ranges(F.col(partition_column), lower_bound, upper_bound, num_partitions)
        if in_order(df, ranges):
            df = reduce(DataFrame.union, (df.where(part) for part in ranges))
        else:
            df = df.repartitionByRange(num_partitions, partition_column)
    if columns:
        df = df.select(*columns)
    return df


def in_order(df: DataFrame, ranges: list[Column]) -> bool:
    """Whether the parts of files that tasks read follow one another through ``ranges``.

    Such parts meet a range no more often than there are parts and ranges.
    Only the column of the ranges is read for this.
    """
    touched = [F.max(part.cast("int")) for part in ranges]
    parts = df.groupBy("_metadata.file_path", "_metadata.file_block_start").agg(
        sum(touched[1:], touched[0]).alias("touched"))
    meetings, number = parts.agg(F.sum("touched"), F.count("*")).first()
    return (meetings or 0) < number + len(ranges) or not number


def column_ranges(column: Column, lower: int, upper: int, parts: int) -> list[Column]:
    """Conditions that split all rows into at most ``parts`` ranges of ``column``; the first takes nulls."""
    cuts = sorted({lower + (upper - lower + 1) * i // parts for i in range(1, parts)} - {lower})
    if not cuts:
        return [F.lit(True)]
    return [column.isNull() | (column < cuts[0]),
            *((column >= low) & (column < high) for low, high in zip(cuts, cuts[1:])), column >= cuts[-1]]
