"""Stored parquet tables, read in batch or as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veilflow.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A file stream watches a folder or a glob pattern.  A single file is turned
    into a pattern that matches only itself, by making its last character a
    one-character class.
    """
    if path.endswith("/") or os.path.isdir(path) or any(c in path for c in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None, max_file_age: str = "36500d",
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first.

    Files dated more than ``max_file_age`` before the newest one seen are
    skipped; the default covers every file, however late it lands.  A
    micro-batch can be limited by files or by bytes, not by both.
    """
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_written(spark: SparkSession, path: str, schema: str, file_format: str = "parquet") -> DataFrame:
    """What a job has written under ``path`` so far; no rows if it has written nothing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(file_format).load(path)
