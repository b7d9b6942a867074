"""Binary files that tasks write to and read from storage shared by the cluster."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from veilflow.session import new_run_dir


def open_storage(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URL or absolute path, and the path within it."""
    return fs.FileSystem.from_uri(url)


def attempt_file(folder: str, suffix: str) -> str:
    """A file URL that no other task attempt uses, so a retried task never meets its own leftovers."""
    task = TaskContext.get()
    return posixpath.join(folder, f"part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and tasks with side effects (such as writing files) do not
    run again.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
