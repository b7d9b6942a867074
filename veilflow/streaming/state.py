"""State that a stream's micro-batches add to, kept in parts that are merged as they grow in number.

Each micro-batch writes its part into new folders, then swaps the manifest,
one small file that names everything that counts.  So readers see all of a
micro-batch or nothing, and a replayed one is known by its number.  Whenever
``FAN`` parts of one size have come together they are merged into one of the
next size, so the number of parts grows with the logarithm of the number of
micro-batches, and a row is rewritten as rarely.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from veilflow.sources.tables import path_exists

FAN = 8


@dataclass
class Part:
    """The rows that some micro-batches added, and the range of batches these belong to."""

    name: str
    size: int
    low: int
    high: int


@dataclass
class Manifest:
    """What counts as of micro-batch ``epoch``: the parts, the newest summary and the newest published folder."""

    epoch: int = -1
    parts: list[Part] = field(default_factory=list)
    summary: str | None = None
    newest: str | None = None


def _hadoop_path(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage, storage.makeQualified(place)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The manifest at ``path``, or an empty one if nothing has been committed."""
    if not path_exists(spark, path):
        return Manifest()
    storage, place = _hadoop_path(spark, path)
    stream = storage.open(place)
    try:
        found = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Manifest(**{**found, "parts": [Part(**part) for part in found["parts"]]})


def swap_manifest(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Replace the manifest at ``path`` in one step: it is written beside it and renamed over it."""
    storage, place = _hadoop_path(spark, path)
    beside = place.suffix(f".{manifest.epoch}.new")
    stream = storage.create(beside, True)
    stream.write(bytearray(json.dumps(asdict(manifest)).encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(place.toUri(), spark._jsc.hadoopConfiguration()).rename(beside, place, overwrite)


def merge_parts(parts: list[Part], merge: Callable[[list[Part], str], None]) -> list[Part]:
    """``parts`` after merging ``FAN`` of one size at a time; ``merge`` writes some parts as one of a new name."""
    parts = sorted(parts, key=lambda p: -p.size)
    for size, same in groupby(parts, key=lambda p: p.size):
        same = list(same)
        if len(same) >= FAN:
            name = f"{same[-1].name}-x{size * FAN}"
            merge(same, name)
            whole = Part(name, size * FAN, min(p.low for p in same), max(p.high for p in same))
            return merge_parts([p for p in parts if p not in same] + [whole], merge)
    return parts


def read_parts(spark: SparkSession, folder: str, names: list[str], schema: str) -> DataFrame:
    """The rows of some parts; none without a part."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/{name}" for name in names))
