"""A Kafka topic as a stream through a Python consumer, where the cluster lacks Spark's Kafka connector.

The stream's checkpoint holds the next offset of every partition, so a
restart goes on exactly there.  Each partition's new records are cut into
ranges of offsets that tasks fetch by themselves; nothing passes through the
driver but the offsets.  The columns are those of Spark's own Kafka source.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import import_module

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

COLUMNS = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
           "timestampType int")
ARROW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                   ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])


@dataclass
class OffsetRange(InputPartition):
    """The records of one partition from ``start`` to before ``end``."""

    partition: int
    start: int
    end: int


class TopicReader(DataSourceStreamReader):
    """Plans and fetches ranges of offsets; see ``read_live_topic`` for the options."""

    def __init__(self, options: dict[str, str]):
        self.topic = options["topic"]
        self.module, _, self.consumer = options["consumer"].partition(":")
        self.starting = options["starting"]
        self.strict = options["fail_on_data_loss"] == "true"
        self.range_size, self.timeout = int(options["range_size"]), int(options["timeout_ms"])
        self.settings = {k.removeprefix("consumer."): v for k, v in options.items() if k.startswith("consumer.")}

    @contextmanager
    def connected(self) -> Iterator[tuple]:
        """A consumer of its own, and the class that names a partition for it."""
        module = import_module(self.module)
        consumer = getattr(module, self.consumer)(enable_auto_commit=False, **self.settings)
        try:
            yield consumer, module.TopicPartition
        finally:
            consumer.close()

    def ends(self, which: str) -> dict[str, int]:
        """The first (``earliest``) or next (``latest``) offset of every partition."""
        with self.connected() as (consumer, place):
            places = [place(self.topic, n) for n in sorted(consumer.partitions_for_topic(self.topic) or ())]
            found = consumer.beginning_offsets(places) if which == "earliest" else consumer.end_offsets(places)
        return {str(p.partition): offset for p, offset in found.items()}

    def initialOffset(self) -> dict:
        return self.ends(self.starting)

    def latestOffset(self) -> dict:
        return self.ends("latest")

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        """Ranges of at most ``range_size`` offsets; a partition that is new since ``start`` is read from its first."""
        added = self.ends("earliest") if end.keys() - start.keys() else {}
        return [OffsetRange(int(n), at, min(at + self.range_size, last))
                for n, last in end.items() for at in range(start.get(n, added.get(n, 0)), last, self.range_size)]

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        """Fetch a range; records that expired before they were read are an error or, if allowed, left out."""
        with self.connected() as (consumer, place):
            where = place(self.topic, partition.partition)
            first = consumer.beginning_offsets([where])[where]
            if first > partition.start and self.strict:
                raise RuntimeError(f"records {partition.start} to {min(first, partition.end) - 1} of partition "
                                   f"{partition.partition} of topic {self.topic} expired before they were read")
            consumer.assign([where])
            consumer.seek(where, max(first, partition.start))
            while (before := consumer.position(where)) < partition.end:
                records = consumer.poll(timeout_ms=self.timeout).get(where, [])
                if not records and consumer.position(where) == before:
                    raise TimeoutError(f"topic {self.topic} gave no record {before} within {self.timeout} ms")
                rows = [(r.key, r.value, r.topic, r.partition, r.offset, r.timestamp * 1000, r.timestamp_type)
                        for r in records if r.offset < partition.end]
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), ARROW.types)], schema=ARROW)


class LiveTopic(DataSource):
    """The data source behind ``read_live_topic``."""

    @classmethod
    def name(cls) -> str:
        return "live_topic"

    def schema(self) -> str:
        return COLUMNS

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(dict(self.options))


def read_live_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                    fail_on_data_loss: bool = True, range_size: int = 500_000, timeout_ms: int = 60_000,
                    consumer: str = "kafka:KafkaConsumer", **settings: str) -> DataFrame:
    """Subscribe to a topic through a Python consumer class, which every executor must be able to import.

    ``consumer`` names a module and a class with the interface of
    kafka-python's ``KafkaConsumer``; ``settings`` go to it as they are.
    ``starting`` (earliest or latest) applies until the stream has a
    checkpoint.  Records that expired before they were read stop the query
    unless ``fail_on_data_loss`` is false.  A task fetches at most
    ``range_size`` records.
    """
    spark.dataSource.register(LiveTopic)
    options = {"topic": topic, "starting": starting, "fail_on_data_loss": str(fail_on_data_loss).lower(),
               "range_size": str(range_size), "timeout_ms": str(timeout_ms), "consumer": consumer,
               **{f"consumer.{k}": v for k, v in {"bootstrap_servers": servers, **settings}.items()}}
    return spark.readStream.format("live_topic").options(**options).load()
