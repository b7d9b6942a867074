"""The click topic, live from Kafka or as landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilflow.schemas import TOPIC_RECORD
from veilflow.sources.tables import read_table_stream


def topic_stream_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         **options: str) -> dict[str, str]:
    """Options of a Kafka subscription that starts at the earliest offset.

    The starting position applies only when the query has no checkpoint yet;
    after that the checkpoint holds the position.  Records that expired before
    they were read stop the query, unless ``failOnDataLoss`` is set to false.
    """
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true",
            **{k: str(v) for k, v in options.items()}}


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic: key, value, topic, partition, offset, timestamp.

    Needs the Kafka connector on the classpath.  ``maxOffsetsPerTrigger`` can
    be passed in ``options`` to bound a micro-batch.
    """
    opts = topic_stream_options(servers, topic, starting_offsets, **options)
    return spark.readStream.format("kafka").options(**opts).load()


def read_landed_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as parquet files, as a stream.

    The rows have the topic's own columns (topic, partition, offset,
    arrived_at, key, value) plus ``batch_id``, the micro-batch each record
    landed in.
    """
    return read_table_stream(spark, path, TOPIC_RECORD, max_files_per_trigger,
                             max_bytes_per_trigger=max_bytes_per_trigger)
