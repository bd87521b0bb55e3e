"""Topic records in Kafka's row shape.

Spark's Kafka source yields ``key, value, topic, partition, offset, timestamp,
timestampType``.  The jobs are written against that shape, so the same code
runs on a live topic (``kafka_stream``) and on a stored copy of one
(``topic_frame``).  The Kafka connector must be on the classpath for the live
forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, group_id: str | None = None, **options: str
) -> DataFrame:
    """Read one topic from the earliest offsets as a stream."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.options(**options).load()


def kafka_frame(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Read one topic from the earliest to the latest offsets as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .options(**options)
        .load()
    )


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options of a Kafka sink writing records to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def topic_frame(records: DataFrame) -> DataFrame:
    """A stored topic table (``msg_key, msg_value, topic, partition_id,
    record_offset, record_ts, ts_type``) renamed to Kafka's row shape."""
    return records.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        "topic",
        F.col("partition_id").alias("partition"),
        F.col("record_offset").alias("offset"),
        F.col("record_ts").alias("timestamp"),
        F.col("ts_type").alias("timestampType"),
    )
