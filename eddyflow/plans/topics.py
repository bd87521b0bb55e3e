"""Jobs over device topic records (``topic_records``).

Records carry ``msg_value`` = ``<device_id>;<metadata>`` as UTF-8 bytes.  The
jobs are written against Kafka's row shape (``key, value, topic, partition,
offset, timestamp, timestampType``): ``sources.kafka.topic_frame`` renames a
stored table to it, and ``kafka_stream`` reads a live topic in the same shape.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.functions.format import compact_bytes
from eddyflow.functions.text import java_split, piece
from eddyflow.operators.custom import Accumulator, user_aggregate
from eddyflow.operators.windows import window_aggregate
from eddyflow.plans import sql as q
from eddyflow.sources.kafka import topic_frame
from eddyflow.sources.tables import read_table

TABLE = "topic_records"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic table in Kafka's row shape."""
    return topic_frame(read_table(spark, folder, TABLE))


def _parts(value: Column) -> Column:
    return java_split(value.cast("string"), ";")


def parse_events(frame: DataFrame) -> DataFrame:
    """Add ``id`` and ``metadata`` (pieces 0 and 1 of the value, untrimmed)
    and keep records that have both; null values are skipped."""
    return (
        frame.withColumn("_parts", _parts(F.col("value")))
        .where(piece(F.col("_parts"), 1).isNotNull())
        .withColumn("id", piece(F.col("_parts"), 0))
        .withColumn("metadata", piece(F.col("_parts"), 1))
        .drop("_parts")
    )


def event_rejects(frame: DataFrame) -> DataFrame:
    """Records with a null value or without a metadata piece."""
    return frame.where(F.col("value").isNull() | piece(_parts(F.col("value")), 1).isNull())


def ingest_topic_events(frame: DataFrame) -> DataFrame:
    """Typed events of records that parse, keyed by topic, partition and offset."""
    return parse_events(frame).select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        "id",
        "metadata",
    )


def ingest_topic_events_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events ``(topic, partition_id, record_offset, record_ts, id, metadata)``."""
    return ingest_topic_events(records(spark, folder))


def topic_record_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records, value exactly as stored."""
    return event_rejects(records(spark, folder)).select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("value").alias("msg_value"),
    )


def run_ingest_topic_events(frame: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Job: write typed events and the quarantined records as parquet."""
    ingest_topic_events(frame).write.parquet(table_path)
    event_rejects(frame).write.parquet(quarantine_path)


# Windowed counts ------------------------------------------------------------------

def id_window_count(frame: DataFrame) -> DataFrame:
    """Records per device id and 10-second window of the record time, with the
    count encoded as compact big-endian bytes (the payload to publish)."""
    events = parse_events(frame)
    counts = window_aggregate(events, "timestamp", "10 seconds", [F.count(F.lit(1)).alias("count")], keys=["id"])
    return counts.select("id", "window_start", "window_end", "count", compact_bytes("count").alias("payload"))


def topic_id_window_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records per device id and 10-second window with the byte payload."""
    return id_window_count(records(spark, folder))


def as_kafka_records(counts: DataFrame) -> DataFrame:
    """Rows for a Kafka sink: no key, the payload as the record value."""
    return counts.select(F.col("payload").alias("value"))


# A user accumulator that counts records: state is one count.
COUNTING = Accumulator(
    state_schema="n bigint",
    result_schema="count bigint",
    create=lambda: (0,),
    add=lambda acc, rows: (acc[0] + len(rows),),
    merge=lambda a, b: (a[0] + b[0],),
    result=lambda acc: (acc[0],),
)


def user_window_aggregate(frame: DataFrame, acc: Accumulator = COUNTING) -> DataFrame:
    """Per id and 10-second window counts through a user accumulator."""
    events = parse_events(frame).select(
        "id",
        F.window("timestamp", "10 seconds").start.alias("window_start"),
        F.window("timestamp", "10 seconds").end.alias("window_end"),
    )
    return user_aggregate(events, ["id", "window_start", "window_end"], acc)


def user_window_aggregate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records per id and 10-second window through a mergeable user accumulator."""
    return user_window_aggregate(records(spark, folder))


# Reference SQL ------------------------------------------------------------------------

_EVENTS = f"""
(SELECT *, {q.piece('p', 0)} AS id, {q.piece('p', 1)} AS metadata
 FROM (SELECT *, {q.jsplit('decode(msg_value)', ';')} AS p FROM topic_records))
"""

INGEST_TOPIC_EVENTS_SQL = f"""
SELECT topic, partition_id, record_offset, record_ts, id, metadata FROM {_EVENTS} WHERE metadata IS NOT NULL
"""

TOPIC_RECORD_REJECTS_SQL = f"""
SELECT topic, partition_id, record_offset, msg_value FROM {_EVENTS} WHERE metadata IS NULL
"""

USER_WINDOW_AGGREGATE_SQL = f"""
SELECT id, {q.ts_from_us('k * 10000000')} AS window_start, {q.ts_from_us('k * 10000000 + 10000000')} AS window_end,
       count(*) AS count
FROM (SELECT id, epoch_us(record_ts) // 10000000 AS k FROM {_EVENTS} WHERE metadata IS NOT NULL)
GROUP BY id, k
"""

TOPIC_ID_WINDOW_COUNT_SQL = f"""
SELECT id, window_start, window_end, count,
       unhex(lpad(hex(count), (2 * (length(bin(count)) // 8 + 1))::INTEGER, '0')) AS payload
FROM ({USER_WINDOW_AGGREGATE_SQL})
"""
