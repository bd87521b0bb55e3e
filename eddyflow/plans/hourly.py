"""Hourly temperatures of every sensor, kept up to date from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.ingest import SENSOR_TIMED, accepted, rejected
from eddyflow.plans import sensors
from eddyflow.plans import sql as q
from eddyflow.streaming.jobs import run
from eddyflow.streaming.keyed_table import keyed_table, save_changes
from eddyflow.streaming.replay import replayed

HOUR_MS = 3_600_000
KEYS = ["sensor_id", "hour_start"]
SCHEMA = (
    "sensor_id int, hour_start timestamp, readings long, "
    "min_temperature double, max_temperature double, avg_temperature double"
)


def hourly_temperatures(lines: DataFrame) -> DataFrame:
    """``SCHEMA`` for each sensor and UTC hour with a reading, from a table or a stream.

    Equal lines are one message and count once.  Temperatures are added as decimals, which
    gives the same average in any order.  The few that 28 digits cannot hold exactly are
    added as doubles, so the last digits of their averages may depend on the order.
    """
    messages = accepted(lines.select("line"), SENSOR_TIMED).dropDuplicates(["line"])
    exact = F.col("temperature").try_cast("decimal(28,17)")
    is_exact = F.coalesce(exact.cast("double") == F.col("temperature"), F.lit(False))
    hours = messages.groupBy(
        "sensor_id", F.timestamp_millis(F.col("event_ms") - F.pmod("event_ms", F.lit(HOUR_MS))).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum(F.when(is_exact, exact)).alias("exact"),
        F.sum(F.when(~is_exact, F.col("temperature"))).alias("others"),
    )
    total = F.coalesce(F.col("exact").cast("double"), F.lit(0.0)) + F.coalesce("others", F.lit(0.0))
    return hours.select(*hours.columns[:5], (total / F.col("readings")).alias("avg_temperature"))


def run_hourly_table(lines: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the hourly table in ``output`` up to date; ``hourly_table`` reads it.

    No reading is too late: it corrects its hour.  The state holds every message, spread by
    line, and one row for each sensor and hour.
    """

    def sink(changed: DataFrame, batch_id: int) -> None:
        save_changes(changed, output, KEYS, batch_id)

    return run(hourly_temperatures(lines), checkpoint, mode="update", foreach_batch=sink, **kw)


def run_hourly_rejects(lines: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Write ``seq, arrival_ts, line`` of all lines that the hourly table cannot use."""
    return run(rejected(lines.select("seq", "arrival_ts", "line"), SENSOR_TIMED), checkpoint, output, **kw)


def hourly_table(spark: SparkSession, output: str) -> DataFrame:
    """The hourly table as of the last finished micro-batch."""
    return keyed_table(spark, output, KEYS, SCHEMA)


def hourly_sensor_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures per sensor, from the feed replayed as a stream with restarts."""

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        run_hourly_rejects(stream, f"{base}/rejects", f"{base}/rejects_checkpoint", available_now=True).awaitTermination()
        return run_hourly_table(stream, f"{base}/hours", f"{base}/checkpoint", available_now=True)

    base = replayed(sensors.feed(spark, folder), sensors.ORDER, "hourly_table", start)
    return hourly_table(spark, f"{base}/hours")


_PARTS = q.jsplit("line", " ")
HOURLY_SENSOR_TABLE_SQL = f"""
WITH messages AS (
    SELECT DISTINCT line, {q.int32(q.jtrim(q.piece(_PARTS, 0)))} AS sensor_id, {q.int64(q.jtrim(q.piece(_PARTS, 1)))} AS gen_ts,
           {q.decimal(q.jtrim(q.piece(_PARTS, 2)))} AS temperature, {q.int64(q.jtrim(q.piece(_PARTS, 3)))} AS event_ms
    FROM sensor_feed
)
SELECT sensor_id, {q.ts_from_us(f'event_ms // {HOUR_MS} * {HOUR_MS} * 1000')} AS hour_start, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM messages
WHERE sensor_id IS NOT NULL AND gen_ts IS NOT NULL AND temperature IS NOT NULL
  AND event_ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
"""
