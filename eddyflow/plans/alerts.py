"""Alerts on the sensor feed: silent sensors, frost and faulty thermometers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.ingest import SENSOR_COUNTED, accepted
from eddyflow.operators.machine import StateMachine, machine_states
from eddyflow.operators.scan import Agg, running
from eddyflow.plans import sensors
from eddyflow.plans import sql as q
from eddyflow.streaming.jobs import run
from eddyflow.streaming.replay import replayed
from eddyflow.streaming.silence import silences, timers_enabled


def run_silent_sensor_alerts(
    lines: DataFrame, output: str, checkpoint: str, after: str = "60 seconds", **kw
) -> StreamingQuery:
    """Write an alert for every sensor without a reading for longer than ``after``.

    Every line moves the clock, also one that is no reading.
    """
    readings = accepted(lines.withWatermark("arrival_ts", "0 seconds"), SENSOR_COUNTED)
    with timers_enabled(lines.sparkSession):
        return run(silences(readings, "sensor_id", "arrival_ts", "seq", "temperature", after), checkpoint, output, **kw)


def silent_sensor_alerts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute-long silence of a sensor, from the feed replayed as a stream with restarts."""

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return run_silent_sensor_alerts(stream, f"{base}/alerts", f"{base}/checkpoint", available_now=True)

    base = replayed(sensors.feed(spark, folder), sensors.ORDER, "silent_sensors", start)
    schema = "sensor_id int, last_seen timestamp, last_temperature double, alert_ts timestamp"
    return spark.read.schema(schema).parquet(f"{base}/alerts")


# Frost alarms --------------------------------------------------------------------------

def _frost(state: str, row: dict) -> str:
    if state == "calm":
        return "alarm" if row["temperature"] < 0 else "calm"
    return "calm" if row["temperature"] >= 2 else "alarm"


#: Frost raises an alarm, and only two degrees or more clear it.
FROST = StateMachine(("calm", "alarm"), _frost)


def alarms(readings: DataFrame, machine: StateMachine = FROST, chunks: int | None = None) -> DataFrame:
    """One row for each time that ``machine`` is in its state ``alarm``.

    ``readings`` and ``lowest_temperature`` count from the raising reading up to, but without,
    the clearing one.
    """
    raised, on = F.col("state_before") != "alarm", F.col("state") == "alarm"
    states = machine_states(readings, ["sensor_id"], sensors.ORDER, machine, chunks)
    met = states.where(on | ~raised)
    numbered = running(met, ["sensor_id"], sensors.ORDER, [Agg("alarm_no", "sum", (raised & on).cast("long"))])
    return numbered.groupBy("sensor_id", "alarm_no").agg(
        F.min("arrival_ts").alias("raised_ts"),
        F.max(F.when(~on, F.col("arrival_ts"))).alias("cleared_ts"),
        F.count(F.when(on, 1)).alias("readings"),
        F.min(F.when(on, F.col("temperature"))).alias("lowest_temperature"),
    )


def sensor_frost_alarms_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every frost alarm of every sensor."""
    return alarms(sensors.readings(sensors.feed(spark, folder), SENSOR_COUNTED).drop("gen_ts"))


# Faulty thermometers -------------------------------------------------------------------

def faulty_sensors(lines: DataFrame) -> DataFrame:
    """Messages of each sensor, and how often its temperature jumps by more than a degree.

    Equal lines are one message, placed at its first arrival.  Changes are exact decimals.
    """
    first = lines.groupBy("line").agg(F.min(F.struct(*sensors.ORDER)).alias("first")).select("line", "first.*")
    messages = sensors.readings(first, SENSOR_COUNTED).select("sensor_id", *sensors.ORDER, "temperature")
    # Rows rise in this order, so the one before is the largest of all earlier ones.
    row = F.struct(*sensors.ORDER, "temperature")
    paired = running(messages, ["sensor_id"], sensors.ORDER, [Agg("before", "max", row)], exclusive=True)
    # Fifteen digits tell doubles read from short decimals apart without their rounding errors.
    change = F.abs(F.round(F.col("temperature") - F.col("before.temperature"), 9))
    return paired.groupBy("sensor_id").agg(
        F.count("*").alias("messages"), F.count(F.when(change > 1, 1)).alias("jumps"), F.max(change).alias("largest_change")
    )


def faulty_sensors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps of every sensor over its whole feed."""
    return faulty_sensors(sensors.feed(spark, folder))


# Reference SQL -------------------------------------------------------------------------

_PARTS = q.jsplit("line", " ")
_READINGS = f"""
(SELECT seq, arrival_ts, sensor_id, temperature FROM (
    SELECT seq, arrival_ts, {q.int32(q.jtrim(q.piece(_PARTS, 0)))} AS sensor_id,
           {q.int64(q.jtrim(q.piece(_PARTS, 1)))} AS counter, {q.decimal(q.jtrim(q.piece(_PARTS, 2)))} AS temperature
    FROM sensor_feed)
 WHERE sensor_id IS NOT NULL AND counter IS NOT NULL AND temperature IS NOT NULL)
"""

SILENT_SENSOR_ALERTS_SQL = f"""
SELECT sensor_id, arrival_ts AS last_seen, temperature AS last_temperature, arrival_ts + INTERVAL 60 SECOND AS alert_ts
FROM (SELECT *, lead(arrival_ts) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) AS next_ts FROM {_READINGS})
WHERE coalesce(next_ts, (SELECT max(arrival_ts) FROM sensor_feed)) > arrival_ts + INTERVAL 60 SECOND
"""

SENSOR_FROST_ALARMS_SQL = f"""
WITH marked AS (  -- readings that leave the state open, 0 to under 2 degrees, take it from the last that doesn't
    SELECT *, CASE WHEN temperature < 0 THEN 1 WHEN temperature >= 2 THEN 0 END AS sets FROM {_READINGS}
), states AS (
    SELECT *, coalesce(last_value(sets IGNORE NULLS) OVER so_far, 0) AS is_on FROM marked
    WINDOW so_far AS (PARTITION BY sensor_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING)
), turns AS (
    SELECT *, coalesce(lag(is_on) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq), 0) AS was_on FROM states
), numbered AS (
    SELECT *, sum((is_on > was_on)::INT) OVER (
        PARTITION BY sensor_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS alarm_no
    FROM turns WHERE is_on = 1 OR was_on = 1
)
SELECT sensor_id, alarm_no, min(arrival_ts) AS raised_ts, max(arrival_ts) FILTER (is_on = 0) AS cleared_ts,
       count(*) FILTER (is_on = 1) AS readings, min(temperature) FILTER (is_on = 1) AS lowest_temperature
FROM numbered GROUP BY ALL
"""

FAULTY_SENSORS_SQL = f"""
WITH messages AS (
    SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) AS before FROM {_READINGS}
    WHERE seq IN (SELECT arg_min(seq, (arrival_ts, seq)) FROM sensor_feed GROUP BY line)
), changes AS (
    SELECT sensor_id, abs(temperature::DECIMAL(38, 9) - before::DECIMAL(38, 9)) AS change FROM messages
)
SELECT sensor_id, count(*) AS messages, count(*) FILTER (change > 1) AS jumps, max(change)::DOUBLE AS largest_change
FROM changes GROUP BY sensor_id
"""
