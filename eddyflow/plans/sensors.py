"""Jobs over the sensor feed (``sensor_feed``: seq, arrival_ts, line).

A line is ``<sensor_id> <gen_ts> <temperature> [<event_ms>]``.  Arrival order
is ``(arrival_ts, seq)``; ``arrival_ts`` is the processing-time clock of the
arrival-time windows and ``event_ms`` the event-time clock.  Lines that do not
fit a job's layout are skipped by the analytics and kept by the quarantine.

Every function here works on a batch DataFrame; the stream forms are in
``eddyflow.streaming.jobs`` and share the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.operators.counting import count_batches, count_trigger
from eddyflow.operators.custom import user_fold, user_process_window
from eddyflow.operators.event_time import event_windows, feed_watermark, on_time, with_window_bounds
from eddyflow.operators.ingest import (
    SENSOR_COUNTER,
    SENSOR_EVENT,
    SENSOR_READING,
    SENSOR_TEMPERATURE,
    Layout,
    accepted,
    rejected,
)
from eddyflow.operators.running import running_avg, running_min
from eddyflow.operators.windows import first_by, last_by, session_aggregate, window_aggregate
from eddyflow.plans import sql as q
from eddyflow.sources.tables import read_table

TABLE = "sensor_feed"
ORDER = ["arrival_ts", "seq"]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sensor feed ``(seq, arrival_ts, line)``."""
    return read_table(spark, folder, TABLE).select("seq", "arrival_ts", "line")


def readings(lines: DataFrame, layout: Layout = SENSOR_TEMPERATURE) -> DataFrame:
    """Parsed readings ``(seq, arrival_ts, <layout fields>)``; bad lines skipped."""
    return accepted(lines, layout).drop("line")


# Ingest, quarantine and stamping ---------------------------------------------

def ingest_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the full layout; ``event_ms`` null for three-field lines."""
    return readings(lines, SENSOR_READING).select(
        "seq", "arrival_ts", "sensor_id", "gen_ts", "temperature", "event_ms"
    )


def ingest_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings; ``event_ms`` is null for three-field lines."""
    return ingest_readings(feed(spark, folder))


def sensor_feed_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that fail the typed readings layout, as given."""
    return rejected(feed(spark, folder), SENSOR_READING).select("seq", "arrival_ts", "line")


def stamp_arrival_time(lines: DataFrame) -> DataFrame:
    """Append the arrival time in epoch milliseconds to every raw line."""
    ms = F.unix_millis("arrival_ts")
    return lines.select("seq", ms.alias("arrival_ms"), F.concat("line", F.lit(" "), ms.cast("string")).alias("stamped"))


def stamp_arrival_time_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with its arrival time in epoch milliseconds appended."""
    return stamp_arrival_time(feed(spark, folder))


# Arrival-time windows -----------------------------------------------------------

def arrival_window_sum(r: DataFrame, size, slide=None) -> DataFrame:
    """Per window of all sensors: id of the last reading and temperature sum."""
    return window_aggregate(
        r,
        "arrival_ts",
        size,
        [last_by("sensor_id", *ORDER).alias("sensor_id"), F.sum("temperature").alias("temperature_sum")],
        slide=slide,
    )


def tumbling_arrival_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """3-second arrival windows over all sensors."""
    return arrival_window_sum(readings(feed(spark, folder)), "3 seconds")


def sliding_arrival_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """5-second arrival windows starting every 3 seconds."""
    return arrival_window_sum(readings(feed(spark, folder)), "5 seconds", "3 seconds")


def window_stats(r: DataFrame) -> DataFrame:
    """Count, sum and average of ``value`` per 5-second arrival window, key 0."""
    out = window_aggregate(
        r.withColumn("key", F.lit(0)),
        "arrival_ts",
        "5 seconds",
        [F.count(F.lit(1)).cast("int").alias("count"), F.sum("value").alias("value_sum")],
        keys=["key"],
    )
    return out.withColumn("value_avg", F.col("value_sum") / F.col("count"))


def window_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Window statistics of the producer counter (line field 1), all under key 0."""
    return window_stats(readings(feed(spark, folder), SENSOR_COUNTER))


def sensor_window_stats(r: DataFrame) -> DataFrame:
    """Per sensor and 5-second arrival window: count, sum and average temperature."""
    out = window_aggregate(
        r,
        "arrival_ts",
        "5 seconds",
        [F.count(F.lit(1)).alias("count"), F.sum("temperature").alias("temperature_sum")],
        keys=["sensor_id"],
    )
    return out.select(
        "sensor_id", "window_start", "window_end", "count", "temperature_sum",
        (F.col("temperature_sum") / F.col("count")).alias("temperature_avg"),
    )


def sensor_window_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5-second arrival window: count, sum and average."""
    return sensor_window_stats(readings(feed(spark, folder)))


WINDOW_STATS_SCHEMA = (
    "sensor_id int, window_start timestamp, window_end timestamp, count bigint, "
    "temperature_sum double, temperature_avg double"
)


def window_stats_function(key: tuple, rows) -> list[tuple]:
    """A user window function: all readings of one sensor and window in,
    one row of count, sum and average out."""
    sensor_id, start, end = key
    n = len(rows)
    total = float(rows["temperature"].sum())
    return [(sensor_id, start, end, n, total, total / n)]


def user_process_window_query(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor window statistics computed by a user window function."""
    r = readings(feed(spark, folder)).select("sensor_id", "arrival_ts", "temperature")
    return user_process_window(r, ["sensor_id"], "arrival_ts", "5 seconds", window_stats_function, WINDOW_STATS_SCHEMA)


# Sessions -------------------------------------------------------------------------

def session_sum(r: DataFrame, **kw) -> DataFrame:
    """Feed-wide sessions (2 s gap): start, end, last id, temperature sum."""
    out = session_aggregate(
        r.select("seq", "arrival_ts", "sensor_id", "temperature"),
        [],
        "arrival_ts",
        ORDER,
        "2 seconds",
        [last_by("sensor_id", *ORDER).alias("sensor_id"), F.sum("temperature").alias("temperature_sum")],
        **kw,
    )
    return out.select("session_start", "session_end", "sensor_id", "temperature_sum")


def session_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over all sensors, closed by two seconds without readings."""
    return session_sum(readings(feed(spark, folder)))


def sensor_session_sum(r: DataFrame, **kw) -> DataFrame:
    """Per-sensor sessions (2 s gap): start, end, readings, temperature sum."""
    out = session_aggregate(
        r.select("seq", "arrival_ts", "sensor_id", "temperature"),
        ["sensor_id"],
        "arrival_ts",
        ORDER,
        "2 seconds",
        [F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")],
        **kw,
    )
    return out.select("sensor_id", "session_start", "session_end", "readings", "temperature_sum")


def sensor_session_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor sessions closed by two seconds without that sensor's readings."""
    return sensor_session_sum(readings(feed(spark, folder)))


# Count windows ----------------------------------------------------------------------

def count_trigger_sum(r: DataFrame, **kw) -> DataFrame:
    """Every fifth parsed reading of the feed with its cumulative sum."""
    out = count_trigger(r, [], ORDER, "temperature", 5, "temperature_sum", "reading_count", **kw)
    return out.select("reading_count", "sensor_id", "temperature_sum")


def count_trigger_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every fifth reading of the feed: its id and the cumulative sum so far."""
    return count_trigger_sum(readings(feed(spark, folder)))


def keyed_count_trigger_sum(r: DataFrame, **kw) -> DataFrame:
    """Every fifth reading of each sensor with the sensor's cumulative sum."""
    out = count_trigger(r, ["sensor_id"], ORDER, "temperature", 5, "temperature_sum", "reading_count", **kw)
    return out.select("sensor_id", "reading_count", "temperature_sum")


def keyed_count_trigger_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every fifth reading of each sensor: the sensor's cumulative sum."""
    return keyed_count_trigger_sum(readings(feed(spark, folder)))


def sensor_count_batches(r: DataFrame, **kw) -> DataFrame:
    """Each sensor's consecutive groups of ten readings: count, sum, average."""
    out = count_batches(r, ["sensor_id"], ORDER, "temperature", 10, "temperature_sum", "temperature_avg", **kw)
    return out.select("sensor_id", "batch_no", "count", "temperature_sum", "temperature_avg")


def sensor_count_batches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, groups of ten consecutive readings: count, sum, average."""
    return sensor_count_batches(readings(feed(spark, folder)))


def batch_stats(r: DataFrame, **kw) -> DataFrame:
    """Groups of ten readings of the whole feed (one key, 0), in arrival order."""
    out = count_batches(r.withColumn("key", F.lit(0)), ["key"], ORDER, "value", 10, **kw)
    return out.select("batch_no", "key", "count", "value_sum", "value_avg")


# Running aggregates ---------------------------------------------------------------------

def sensor_running_avg(r: DataFrame, **kw) -> DataFrame:
    """``(seq, sensor_id, avg_temperature)`` after every reading."""
    return running_avg(r, ["sensor_id"], ORDER, "temperature", "avg_temperature", **kw).select(
        "seq", "sensor_id", "avg_temperature"
    )


def sensor_running_avg_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling average temperature per sensor, one row per reading."""
    return sensor_running_avg(readings(feed(spark, folder)))


def sensor_running_min(r: DataFrame, **kw) -> DataFrame:
    """``(seq, sensor_id, min_temperature)`` after every reading."""
    return running_min(r, ["sensor_id"], ORDER, "temperature", "min_temperature", **kw).select(
        "seq", "sensor_id", "min_temperature"
    )


def sensor_running_min_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling minimum temperature per sensor, one row per reading."""
    return sensor_running_min(readings(feed(spark, folder)))


def carry_last_and_add(acc: tuple, row: dict) -> tuple:
    """A user reduce: keep the newest id, add the temperatures."""
    return (row["sensor_id"], acc[1] + row["temperature"])


def seed_reading(row: dict) -> tuple:
    """The first reading of a sensor seeds the fold: (id, temperature)."""
    return (row["sensor_id"], row["temperature"])


def user_reduce_fold(r: DataFrame) -> DataFrame:
    """The per-sensor fold ``(last id, sum)`` emitted after every reading."""
    return user_fold(
        r.select("seq", "arrival_ts", "sensor_id", "temperature"),
        ["sensor_id"],
        ORDER,
        seed_reading,
        carry_last_and_add,
        "sensor_id int, temperature_sum double",
        emit=["seq"],
    )


def user_reduce_fold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor left fold (last id, running sum) after every reading."""
    return user_reduce_fold(readings(feed(spark, folder)))


# Event time -----------------------------------------------------------------------------

def timed_readings(lines: DataFrame, size, slide=None, **kw) -> DataFrame:
    """Readings with event time, the feed watermark they meet, and one row per
    event-time window they fall in (``window_start_ms``, ``window_end_ms``)."""
    r = readings(lines, SENSOR_EVENT)
    marked = feed_watermark(r, "event_ms", ORDER, **kw)
    return event_windows(marked, "event_ms", size, slide)


def tumbling_event_sum(lines: DataFrame, **kw) -> DataFrame:
    """3-second event-time windows; late readings dropped; first kept reading carried."""
    kept = timed_readings(lines, "3 seconds", **kw).where(on_time())
    out = kept.groupBy("window_start_ms", "window_end_ms").agg(
        first_by("sensor_id", *ORDER).alias("sensor_id"),
        F.sum("temperature").alias("temperature_sum"),
        first_by("event_ms", *ORDER).alias("event_ms"),
    )
    return with_window_bounds(out).select("window_start", "window_end", "sensor_id", "temperature_sum", "event_ms")


def tumbling_event_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """3-second event-time windows; late readings dropped; first reading kept."""
    return tumbling_event_sum(feed(spark, folder))


def sliding_event_sum(lines: DataFrame, **kw) -> DataFrame:
    """5-second event-time windows every 3 seconds; last kept reading carried."""
    kept = timed_readings(lines, "5 seconds", "3 seconds", **kw).where(on_time())
    out = kept.groupBy("window_start_ms", "window_end_ms").agg(
        last_by("sensor_id", *ORDER).alias("sensor_id"),
        F.sum("temperature").alias("temperature_sum"),
        last_by("event_ms", *ORDER).alias("event_ms"),
    )
    return with_window_bounds(out).select("window_start", "window_end", "sensor_id", "temperature_sum", "event_ms")


def sliding_event_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """5-second event-time windows every 3 seconds; late readings dropped."""
    return sliding_event_sum(feed(spark, folder))


def late_readings(lines: DataFrame, **kw) -> DataFrame:
    """Readings dropped by the 3-second event-time windows, with their watermark."""
    late = timed_readings(lines, "3 seconds", **kw).where(~on_time())
    return with_window_bounds(late).select("seq", "sensor_id", "event_ms", "window_start", "watermark_ms")


def late_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Side output: readings the 3-second event-time windows drop as late."""
    return late_readings(feed(spark, folder))


def sensor_tumbling_event_sum(lines: DataFrame, **kw) -> DataFrame:
    """Per-sensor 3-second event-time windows under the feed watermark."""
    kept = timed_readings(lines, "3 seconds", **kw).where(on_time())
    out = kept.groupBy("sensor_id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")
    )
    return with_window_bounds(out).select("sensor_id", "window_start", "window_end", "readings", "temperature_sum")


def sensor_tumbling_event_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 3-second event-time windows under the feed-wide watermark."""
    return sensor_tumbling_event_sum(feed(spark, folder))


# Reference SQL ------------------------------------------------------------------------------

_P = q.jsplit("line", " ")


def _field(i: int) -> str:
    return q.jtrim(q.piece("p", i))


_TEMPERATURE_READINGS = f"""
(SELECT seq, arrival_ts, sensor_id, temperature FROM (
   SELECT seq, arrival_ts, {q.int32(_field(0))} AS sensor_id, {q.decimal(_field(2))} AS temperature
   FROM (SELECT seq, arrival_ts, {_P} AS p FROM sensor_feed))
 WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL)
"""

_FULL_READINGS = f"""
(SELECT seq, arrival_ts, {q.int32(_field(0))} AS sensor_id, {q.int64(_field(1))} AS gen_ts,
        {q.decimal(_field(2))} AS temperature, {q.int64(_field(3))} AS event_ms,
        {q.piece('p', 3)} IS NULL AS no_event, line
 FROM (SELECT seq, arrival_ts, line, {_P} AS p FROM sensor_feed))
"""

_READING_OK = "sensor_id IS NOT NULL AND gen_ts IS NOT NULL AND temperature IS NOT NULL AND (no_event OR event_ms IS NOT NULL)"

INGEST_READINGS_SQL = f"""
SELECT seq, arrival_ts, sensor_id, gen_ts, temperature, event_ms FROM {_FULL_READINGS} WHERE {_READING_OK}
"""

SENSOR_FEED_REJECTS_SQL = f"""
SELECT seq, arrival_ts, line FROM {_FULL_READINGS} WHERE NOT coalesce({_READING_OK}, false)
"""

STAMP_ARRIVAL_TIME_SQL = """
SELECT seq, epoch_us(arrival_ts) // 1000 AS arrival_ms, line || ' ' || (epoch_us(arrival_ts) // 1000)::VARCHAR AS stamped
FROM sensor_feed
"""


def _arrival_window_sql(size_s: int, slide_s: int) -> str:
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    return f"""
SELECT {q.ts_from_us('k * ' + str(slide))} AS window_start, {q.ts_from_us('k * ' + str(slide) + ' + ' + str(size))} AS window_end,
       arg_max(sensor_id, (epoch_us(arrival_ts), seq)) AS sensor_id, sum(temperature) AS temperature_sum
FROM (SELECT *, unnest(range((epoch_us(arrival_ts) - {size}) // {slide} + 1, epoch_us(arrival_ts) // {slide} + 1)) AS k
      FROM {_TEMPERATURE_READINGS})
GROUP BY k
"""


TUMBLING_ARRIVAL_SUM_SQL = _arrival_window_sql(3, 3)
SLIDING_ARRIVAL_SUM_SQL = _arrival_window_sql(5, 3)

SENSOR_WINDOW_STATS_SQL = f"""
SELECT sensor_id, {q.ts_from_us('k * 5000000')} AS window_start, {q.ts_from_us('k * 5000000 + 5000000')} AS window_end,
       count(*) AS count, sum(temperature) AS temperature_sum, sum(temperature) / count(*) AS temperature_avg
FROM (SELECT *, epoch_us(arrival_ts) // 5000000 AS k FROM {_TEMPERATURE_READINGS})
GROUP BY sensor_id, k
"""

USER_PROCESS_WINDOW_SQL = SENSOR_WINDOW_STATS_SQL

WINDOW_STATS_SQL = f"""
SELECT {q.ts_from_us('k * 5000000')} AS window_start, {q.ts_from_us('k * 5000000 + 5000000')} AS window_end,
       0 AS key, count(*)::INTEGER AS count, sum(v) AS value_sum, sum(v) / count(*) AS value_avg
FROM (SELECT epoch_us(arrival_ts) // 5000000 AS k, {q.decimal(_field(1))} AS v
      FROM (SELECT arrival_ts, {_P} AS p FROM sensor_feed))
WHERE v IS NOT NULL
GROUP BY k
"""


def _session_sql(keyed: bool) -> str:
    part = "PARTITION BY sensor_id" if keyed else ""
    key = "sensor_id, " if keyed else ""
    return f"""
SELECT {key}{q.ts_from_us('min(us)')} AS session_start, {q.ts_from_us('max(us) + 2000000')} AS session_end,
       {'count(*) AS readings' if keyed else 'arg_max(sensor_id, (us, seq)) AS sensor_id'}, sum(temperature) AS temperature_sum
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR us - prev > 2000000 THEN 1 ELSE 0 END)
                  OVER ({part} ORDER BY us, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, lag(us) OVER ({part} ORDER BY us, seq) AS prev
            FROM (SELECT *, epoch_us(arrival_ts) AS us FROM {_TEMPERATURE_READINGS})))
GROUP BY {key}sid
"""


SESSION_SUM_SQL = _session_sql(False)
SENSOR_SESSION_SUM_SQL = _session_sql(True)

COUNT_TRIGGER_SUM_SQL = f"""
SELECT reading_count, sensor_id, temperature_sum FROM (
  SELECT sensor_id,
         row_number() OVER (ORDER BY arrival_ts, seq) AS reading_count,
         sum(temperature) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_sum
  FROM {_TEMPERATURE_READINGS})
WHERE reading_count % 5 = 0
"""

KEYED_COUNT_TRIGGER_SUM_SQL = f"""
SELECT sensor_id, reading_count, temperature_sum FROM (
  SELECT sensor_id,
         row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) AS reading_count,
         sum(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_sum
  FROM {_TEMPERATURE_READINGS})
WHERE reading_count % 5 = 0
"""

SENSOR_COUNT_BATCHES_SQL = f"""
SELECT sensor_id, batch_no, count(*) AS count, sum(temperature) AS temperature_sum, sum(temperature) / 10 AS temperature_avg
FROM (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) - 1) // 10 + 1 AS batch_no
      FROM {_TEMPERATURE_READINGS})
GROUP BY sensor_id, batch_no HAVING count(*) = 10
"""

SENSOR_RUNNING_AVG_SQL = f"""
SELECT seq, sensor_id, avg(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_temperature
FROM {_TEMPERATURE_READINGS}
"""

SENSOR_RUNNING_MIN_SQL = f"""
SELECT seq, sensor_id, min(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM {_TEMPERATURE_READINGS}
"""

USER_REDUCE_FOLD_SQL = f"""
SELECT seq, sensor_id, sum(temperature) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_sum
FROM {_TEMPERATURE_READINGS}
"""

_EVENT_READINGS = f"""
(SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
 FROM (SELECT seq, arrival_ts, {q.int32(_field(0))} AS sensor_id, {q.decimal(_field(2))} AS temperature,
              {q.int64(_field(3))} AS event_ms
       FROM (SELECT seq, arrival_ts, {_P} AS p FROM sensor_feed))
 WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND event_ms IS NOT NULL)
"""


def _event_windows_sql(size_ms: int, slide_ms: int) -> str:
    return f"""
(SELECT *, k * {slide_ms} AS ws, k * {slide_ms} + {size_ms} AS we
 FROM (SELECT *, unnest(range((event_ms - {size_ms}) // {slide_ms} + 1, event_ms // {slide_ms} + 1)) AS k
       FROM {_EVENT_READINGS}))
"""


TUMBLING_EVENT_SUM_SQL = f"""
SELECT {q.ts_from_us('ws * 1000')} AS window_start, {q.ts_from_us('we * 1000')} AS window_end,
       arg_min(sensor_id, (arrival_ts, seq)) AS sensor_id, sum(temperature) AS temperature_sum,
       arg_min(event_ms, (arrival_ts, seq)) AS event_ms
FROM {_event_windows_sql(3000, 3000)}
WHERE watermark_ms IS NULL OR we > watermark_ms
GROUP BY ws, we
"""

SLIDING_EVENT_SUM_SQL = f"""
SELECT {q.ts_from_us('ws * 1000')} AS window_start, {q.ts_from_us('we * 1000')} AS window_end,
       arg_max(sensor_id, (arrival_ts, seq)) AS sensor_id, sum(temperature) AS temperature_sum,
       arg_max(event_ms, (arrival_ts, seq)) AS event_ms
FROM {_event_windows_sql(3000 + 2000, 3000)}
WHERE watermark_ms IS NULL OR we > watermark_ms
GROUP BY ws, we
"""

LATE_READINGS_SQL = f"""
SELECT seq, sensor_id, event_ms, {q.ts_from_us('ws * 1000')} AS window_start, watermark_ms
FROM {_event_windows_sql(3000, 3000)}
WHERE we <= watermark_ms
"""

SENSOR_TUMBLING_EVENT_SUM_SQL = f"""
SELECT sensor_id, {q.ts_from_us('ws * 1000')} AS window_start, {q.ts_from_us('we * 1000')} AS window_end,
       count(*) AS readings, sum(temperature) AS temperature_sum
FROM {_event_windows_sql(3000, 3000)}
WHERE watermark_ms IS NULL OR we > watermark_ms
GROUP BY sensor_id, ws, we
"""
