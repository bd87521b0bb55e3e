"""Streams that hand over each window once, when it closes, and each message once.

Each query replays its feed in order, restarts the job between deliveries,
ends with a quiet hour that closes the windows still open, and returns the
table that the job wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.custom import Accumulator, stream_groups
from eddyflow.operators.ingest import SENSOR_COUNTED, SENSOR_EVENT, SENSOR_READING, VALID, accepted, parse_lines
from eddyflow.operators.windows import first_by, last_by
from eddyflow.plans import sensors, topics
from eddyflow.plans import sql as q
from eddyflow.sources.kafka import topic_frame
from eddyflow.sources.tables import read_table
from eddyflow.streaming.accumulating import accumulated_windows
from eddyflow.streaming.closing import run_closing_windows
from eddyflow.streaming.jobs import clocked, run
from eddyflow.streaming.replay import replayed
from eddyflow.streaming.sessions import run_late_sessions
from eddyflow.streaming.silence import timers_enabled
from eddyflow.streaming.sinks import write_batch_parquet

WINDOW = ["window_start", "window_end"]
DELIVERY_ORDER = ["delivered_ts", "seq"]


def _replay(
    feed: DataFrame, order: list[str], name: str, job: Callable[..., StreamingQuery], schema: str, clock: str | None
) -> DataFrame:
    def start(stream: DataFrame, folder: str) -> StreamingQuery:
        return job(stream, f"{folder}/table", f"{folder}/checkpoint", available_now=True)

    folder = replayed(feed, order, name, start, clock)
    table = feed.sparkSession.read.schema(schema).parquet(f"{folder}/table")
    return table.select(*[c for c in table.columns if c != "batch_id"])


# Messages ----------------------------------------------------------------------------

def run_first_arrivals(lines: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Typed readings of a stream of sensor lines, each message once.

    Equal lines are one message, however far apart they arrive, and its first
    arrival is written.  The state holds every message seen, spread by line.
    """
    columns = ["arrival_ts", "seq", "sensor_id", "gen_ts", "temperature", "event_ms"]
    # One instant for each micro-batch, the same when it is replayed.
    met = accepted(lines, SENSOR_READING).withColumn("now", F.current_timestamp())
    messages = met.groupBy("line").agg(
        F.min(F.struct(*columns)).alias("first"), F.min("now").alias("met"), F.max("now").alias("met_again")
    )

    def sink(updated: DataFrame, batch_id: int) -> None:
        new = updated.where("met = met_again").select("first.*")
        write_batch_parquet(new.select("seq", "arrival_ts", *columns[2:]), output, batch_id)

    with timers_enabled(lines.sparkSession):  # on disk, as memory may not hold every message
        return run(messages, checkpoint, mode="update", foreach_batch=sink, **kw)


def resend_free_readings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings without those of lines that were sent again."""
    schema = "seq long, arrival_ts timestamp, sensor_id int, gen_ts long, temperature double, event_ms long"
    lines = sensors.feed(spark, folder)
    return _replay(lines, sensors.ORDER, "first_arrivals", run_first_arrivals, schema, clock=None)


# Windows with user functions -----------------------------------------------------------

def arrivals(lines: DataFrame) -> DataFrame:
    """Readings with their arrival in epoch milliseconds."""
    return sensors.readings(lines).withColumn("arrival_ms", F.unix_millis("arrival_ts"))


def run_user_windows(
    lines: DataFrame, output: str, checkpoint: str, fn: Callable = sensors.window_stats_function,
    out_schema: str = sensors.WINDOW_STATS_SCHEMA, **kw,
) -> StreamingQuery:
    """Call ``fn(key, rows)`` with all readings of a sensor's 5-second window when it closes."""
    schema = lines.sparkSession.createDataFrame([], out_schema).schema

    def result(closed: DataFrame) -> DataFrame:
        return stream_groups(closed, ["sensor_id", *WINDOW], fn, schema, sensors.ORDER)

    return run_closing_windows(
        lines, output, checkpoint, arrivals, "arrival_ms", sensors.ORDER, "5 seconds", result, **kw
    )


def user_process_window_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's window statistics by a user function, run as a stream."""
    lines, schema = sensors.feed(spark, folder), sensors.WINDOW_STATS_SCHEMA
    return _replay(lines, sensors.ORDER, "user_windows", run_user_windows, schema, clock="arrival_ts")


def run_user_window_aggregate(
    records: DataFrame, output: str, checkpoint: str, acc: Accumulator = topics.COUNTING, slack: str = "2 seconds", **kw
) -> StreamingQuery:
    """Aggregate the records of each device id and 10-second window through ``acc``.

    Record times may step back by up to ``slack``.  Every record moves the clock, also one
    that is no event.
    """
    events = topics.parse_events(clocked(records, "timestamp", slack))
    events = events.select("id", F.unix_millis("timestamp").alias("record_ms"))
    with timers_enabled(records.sparkSession):
        return run(accumulated_windows(events, ["id"], "record_ms", "10 seconds", acc), checkpoint, output, **kw)


def user_window_aggregate_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records per device id and 10-second window by a user's accumulator, run as a stream."""
    records = topic_frame(read_table(spark, folder, topics.TABLE))
    order = ["timestamp", "partition", "offset"]
    schema = "id string, window_start timestamp, window_end timestamp, count long"
    return _replay(records, order, "user_window_aggregate", run_user_window_aggregate, schema, clock="timestamp")


# Sums with late readings -----------------------------------------------------------------

def run_event_windows(lines: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """3-second event-time sums with the id and time of the first reading in arrival order."""

    def result(closed: DataFrame) -> DataFrame:
        return closed.groupBy(*WINDOW).agg(
            first_by("sensor_id", *sensors.ORDER).alias("sensor_id"),
            F.sum("temperature").alias("temperature_sum"),
            first_by("event_ms", *sensors.ORDER).alias("event_ms"),
        )

    def events(batch: DataFrame) -> DataFrame:
        return sensors.readings(batch, SENSOR_EVENT)

    return run_closing_windows(lines, output, checkpoint, events, "event_ms", sensors.ORDER, "3 seconds", result, **kw)


def event_window_exact_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """3-second event-time sums as a stream, each late reading judged by all before it."""
    schema = "window_start timestamp, window_end timestamp, sensor_id int, temperature_sum double, event_ms long"
    lines = sensors.feed(spark, folder)
    return _replay(lines, sensors.ORDER, "event_windows", run_event_windows, schema, clock="arrival_ts")


def run_relayed_windows(lines: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """3-second arrival-time sums of lines that a relay delivers out of arrival order,
    with the id of the last reading delivered."""

    def result(closed: DataFrame) -> DataFrame:
        return closed.groupBy(*WINDOW).agg(
            last_by("sensor_id", *DELIVERY_ORDER).alias("sensor_id"), F.sum("temperature").alias("temperature_sum")
        )

    return run_closing_windows(lines, output, checkpoint, arrivals, "arrival_ms", DELIVERY_ORDER, "3 seconds", result, **kw)


def arrival_window_late_rule_query(spark: SparkSession, folder: str) -> DataFrame:
    """3-second arrival-time sums of relayed lines without those whose window has closed."""
    schema = "window_start timestamp, window_end timestamp, sensor_id int, temperature_sum double"
    lines = read_table(spark, folder, "sensor_replay").select("seq", "delivered_ts", "arrival_ts", "line")
    return _replay(lines, DELIVERY_ORDER, "relayed_windows", run_relayed_windows, schema, clock="delivered_ts")


def run_relay_sessions(lines: DataFrame, output: str, checkpoint: str, gap="2 seconds", slack="1 hour", **kw) -> StreamingQuery:
    """Sessions of all readings that a relay delivers out of order, by their arrival.

    A row without a line says that the relay has gone quiet.
    """
    parsed = parse_lines(lines, SENSOR_COUNTED).where(F.col(VALID) | F.col("line").isNull())
    return run_late_sessions(parsed, output, checkpoint, "arrival_ts", DELIVERY_ORDER, "temperature", gap, slack, **kw)


def relay_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every session of the relayed feed; a late line can join two sessions into one."""
    schema = "session_start timestamp, session_end timestamp, readings long, temperature_sum double"
    lines = read_table(spark, folder, "sensor_replay").select("seq", "delivered_ts", "arrival_ts", "line")
    return _replay(lines, DELIVERY_ORDER, "relay_sessions", run_relay_sessions, schema, clock="delivered_ts")


# Reference SQL -----------------------------------------------------------------------------

USER_PROCESS_WINDOW_STREAM_SQL = sensors.SENSOR_WINDOW_STATS_SQL
USER_WINDOW_AGGREGATE_STREAM_SQL = topics.USER_WINDOW_AGGREGATE_SQL
EVENT_WINDOW_EXACT_STREAM_SQL = sensors.TUMBLING_EVENT_SUM_SQL

RESEND_FREE_READINGS_SQL = f"""
SELECT * FROM ({sensors.INGEST_READINGS_SQL})
WHERE seq IN (SELECT arg_min(seq, (arrival_ts, seq)) FROM sensor_feed GROUP BY line)
"""

_PARTS = q.jsplit("line", " ")
ARRIVAL_WINDOW_LATE_RULE_SQL = f"""
WITH readings AS (
    SELECT delivered_ts, seq, epoch_us(arrival_ts) AS us, {q.int32(q.jtrim(q.piece(_PARTS, 0)))} AS sensor_id,
           {q.decimal(q.jtrim(q.piece(_PARTS, 2)))} AS temperature
    FROM sensor_replay
), judged AS (
    SELECT *, us // 3000000 AS k, max(us) OVER (
        ORDER BY delivered_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
)
SELECT {q.ts_from_us('k * 3000000')} AS window_start, {q.ts_from_us('k * 3000000 + 3000000')} AS window_end,
       arg_max(sensor_id, (delivered_ts, seq)) AS sensor_id, sum(temperature) AS temperature_sum
FROM judged WHERE newest IS NULL OR k * 3000000 + 3000000 > newest GROUP BY k
"""

RELAY_SESSIONS_SQL = f"""
WITH readings AS (
    SELECT delivered_ts, seq, epoch_us(arrival_ts) AS us, {q.decimal(q.jtrim(q.piece(_PARTS, 2)))} AS temperature
    FROM sensor_replay
    WHERE {q.int32(q.jtrim(q.piece(_PARTS, 0)))} IS NOT NULL AND {q.int64(q.jtrim(q.piece(_PARTS, 1)))} IS NOT NULL
), judged AS (
    SELECT *, max(us) OVER (ORDER BY delivered_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM readings WHERE temperature IS NOT NULL
), opened AS (
    SELECT *, coalesce(us - lag(us) OVER (ORDER BY us, seq) > 2000000, true)::INT AS opens
    FROM judged WHERE newest IS NULL OR us >= newest - 3600000000
), numbered AS (
    SELECT *, sum(opens) OVER (ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT {q.ts_from_us('min(us)')} AS session_start, {q.ts_from_us('max(us) + 2000000')} AS session_end,
       count(*) AS readings, sum(temperature) AS temperature_sum
FROM numbered GROUP BY session
"""
