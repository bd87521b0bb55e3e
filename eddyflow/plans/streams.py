"""Stream jobs run end to end over the stored feeds.

Each query replays a feed table as a file stream (a replayable source),
runs the streaming job to the end of the available data with its checkpoint
in a fresh folder under the session's checkpoint root, and returns the table
the job wrote.  Jobs with state get the feed in ordered deliveries and are
restarted for each.  The same job functions (``eddyflow.streaming.jobs``) run
unchanged on live sources; these queries make their output inspectable.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.plans import people
from eddyflow.plans import seeds as seed_plans
from eddyflow.plans import sensors as sensor_plans
from eddyflow.plans import text as text_plans
from eddyflow.plans import topics
from eddyflow.plans import sql as q
from eddyflow.session import run_folder
from eddyflow.sources.kafka import topic_frame
from eddyflow.sources.tables import read_table, stream_table
from eddyflow.streaming import jobs
from eddyflow.streaming.joining import run_closing_join
from eddyflow.streaming.replay import ROWS_PER_DELIVERY, ROWS_PER_HELD_DELIVERY, replayed


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written under ``path``; no rows (same schema) when nothing was written."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _drain_to_table(df: DataFrame, spark: SparkSession, name: str, mode: str = "append") -> DataFrame:
    base = run_folder(spark, name)
    query = jobs.run(df, f"{base}/checkpoint", f"{base}/out", mode=mode, available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def _replay_readings(
    spark: SparkSession,
    folder: str,
    job: Callable[[DataFrame], DataFrame],
    name: str,
    clock: str | None = None,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
) -> DataFrame:
    """The table that ``job`` writes when the sensor feed arrives in order and
    the job is restarted between deliveries."""
    lines = read_table(spark, folder, "sensor_feed").select("seq", "arrival_ts", "line")

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return jobs.run(job(stream), f"{base}/checkpoint", f"{base}/out", available_now=True)

    base = replayed(lines, jobs.ARRIVAL_ORDER, name, start, clock, rows_per_delivery)
    return spark.read.parquet(f"{base}/out")


def event_window_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """3-second event-time window sums under Spark's streaming watermark."""
    lines = stream_table(spark, folder, "sensor_feed")
    return _drain_to_table(jobs.event_window_stream(lines), spark, "event_window_stream")


def sensor_running_avg_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor rolling average from the stateful stream, one row per reading."""
    return _replay_readings(
        spark, folder, jobs.running_avg_stream, "sensor_running_avg_stream", rows_per_delivery=ROWS_PER_HELD_DELIVERY
    )


def user_keyed_state_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor groups of ten readings from the keyed-state stream."""
    return _replay_readings(
        spark, folder, jobs.sensor_batches_stream, "user_keyed_state", rows_per_delivery=ROWS_PER_HELD_DELIVERY
    )


def resumable_batch_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Batch statistics of the checkpointed two-sink job (its parquet sink)."""
    lines = read_table(spark, folder, "sensor_feed").select("seq", "arrival_ts", "line")

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return jobs.run_resumable_batch_stats(stream, f"{base}/out", f"{base}/checkpoint", available_now=True)

    base = replayed(lines, jobs.ARRIVAL_ORDER, "resumable_batch_stats", start)
    schema = "batch_no bigint, key int, count bigint, value_sum double, value_avg double"
    return _read_or_empty(spark, f"{base}/out/table", schema).select(
        "batch_no", "key", "count", "value_sum", "value_avg"
    )


def iterate_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """The decrement-until-divisible-by-four loop run on each arriving batch."""
    values = read_table(spark, folder, "seed_values")

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return jobs.run_iterate_stream(
            stream,
            seed_plans.start_rows,
            seed_plans.decrement,
            seed_plans.divisible_by_four,
            f"{base}/out",
            f"{base}/checkpoint",
            available_now=True,
        )

    base = replayed(values, values.columns, "iterate_stream", start)
    return _read_or_empty(spark, f"{base}/out", "seed int, value int, steps int").select("seed", "value", "steps")


def word_count_stream_restart_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the text files streamed from a watched folder."""
    lines = read_table(spark, folder, "text_lines")

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return jobs.run_word_count_stream(stream, f"{base}/out", f"{base}/checkpoint", available_now=True)

    base = replayed(lines, ["file"], "word_count_stream", start)  # a file's lines arrive together
    return jobs.word_count_table(spark, f"{base}/out")


def tumbling_arrival_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """3-second arrival-window sums as a stream; the newest window closes when
    the feed has been quiet for an hour."""

    def job(lines: DataFrame) -> DataFrame:
        return jobs.arrival_window_stream(lines, "3 seconds")

    return _replay_readings(spark, folder, job, "tumbling_arrival_stream", clock="arrival_ts")


def sensor_session_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor arrival sessions as a stream (Spark's session windows)."""

    def job(lines: DataFrame) -> DataFrame:
        return jobs.session_stream(lines, keyed=True)

    return _replay_readings(spark, folder, job, "sensor_session_stream", clock="arrival_ts")


def people_country_join_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """The people/country join in 1-second windows every 2 seconds as a stream; a window's
    pairs are written once both feeds have passed its end."""
    feeds = {"left": people.people_lines(spark, folder), "right": people.country_lines(spark, folder)}
    both = reduce(DataFrame.unionByName, [lines.withColumn("side", F.lit(side)) for side, lines in feeds.items()])

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        persons = people.people(stream.where("side = 'left'")).withColumn("side", F.lit("left"))
        countries = people.countries(stream.where("side = 'right'")).withColumn("side", F.lit("right"))
        quiet = stream.where("side IS NULL").select("seq", "arrival_ts", "side")
        rows = persons.unionByName(countries).unionByName(quiet, allowMissingColumns=True).withColumnRenamed("name", "value")
        return run_closing_join(
            rows, f"{base}/table", f"{base}/checkpoint", "country_id", "arrival_ts", "1 second", "2 seconds", available_now=True
        )

    base = replayed(both, ["arrival_ts", "side", "seq"], "people_country_join_stream", start, clock="arrival_ts")
    schema = "window_start timestamp, window_end timestamp, country_id int, left string, right string"
    pairs = spark.read.schema(schema).parquet(f"{base}/table")
    return pairs.select("window_start", "window_end", "country_id", F.col("left").alias("person"), F.col("right").alias("country"))


def topic_window_count_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per device id and 10-second window counts of the topic replayed as a
    stream in Kafka's row shape, with the publishable payload; the newest
    windows close when the topic has been quiet for an hour."""
    records = topic_frame(read_table(spark, folder, "topic_records"))

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return jobs.run(jobs.topic_window_count_stream(stream), f"{base}/checkpoint", f"{base}/out", available_now=True)

    base = replayed(records, ["timestamp", "partition", "offset"], "topic_window_count_stream", start, "timestamp")
    return spark.read.parquet(f"{base}/out")


# Reference SQL: each stream job's final output equals a batch rule. ------------

SENSOR_RUNNING_AVG_STREAM_SQL = sensor_plans.SENSOR_RUNNING_AVG_SQL
USER_KEYED_STATE_SQL = sensor_plans.SENSOR_COUNT_BATCHES_SQL
ITERATE_STREAM_SQL = seed_plans.ITERATE_TO_MULTIPLE_OF_FOUR_SQL
WORD_COUNT_STREAM_RESTART_SQL = text_plans.WORD_COUNT_FINAL_SQL

_VALUES = f"""
(SELECT seq, arrival_ts, {q.decimal(q.jtrim(q.piece(q.jsplit('line', ' '), 2)))} AS v FROM sensor_feed)
"""

TUMBLING_ARRIVAL_STREAM_SQL = sensor_plans.TUMBLING_ARRIVAL_SUM_SQL
SENSOR_SESSION_STREAM_SQL = sensor_plans.SENSOR_SESSION_SUM_SQL

RESUMABLE_BATCH_STATS_SQL = f"""
SELECT batch_no, 0 AS key, count(*) AS count, sum(v) AS value_sum, sum(v) / 10 AS value_avg
FROM (SELECT v, (row_number() OVER (ORDER BY arrival_ts, seq) - 1) // 10 + 1 AS batch_no
      FROM {_VALUES} WHERE v IS NOT NULL)
GROUP BY batch_no HAVING count(*) = 10
"""
TOPIC_WINDOW_COUNT_STREAM_SQL = topics.TOPIC_ID_WINDOW_COUNT_SQL
PEOPLE_COUNTRY_JOIN_STREAM_SQL = people.PEOPLE_COUNTRY_WINDOW_JOIN_SQL
