"""Restartable streaming jobs.

Every job takes a streaming DataFrame (a replayable source: files in a
watched folder, a stored table replayed as files, or a Kafka topic), an
output folder and a checkpoint folder.  Offsets, state and the sink's
progress live in the checkpoint, so a stopped job restarted on the same
checkpoint continues without losing or repeating output.  ``run`` starts a
query; ``drain`` runs one to the end of the data available now.

Sensor jobs read streams shaped like the stored feed, ``(seq, arrival_ts,
line)``: arrival order is ``(arrival_ts, seq)``.  A line source without an
arrival column gets one from ``operators.event_time.stamp_arrival``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.functions.format import compact_bytes, tuple_line
from eddyflow.operators.ingest import (
    SENSOR_COUNTER,
    SENSOR_EVENT,
    SENSOR_READING,
    SENSOR_TEMPERATURE,
    SENSOR_VALUE,
    VALID,
    accepted,
    parse_lines,
)
from eddyflow.operators.iterate import iterate_until
from eddyflow.operators.windows import first_by, last_by, window_aggregate
from eddyflow.operators.words import tokenize
from eddyflow.streaming.keyed_table import keyed_table, save_changes
from eddyflow.streaming.sinks import (
    fan_out,
    write_batch_lines,
    write_batch_parquet,
)
from eddyflow.streaming.state import (
    CarriedState,
    apply_with_state,
    count_batch_processor,
    count_trigger_processor,
    running_average_processor,
)

ARRIVAL_ORDER = ["arrival_ts", "seq"]


def run(
    df: DataFrame,
    checkpoint: str,
    output: str | None = None,
    mode: str = "append",
    fmt: str = "parquet",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a streaming query writing to ``output`` (or ``foreach_batch``)."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
        return writer.start()
    return writer.format(fmt).start(output)


def drain(query: StreamingQuery) -> None:
    """Wait until a query has processed everything available, then stop it."""
    query.processAllAvailable()
    query.stop()


def clocked(stream: DataFrame, time: str, slack: str) -> DataFrame:
    """``stream`` with a watermark on ``time`` that every row moves, also one that a later filter drops.

    Spark runs a filter ahead of the watermark where it can, but not ahead of a generator.
    """
    rows = stream.withWatermark(time, slack)
    return rows.select(time, F.inline(F.array(F.struct(*[c for c in rows.columns if c != time]))))


# Windowed sums of the sensor feed -----------------------------------------------

def arrival_window_stream(lines: DataFrame, size, slide=None) -> DataFrame:
    """Arrival-time window sums of a stream of sensor lines (append mode).

    The watermark on ``arrival_ts`` has no slack, so a window is emitted once,
    when a later arrival passes its end.  Lines that are no reading move the
    watermark too, so a row with a time and a null line closes the windows of
    a quiet feed.
    """
    r = accepted(lines.withWatermark("arrival_ts", "0 seconds"), SENSOR_TEMPERATURE).drop("line")
    return window_aggregate(
        r,
        "arrival_ts",
        size,
        [last_by("sensor_id", *ARRIVAL_ORDER).alias("sensor_id"), F.sum("temperature").alias("temperature_sum")],
        slide=slide,
    )


def window_stats_stream(lines: DataFrame) -> DataFrame:
    """Count, sum and average of line field 1 per 5-second arrival window,
    all readings under key 0, as a stream (append mode)."""
    from eddyflow.plans.sensors import window_stats

    r = accepted(lines.withWatermark("arrival_ts", "0 seconds"), SENSOR_COUNTER).drop("line")
    return window_stats(r)


def count_trigger_stream(lines: DataFrame, every: int = 5) -> DataFrame:
    """Every ``every``-th reading of the whole feed: its id and the cumulative
    temperature sum, with the count and sum as state under one key."""
    r = accepted(lines, SENSOR_TEMPERATURE).drop("line").withColumn("_all", F.lit(0))
    fn = count_trigger_processor("sensor_id", "temperature", ARRIVAL_ORDER, every)
    out = apply_with_state(
        r, "_all", fn, "reading_count long, sensor_id int, sum double", "count long, total double"
    )
    return out.select("reading_count", "sensor_id", F.col("sum").alias("temperature_sum"))


def run_count_trigger_stream(lines: DataFrame, output: str, checkpoint: str, every: int = 5, **kw) -> StreamingQuery:
    """Every ``every``-th reading of the whole feed with the cumulative
    temperature sum, written per micro-batch to ``output``.

    Each micro-batch is numbered and summed in arrival order by the parallel
    ordered scan, offset by the count and sum carried from earlier batches
    (one row of state per batch under ``checkpoint/carry``).
    """
    from eddyflow.operators.scan import Agg, running

    carried = CarriedState(lines.sparkSession, f"{checkpoint}/carry", "n long, total double", (0, 0.0))

    def sink(batch: DataFrame, batch_id: int) -> None:
        n0, total0 = carried.before(batch_id)
        r = accepted(batch, SENSOR_TEMPERATURE).drop("line")
        scanned = running(
            r, [], ARRIVAL_ORDER,
            [Agg("_n", "count", F.lit(1)), Agg("_sum", "sum", F.col("temperature"))],
        ).select(
            (F.col("_n") + F.lit(n0)).alias("reading_count"),
            "sensor_id",
            (F.col("_sum") + F.lit(total0)).alias("temperature_sum"),
        )
        write_batch_parquet(scanned.where(F.col("reading_count") % F.lit(every) == 0), output, batch_id)
        n, total = r.agg(F.count(F.lit(1)), F.sum("temperature")).first()
        carried.save(batch_id, (n0 + int(n), total0 + float(total or 0.0)))

    return run(lines, checkpoint, foreach_batch=sink, **kw)


def session_stream(lines: DataFrame, gap="2 seconds", keyed: bool = False) -> DataFrame:
    """Arrival sessions of a stream (Spark's ``session_window``).

    A streaming session window needs a grouping key; the unkeyed form uses a
    constant one, so its sessions are merged on one task per micro-batch.
    """
    r = accepted(lines.withWatermark("arrival_ts", "0 seconds"), SENSOR_TEMPERATURE).drop("line")
    # A literal key would be folded into a global aggregation, which streaming
    # session windows reject; a key computed from a column stays a key.
    key = F.col("sensor_id") if keyed else (F.col("seq") * 0).alias("_all")
    s = r.groupBy(key, F.session_window("arrival_ts", f"{gap}").alias("session")).agg(
        last_by("sensor_id", *ARRIVAL_ORDER).alias("last_id"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature").alias("temperature_sum"),
    )
    start, end = F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end")
    if keyed:
        return s.select("sensor_id", start, end, "readings", "temperature_sum")
    return s.select(start, end, F.col("last_id").alias("sensor_id"), "temperature_sum")


def event_window_stream(lines: DataFrame, size="3 seconds", slide=None, carry: str = "first") -> DataFrame:
    """Event-time window sums under Spark's own watermark (no slack).

    ``carry`` picks the reading whose id and event time the window reports:
    the ``first`` or the ``last`` in arrival order.  Spark advances the
    watermark between micro-batches and drops rows behind it, so which late
    readings are dropped depends on how the input is cut into batches; the
    batch jobs apply the exact per-reading rule instead.
    """
    r = (
        accepted(lines, SENSOR_EVENT)
        .drop("line")
        .withColumn("event_ts", F.timestamp_millis("event_ms"))
        .withWatermark("event_ts", "0 seconds")
    )
    pick = first_by if carry == "first" else last_by
    return window_aggregate(
        r,
        "event_ts",
        size,
        [
            pick("sensor_id", *ARRIVAL_ORDER).alias("sensor_id"),
            F.sum("temperature").alias("temperature_sum"),
            pick("event_ms", *ARRIVAL_ORDER).alias("event_ms"),
        ],
        slide=slide,
    )


def run_ingest_stream(lines: DataFrame, table: str, quarantine: str, checkpoint: str, **kw) -> StreamingQuery:
    """Typed readings to ``table`` and rejected lines to ``quarantine``, both
    written per micro-batch (idempotent by batch id) from one parse."""
    cols = ["seq", "arrival_ts", "sensor_id", "gen_ts", "temperature", "event_ms"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, SENSOR_READING).persist()
        try:
            write_batch_parquet(parsed.where(F.col(VALID)).select(*cols), table, batch_id)
            write_batch_parquet(parsed.where(~F.col(VALID)).select("seq", "arrival_ts", "line"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    return run(lines, checkpoint, foreach_batch=sink, **kw)


# Windowed join of two streams ------------------------------------------------------

def people_country_join_stream(people_lines: DataFrame, country_lines: DataFrame, size, slide=None) -> DataFrame:
    """Stream-stream inner join of the people and country feeds on country id
    inside shared arrival-time windows.  Both sides carry a no-slack
    watermark on ``arrival_ts``, so Spark keeps each window's rows only until
    both watermarks pass it and emits every pair once (append mode)."""
    from eddyflow.plans.people import countries, people, people_country_join

    p = people(people_lines).withWatermark("arrival_ts", "0 seconds")
    c = countries(country_lines).withWatermark("arrival_ts", "0 seconds")
    return people_country_join(p, c, size, slide)


def run_people_country_join_stream(
    people_lines: DataFrame,
    country_lines: DataFrame,
    checkpoint: str,
    output: str,
    size="1 second",
    slide="2 seconds",
    text_output: str | None = None,
    **kw,
) -> StreamingQuery:
    """The streamed join written to a parquet table and, when ``text_output``
    is given, as ``(country_id,person,country)`` lines; each micro-batch's
    pairs are written once per sink (idempotent by batch id)."""
    pairs = people_country_join_stream(people_lines, country_lines, size, slide)
    sinks = [lambda b, i: write_batch_parquet(b, output, i)]
    if text_output:
        text = tuple_line("country_id", "person", "country")
        sinks.append(lambda b, i: write_batch_lines(b, text, text_output, i))
    return run(pairs, checkpoint, foreach_batch=fan_out(*sinks), **kw)


# Keyed state --------------------------------------------------------------------

def running_avg_stream(lines: DataFrame) -> DataFrame:
    """Per-sensor rolling average: one row per reading, state in the checkpoint."""
    r = accepted(lines, SENSOR_TEMPERATURE).drop("line")
    fn = running_average_processor("sensor_id", "temperature", ARRIVAL_ORDER, "avg_temperature", ["seq"])
    return apply_with_state(
        r, "sensor_id", fn, "seq long, sensor_id int, avg_temperature double", "n long, total double"
    )


def sensor_batches_stream(lines: DataFrame, size: int = 10) -> DataFrame:
    """Per-sensor groups of ``size`` readings with count and sum state."""
    r = accepted(lines, SENSOR_TEMPERATURE).drop("line")
    fn = count_batch_processor("sensor_id", "temperature", ARRIVAL_ORDER, size)
    out = apply_with_state(
        r,
        "sensor_id",
        fn,
        "sensor_id int, batch_no long, count long, sum double, avg double",
        "count long, total double, batches long",
    )
    return out.select(
        "sensor_id", "batch_no", "count", F.col("sum").alias("temperature_sum"), F.col("avg").alias("temperature_avg")
    )


def batch_stats_stream(lines: DataFrame, size: int = 10) -> DataFrame:
    """Groups of ``size`` readings of the whole feed under the single key 0."""
    r = accepted(lines, SENSOR_VALUE).drop("line").withColumn("key", F.lit(0))
    fn = count_batch_processor("key", "value", ARRIVAL_ORDER, size)
    out = apply_with_state(
        r,
        "key",
        fn,
        "key int, batch_no long, count long, sum double, avg double",
        "count long, total double, batches long",
    )
    return out.select(
        "batch_no", "key", "count", F.col("sum").alias("value_sum"), F.col("avg").alias("value_avg")
    )


def run_resumable_batch_stats(lines: DataFrame, output: str, checkpoint: str, size: int = 10, **kw) -> StreamingQuery:
    """Checkpointed statistics of every ``size`` readings of the whole feed.

    Each micro-batch is numbered in arrival order with the parallel ordered
    scan, offset by the count carried from earlier batches, and cut into
    groups of ``size``; complete groups are written to two sinks (text lines
    ``(batch_no,key,count,sum,avg)`` under ``output/text`` and parquet under
    ``output/table``).  The open group's count and sum and the number of
    groups emitted are the job's state: one row per micro-batch under
    ``checkpoint/carry``.  Everything is written per batch id, so a replayed
    micro-batch recomputes from the previous state and replaces only its own
    output; no micro-batch is ever gathered into one task or one group.
    """
    from eddyflow.operators.scan import Agg, running

    text = tuple_line("batch_no", "key", "count", "value_sum", "value_avg")
    carried = CarriedState(
        lines.sparkSession, f"{checkpoint}/carry", "open_count long, open_sum double, emitted long", (0, 0.0, 0)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        open_count, open_sum, emitted = carried.before(batch_id)
        r = accepted(batch, SENSOR_VALUE).drop("line")
        numbered = running(r, [], ARRIVAL_ORDER, [Agg("_n", "count", F.lit(1))])
        position = F.col("_n") + F.lit(open_count)
        grouped = numbered.withColumn("_group", F.floor((position - 1) / F.lit(size)) + 1).groupBy("_group").agg(
            F.count(F.lit(1)).alias("_rows"), F.sum("value").alias("_sum")
        )
        # The first group continues the open one: add what was carried in.
        first = F.col("_group") == F.lit(1)
        groups = grouped.select(
            "_group",
            (F.col("_rows") + F.when(first, F.lit(open_count)).otherwise(F.lit(0))).alias("count"),
            (F.col("_sum") + F.when(first, F.lit(open_sum)).otherwise(F.lit(0.0))).alias("value_sum"),
        ).persist()
        try:
            done = groups.where(F.col("count") == F.lit(size)).select(
                (F.col("_group") + F.lit(emitted)).cast("long").alias("batch_no"),
                F.lit(0).alias("key"),
                F.col("count").cast("long").alias("count"),
                "value_sum",
                (F.col("value_sum") / F.lit(size)).alias("value_avg"),
            )
            write_batch_lines(done, text, f"{output}/text", batch_id)
            write_batch_parquet(done, f"{output}/table", batch_id)
            tail = groups.where(F.col("count") < F.lit(size)).select("count", "value_sum").first()
            n_done = groups.where(F.col("count") == F.lit(size)).count()
        finally:
            groups.unpersist()
        if tail is None and n_done == 0:
            state = (open_count, open_sum, emitted)
        elif tail is None:
            state = (0, 0.0, emitted + n_done)
        else:
            state = (int(tail[0]), float(tail[1]), emitted + n_done)
        carried.save(batch_id, state)

    return run(lines, checkpoint, foreach_batch=sink, **kw)


# Word counts over a watched folder --------------------------------------------------

def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running token counts of a stream of lines (update mode)."""
    return tokenize(lines.select("line"), "line", []).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def run_word_count_stream(lines: DataFrame, output: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the count of every token in ``output``; ``word_count_table`` reads it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        save_changes(batch, output, ["token"], batch_id)

    return run(word_count_updates(lines), checkpoint, mode="update", foreach_batch=sink, **kw)


def word_count_table(spark: SparkSession, output: str) -> DataFrame:
    """The current count of every token, at the same cost after any number of micro-batches."""
    return keyed_table(spark, output, ["token"], "token string, count long")


# Feedback loop per micro-batch ------------------------------------------------------

def run_iterate_stream(
    values: DataFrame,
    start: Callable[[DataFrame], DataFrame],
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], Column],
    output: str,
    checkpoint: str,
    **kw,
) -> StreamingQuery:
    """Loop every arriving micro-batch until none of its rows is unfinished and
    append the finished rows to ``output`` (idempotent per batch)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        finished = iterate_until(start(batch), step, done)
        write_batch_parquet(finished, output, batch_id)

    return run(values, checkpoint, foreach_batch=sink, **kw)


# Topic to topic ----------------------------------------------------------------------

def topic_window_count_stream(records: DataFrame, lateness: str = "2 seconds") -> DataFrame:
    """Records per device id and 10-second window of a topic stream in
    Kafka's row shape, with the count as compact bytes; emitted in append
    mode once the record-time watermark passes the window end.

    Producer timestamps of a topic are not strictly ordered (records can be
    a little behind their neighbours, and partitions interleave), so the
    watermark trails the largest record time by ``lateness``; records later
    than that are dropped by Spark.  Every record moves the watermark, also one
    that is no event.
    """
    from eddyflow.plans.topics import parse_events

    events = parse_events(clocked(records, "timestamp", lateness))
    counts = window_aggregate(events, "timestamp", "10 seconds", [F.count(F.lit(1)).alias("count")], keys=["id"])
    return counts.select("id", "window_start", "window_end", "count", compact_bytes("count").alias("payload"))


def run_topic_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish each window's payload as a record value with no key to
    ``topic`` (Spark's Kafka sink; at-least-once delivery)."""
    out = topic_window_count_stream(records).select(F.col("payload").alias("value"))
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
