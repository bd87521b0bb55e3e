"""Stream jobs: batch equals stream, and a stop/restart loses and repeats nothing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddyflow.plans import seeds, sensors, text
from eddyflow.sources.tables import read_table, stream_folder
from eddyflow.streaming import jobs
from eddyflow.streaming.sinks import latest_per_key

from helpers import same_rows


def deliver(df, folder, parts, start=0, stop=None):
    """Write ``df`` (already in delivery order) as ``parts`` parquet files,
    files ``start``..``stop`` only, with increasing modification times."""
    pdf = df.toPandas()
    for c, dtype in pdf.dtypes.items():
        if str(dtype).startswith("datetime64"):
            pdf[c] = pdf[c].dt.tz_localize("UTC") if pdf[c].dt.tz is None else pdf[c]
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // parts)
    for i in range(start, parts if stop is None else stop):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        table = pa.Table.from_pandas(chunk, schema=pa.Schema.from_pandas(chunk, preserve_index=False), preserve_index=False)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return df.schema


def sensor_feed(spark, small):
    return read_table(spark, small, "sensor_feed").orderBy("arrival_ts", "seq")


def run_in_two_parts(spark, scratch, source_df, make_query, parts=4):
    """Deliver half the files, drain, stop; deliver the rest, restart, drain."""
    src = os.path.join(scratch, "in")
    half = parts // 2
    for start, stop in ((0, half), (half, parts)):
        schema = deliver(source_df, src, parts, start, stop)
        stream = stream_folder(spark, src, schema, max_files_per_trigger=1)
        make_query(stream).awaitTermination()


def test_running_average_stream_restart(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run(jobs.running_avg_stream(s), ckpt, out, available_now=True),
    )
    got = spark.read.parquet(out)
    expected = sensors.sensor_running_avg(sensors.readings(read_table(spark, small, "sensor_feed")))
    same_rows(got.toPandas(), expected.toPandas())


def test_keyed_state_stream_restart(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run(jobs.sensor_batches_stream(s), ckpt, out, available_now=True),
        parts=6,
    )
    expected = sensors.sensor_count_batches(sensors.readings(read_table(spark, small, "sensor_feed")))
    same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_resumable_batch_stats_restart_two_sinks(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run_resumable_batch_stats(s, out, ckpt, available_now=True),
    )
    table = spark.read.parquet(f"{out}/table").drop("batch_id")
    from eddyflow.operators.ingest import SENSOR_VALUE

    expected = sensors.batch_stats(sensors.readings(read_table(spark, small, "sensor_feed"), SENSOR_VALUE))
    same_rows(table.toPandas(), expected.toPandas())
    lines = spark.read.text(f"{out}/text").count()
    assert lines == table.count() > 0


def test_word_count_stream_restart(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    lines = read_table(spark, small, "text_lines").orderBy("line_id")
    run_in_two_parts(spark, scratch, lines, lambda s: jobs.run_word_count_stream(s, out, ckpt, available_now=True))
    got = latest_per_key(spark.read.parquet(out), ["token"]).select("token", "count")
    expected = text.word_count_final(read_table(spark, small, "text_lines"))
    same_rows(got.toPandas(), expected.toPandas())


def test_iterate_stream_restart(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    values = read_table(spark, small, "seed_values")
    run_in_two_parts(
        spark, scratch, values,
        lambda s: jobs.run_iterate_stream(s, seeds.start_rows, seeds.decrement, seeds.divisible_by_four, out, ckpt,
                                          available_now=True),
    )
    got = spark.read.parquet(out).select("seed", "value", "steps")
    expected = seeds.iterate_to_multiple_of_four(values)
    same_rows(got.toPandas(), expected.toPandas())


def test_arrival_window_stream_equals_batch(spark, small, scratch):
    feed = sensor_feed(spark, small)
    last = feed.agg(F.max("arrival_ts")).first()[0]
    # A sentinel reading far in the future closes the last real window.
    sentinel = spark.createDataFrame([(10**9, last + dt.timedelta(days=1), "0 0 0.0 0")], feed.schema)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_parts(
        spark, scratch, feed.unionByName(sentinel),
        lambda s: jobs.run(jobs.arrival_window_stream(s, "3 seconds"), ckpt, out, available_now=True),
    )
    got = spark.read.parquet(out)
    expected = sensors.arrival_window_sum(sensors.readings(read_table(spark, small, "sensor_feed")), "3 seconds")
    same_rows(got.toPandas(), expected.toPandas())


def test_event_window_stream_runs(spark, small, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run(jobs.event_window_stream(s), ckpt, out, available_now=True),
    )
    got = spark.read.parquet(out)
    assert got.columns == ["window_start", "window_end", "sensor_id", "temperature_sum", "event_ms"]
    # Windows are emitted once each.
    assert got.count() == got.select("window_start").distinct().count() > 0


def with_sentinel(spark, feed):
    last = feed.agg(F.max("arrival_ts")).first()[0]
    # A sentinel reading far in the future closes every open window and session.
    sentinel = spark.createDataFrame([(10**9, last + dt.timedelta(days=1), "0 0 0.0 0")], feed.schema)
    return feed.unionByName(sentinel), last


def test_sliding_and_stats_streams_equal_batch(spark, small, scratch):
    feed, _ = with_sentinel(spark, sensor_feed(spark, small))
    out1, out2 = os.path.join(scratch, "sliding"), os.path.join(scratch, "stats")
    run_in_two_parts(
        spark, scratch, feed,
        lambda s: jobs.run(jobs.arrival_window_stream(s, "5 seconds", "3 seconds"), out1 + "_ck", out1, available_now=True),
    )
    batch = read_table(spark, small, "sensor_feed")
    same_rows(spark.read.parquet(out1).toPandas(),
              sensors.arrival_window_sum(sensors.readings(batch), "5 seconds", "3 seconds").toPandas())
    run_in_two_parts(
        spark, os.path.join(scratch, "b"), feed,
        lambda s: jobs.run(jobs.window_stats_stream(s), out2 + "_ck", out2, available_now=True),
    )
    same_rows(spark.read.parquet(out2).toPandas(), sensors.window_stats_query(spark, small).toPandas())


@pytest.mark.parametrize("keyed", [False, True])
def test_session_stream_equals_batch(spark, small, scratch, keyed):
    feed, last = with_sentinel(spark, sensor_feed(spark, small))
    out = os.path.join(scratch, "out")
    run_in_two_parts(
        spark, scratch, feed,
        lambda s: jobs.run(jobs.session_stream(s, keyed=keyed), out + "_ck", out, available_now=True),
    )
    got = spark.read.parquet(out).where(F.col("session_start") <= F.lit(last))
    batch = sensors.readings(read_table(spark, small, "sensor_feed"))
    expected = sensors.sensor_session_sum(batch) if keyed else sensors.session_sum(batch)
    same_rows(got.toPandas(), expected.toPandas())


def test_count_trigger_stream_restart(spark, small, scratch):
    out = os.path.join(scratch, "out")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run(jobs.count_trigger_stream(s), out + "_ck", out, available_now=True),
        parts=5,
    )
    expected = sensors.count_trigger_sum_query(spark, small).toPandas()
    same_rows(spark.read.parquet(out).toPandas(), expected)
    # The parallel form: each micro-batch scanned in parallel, one row carried.
    out2 = os.path.join(scratch, "out2")
    run_in_two_parts(
        spark, os.path.join(scratch, "b"), sensor_feed(spark, small),
        lambda s: jobs.run_count_trigger_stream(s, out2, out2 + "_ck", available_now=True),
        parts=5,
    )
    same_rows(spark.read.parquet(out2).drop("batch_id").toPandas(), expected)


def test_sliding_event_stream_runs(spark, small, scratch):
    out = os.path.join(scratch, "out")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run(jobs.event_window_stream(s, "5 seconds", "3 seconds", carry="last"), out + "_ck", out,
                           available_now=True),
    )
    got = spark.read.parquet(out)
    assert got.count() == got.select("window_start").distinct().count() > 0


def test_ingest_stream_splits_typed_and_quarantine(spark, small, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    run_in_two_parts(
        spark, scratch, sensor_feed(spark, small),
        lambda s: jobs.run_ingest_stream(s, table, quarantine, os.path.join(scratch, "ck"), available_now=True),
    )
    same_rows(spark.read.parquet(table).drop("batch_id").toPandas(), sensors.ingest_readings_query(spark, small).toPandas())
    same_rows(spark.read.parquet(quarantine).drop("batch_id").toPandas(),
              sensors.sensor_feed_rejects_query(spark, small).toPandas())


def test_join_stream_equals_batch_with_text_output(spark, small, scratch):
    from eddyflow.plans import people

    ppl = read_table(spark, small, "people_feed").orderBy("arrival_ts", "seq")
    cty = read_table(spark, small, "country_feed").orderBy("arrival_ts", "seq")
    deliver(ppl, os.path.join(scratch, "p"), 3)
    deliver(cty, os.path.join(scratch, "c"), 3)
    out, txt = os.path.join(scratch, "out"), os.path.join(scratch, "txt")
    q = jobs.run_people_country_join_stream(
        stream_folder(spark, os.path.join(scratch, "p"), ppl.schema, 1),
        stream_folder(spark, os.path.join(scratch, "c"), cty.schema, 1),
        os.path.join(scratch, "ck"), out, text_output=txt, available_now=True,
    )
    q.awaitTermination()
    expected = people.people_country_window_join_query(spark, small)
    got = spark.read.parquet(out).drop("batch_id") if os.path.exists(out) else spark.createDataFrame([], expected.schema)
    same_rows(got.toPandas(), expected.toPandas())
    if expected.count():
        assert spark.read.text(txt).count() == expected.count()


def test_line_stream_of_a_watched_folder(spark, scratch):
    from eddyflow.operators.event_time import stamp_arrival
    from eddyflow.sources.text import line_stream

    src = os.path.join(scratch, "texts")
    os.makedirs(src)
    for i, body in enumerate(["a b\nc\n", "d\n\ne f g\n"]):
        with open(os.path.join(src, f"f{i}.txt"), "w") as f:
            f.write(body)
    lines = stamp_arrival(line_stream(spark, src))
    out = os.path.join(scratch, "out")
    jobs.run(jobs.word_count_updates(lines), out + "_ck", foreach_batch=lambda b, i: b.write.mode("overwrite").parquet(
        f"{out}/batch_id={i}"), mode="update", available_now=True).awaitTermination()
    got = {r["token"]: r["count"] for r in latest_per_key(spark.read.parquet(out), ["token"]).collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "g": 1}


def test_event_window_stream_equals_batch_without_late_rows(spark, scratch):
    # Made-up readings whose event times never go backwards, then a sentinel
    # reading far in the future that closes every window.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t0_ms = 1704067200000
    rows = [(i, t0 + dt.timedelta(seconds=i), f"{i % 3} 0 {10 + i} {t0_ms + 700 * i}") for i in range(40)]
    rows.append((99, t0 + dt.timedelta(days=1), f"0 0 0.0 {t0_ms + 86_400_000}"))
    feed = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string")
    out = os.path.join(scratch, "out")
    run_in_two_parts(
        spark, scratch, feed,
        lambda s: jobs.run(jobs.event_window_stream(s), out + "_ck", out, available_now=True),
    )
    got = spark.read.parquet(out).where(F.col("event_ms") < F.lit(t0_ms + 86_400_000))
    expected = sensors.tumbling_event_sum(feed.where(F.col("seq") < 99))
    same_rows(got.toPandas(), expected.toPandas())


def test_topic_window_count_stream_equals_batch(spark, small, scratch):
    from eddyflow.plans import topics
    from eddyflow.sources.kafka import topic_frame

    stored = read_table(spark, small, "topic_records").orderBy("record_ts", "partition_id", "record_offset")
    last = stored.agg(F.max("record_ts")).first()[0]
    # A made-up sentinel record far in the future closes every window.
    sentinel = spark.createDataFrame(
        [(None, b"sentinel;x", "device-events", 0, 10**9, last + dt.timedelta(days=1), 0)], stored.schema
    )
    out = os.path.join(scratch, "out")
    run_in_two_parts(
        spark, scratch, stored.unionByName(sentinel),
        lambda s: jobs.run(jobs.topic_window_count_stream(topic_frame(s)), out + "_ck", out, available_now=True),
    )
    got = spark.read.parquet(out).where(F.col("id") != "sentinel")
    same_rows(got.toPandas(), topics.topic_id_window_count_query(spark, small).toPandas())
