"""Replayed streams equal their batch rule, however the feed is delivered."""

import glob
import os

import pytest
from conftest import duck
from helpers import same_rows, spark_rows

from eddyflow.plans import closing_streams, people_regions, rolling_streams, sensors, streams, strict_load
from eddyflow.sources.tables import stream_folder
from eddyflow.streaming import replay
from eddyflow.streaming.jobs import run
from eddyflow.streaming.joining import run_closing_join
from eddyflow.streaming.replay import replayed
from eddyflow.streaming.sessions import INTERVALS, merged_intervals

QUERIES = [
    (rolling_streams, "word_running_count_stream"),
    (rolling_streams, "member_running_count_stream"),
    (rolling_streams, "region_running_min_stream"),
    (rolling_streams, "user_fold_stream"),
    (rolling_streams, "region_current_population"),
    (people_regions, "people_latest_country"),
    (people_regions, "people_per_region"),
    (streams, "tumbling_arrival_stream"),
    (streams, "sensor_session_stream"),
    (closing_streams, "resend_free_readings"),
    (closing_streams, "user_process_window_stream"),
    (closing_streams, "user_window_aggregate_stream"),
    (closing_streams, "event_window_exact_stream"),
    (closing_streams, "arrival_window_late_rule"),
    (closing_streams, "relay_sessions"),
]


@pytest.mark.parametrize("module, name", QUERIES, ids=[name for _, name in QUERIES])
def test_query_equals_sql(spark, data_root, module, name):
    folder = os.path.join(data_root, "odd")
    got = getattr(module, f"{name}_query")(spark, folder).toPandas()
    same_rows(got, duck(folder).execute(getattr(module, f"{name.upper()}_SQL")).df()[list(got.columns)])


def test_many_deliveries_change_no_total(spark):
    lines = spark.createDataFrame(
        [(1, "North;Alba, 5"), (2, "North;Brod, 7"), (3, "South;Alba, 1"), (4, "no report"), (5, "North;Alba, 2"), (6, "North;, 1")],
        "line_id long, line string",
    )

    def start(stream, folder):
        return rolling_streams.run_rolling(rolling_streams.current_populations(stream), folder)

    folder = replayed(lines, ["line_id"], "totals", start, rows_per_delivery=1)
    got = spark.read.parquet(f"{folder}/table").drop("batch_id").orderBy("line_id")
    assert spark_rows(got) == [
        (1, "North", 1, 1, 5.0), (2, "North", 2, 2, 12.0), (3, "South", 1, 1, 1.0), (5, "North", 3, 2, 9.0), (6, "North", 4, 3, 10.0)
    ]


def test_a_delivery_comes_as_many_files(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)

    def start(stream, folder):
        return run(stream, f"{folder}/checkpoint", f"{folder}/out", available_now=True)

    folder = replayed(spark.range(90), ["id"], "files", start)
    deliveries = glob.glob(f"{folder.removeprefix('file:')}/ordered/delivery=*")
    assert len(deliveries) == 3 and all(len(glob.glob(f"{d}/*.parquet")) > 1 for d in deliveries)
    assert sorted(r.id for r in spark.read.parquet(f"{folder}/out").collect()) == list(range(90))


def test_many_tasks_write_a_delivery_and_deliveries_keep_the_order(spark, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)

    def start(stream, folder):
        return run(stream, f"{folder}/checkpoint", f"{folder}/out", available_now=True)

    folder = replayed(spark.range(90), ["id"], "tasks", start)
    cut = spark.read.parquet(f"{folder}/ordered").selectExpr("id", "delivery", "split(input_file_name(), 'part-')[1] AS file")
    found = {i: [r for r in cut.collect() if r.delivery == i] for i in range(3)}
    assert all(len({r.file[:5] for r in rows}) > 1 for rows in found.values())
    assert all(max(r.id for r in found[i]) < min(r.id for r in found[i + 1]) for i in range(2))


def test_messages_are_kept_on_disk(spark, scratch):
    # Made-up lines.
    rows = spark.createDataFrame([(1, "4 100 1.5"), (2, "4 100 1.5"), (3, "5 100 2.5")], "seq long, line string")
    rows.selectExpr("seq", "timestamp_seconds(seq) AS arrival_ts", "line").write.parquet(f"{scratch}/in")
    stream = stream_folder(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema)
    query = closing_streams.run_first_arrivals(stream, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True)
    query.awaitTermination()
    assert any("rocksdb" in x.lower() for x in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 3]


def test_a_window_closes_with_the_slower_feed(spark, scratch):
    def step(rows):
        made = spark.createDataFrame(rows, "side string, k int, s double, value string")
        made.selectExpr("side", "k", "timestamp_millis(bigint(s * 1000)) AS t", "value").write.mode("append").parquet(f"{scratch}/in")
        stream = stream_folder(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema)
        run_closing_join(stream, f"{scratch}/out", f"{scratch}/checkpoint", "k", "t", "2 seconds", available_now=True).awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").select("k", "left", "right").collect())

    assert step([("left", 1, 0.5, "a"), ("left", 1, 9.0, "b"), ("right", 1, 1.0, "x")]) == []
    first = [(1, "a", "x"), (1, "a", "y")]
    assert step([("right", 1, 1.5, "y"), ("right", 2, 2.0, "z")]) == first
    assert step([("left", 1, 1.9, "late"), ("right", 1, 8.5, "w")]) == first
    assert step([(None, None, 99.0, None)]) == sorted([*first, (1, "b", "w")])


def test_merged_intervals_in_small_chunks(spark):
    parts = [(10 * i, 10 * i + i % 7, 1, 1.0) for i in range(90)] + [(300, 420, 2, 0.5), (300, 420, 1, 0.5), (880, 2000, 1, 0.0)]
    found = merged_intervals(spark.createDataFrame(parts, INTERVALS), 5, chunks=9)
    merged = []
    for first, last, n, total in sorted(parts):
        if merged and first - merged[-1][1] <= 5:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]), merged[-1][2] + n, merged[-1][3] + total)
        else:
            merged.append((first, last, n, total))
    assert sorted(map(tuple, found.select("first", "last", "readings", "total").collect())) == merged


def test_strict_load_names_the_first_bad_line(spark, scratch):
    lines = spark.createDataFrame(
        [(1, 30, "4 100 1.5"), (2, 20, "4 100"), (3, 10, "x 100 1.5"), (4, 5, "4 100 2 7")], "seq long, s long, line string"
    ).selectExpr("seq", "timestamp_seconds(s) AS arrival_ts", "line")
    with pytest.raises(strict_load.BadLineError) as error:
        strict_load.load_readings(lines, f"{scratch}/readings")
    assert (error.value.seq, error.value.line) == (3, "x 100 1.5")
    assert not os.path.exists(f"{scratch}/readings")
    strict_load.load_readings(lines.where("seq IN (1, 4)"), f"{scratch}/readings")
    assert spark.read.parquet(f"{scratch}/readings").count() == 2


def test_event_times_that_no_timestamp_can_hold_are_skipped(spark):
    lines = spark.createDataFrame(
        [(1, "4 100 1.5 9223372036854775807"), (2, "4 100 2.5 1000"), (3, "4 100 1.0 -9223372036854775808")], "seq long, line string"
    ).selectExpr("seq", "timestamp_seconds(seq) AS arrival_ts", "line")
    assert [(r.sensor_id, r.temperature_sum, r.event_ms) for r in sensors.tumbling_event_sum(lines).collect()] == [(4, 2.5, 1000)]


def test_small_feed_has_few_state_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")

    def start(stream, base):
        return run(stream.groupBy("id").count(), f"{base}/checkpoint", mode="update", fmt="noop", available_now=True)

    try:
        folder = replayed(spark.range(90), ["id"], "partitions", start)
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    parts = glob.glob(f"{folder.removeprefix('file:')}/checkpoint/state/0/[0-9]*")
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
