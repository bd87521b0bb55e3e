"""Tables that streams keep up to date, and accumulators that streams keep as state."""

import os
import random

from conftest import duck
from helpers import same_rows

from eddyflow.operators.custom import Accumulator
from eddyflow.plans import closing_streams, hourly
from eddyflow.sources.tables import stream_folder
from eddyflow.streaming import accumulating
from eddyflow.streaming import keyed_table as tables


def test_latest_rows_after_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "FAN", 3)
    made, latest = random.Random(5), {}
    assert tables.keyed_table(spark, scratch, ["k"], "k int, v string").collect() == []
    for batch in range(14):
        changed = {made.choice([None, *range(6)]): f"{batch}" for _ in range(batch % 4)}
        latest |= changed
        for _ in range(1 + (batch == 8)):  # the ninth is replayed
            tables.save_changes(spark.createDataFrame([*changed.items()], "k int, v string"), scratch, ["k"], batch)
        if batch in (0, 7, 8, 13):
            assert dict(map(tuple, tables.keyed_table(spark, scratch, ["k"], "k int, v string").collect())) == latest
    assert tables.current_parts(spark, scratch) == [(9, 8), (3, 11), (1, 12), (1, 13)]


def test_hours_in_any_order_and_cut(spark, scratch):
    # Made-up lines: 0.1 + 0.2 + 0.3 differs from 0.3 + 0.2 + 0.1 as doubles.
    texts = ["1 5 0.1 10", "1 5 0.2 3599999", "1 6 0.3 20", "1 5 0.1 10", "1 5 1e300 3600000", "2 5 -4 -1", "2 5 1", "2 5 1 x", "2 x 1 5"]

    def table(name, deliveries):
        for texts in deliveries:
            rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, line string")
            rows.selectExpr("seq", "timestamp_seconds(seq) AS arrival_ts", "line").write.mode("append").parquet(f"{scratch}/{name}/in")
            stream = stream_folder(spark, f"{scratch}/{name}/in", spark.read.parquet(f"{scratch}/{name}/in").schema)
            for job in (hourly.run_hourly_table, hourly.run_hourly_rejects):
                place = f"{scratch}/{name}/{job.__name__}"
                job(stream, place, f"{place}_checkpoint", available_now=True).awaitTermination()
        found = hourly.hourly_table(spark, f"{scratch}/{name}/run_hourly_table").selectExpr(
            "sensor_id", "unix_millis(hour_start)", "readings", "min_temperature", "max_temperature", "avg_temperature")
        rejects = spark.read.parquet(f"{scratch}/{name}/run_hourly_rejects")
        return sorted(map(tuple, found.collect())), sorted(r.line for r in rejects.collect())

    hours, rejects = table("once", [texts])
    assert hours == [(1, 0, 3, 0.1, 0.3, 0.6 / 3), (1, 3600000, 1, 1e300, 1e300, 1e300), (2, -3600000, 1, -4.0, -4.0, -4.0)]
    assert rejects == ["2 5 1", "2 5 1 x", "2 x 1 5"]
    assert table("cut", [texts[:1:-1], texts[:2]]) == (hours, rejects)


def test_hourly_query_equals_sql(spark, data_root):
    for scale in ("odd", "sf0.001"):
        folder = os.path.join(data_root, scale)
        same_rows(hourly.hourly_sensor_table_query(spark, folder).toPandas(), duck(folder).execute(hourly.HOURLY_SENSOR_TABLE_SQL).df())


def test_accumulators_reach_over_batches(spark, scratch):
    longest = Accumulator(
        "n long, word string", "n long, longest string", lambda: (0, ""),
        lambda acc, rows: (acc[0] + len(rows), max([acc[1], *rows["metadata"]], key=lambda w: (len(w), w))),
        lambda a, b: (a[0] + b[0], max(a[1], b[1], key=lambda w: (len(w), w))), lambda acc: acc,
    )

    def step(rows):
        made = spark.createDataFrame(rows, "at double, id string, metadata string")
        made.selectExpr("timestamp_millis(bigint(at * 1000)) AS timestamp", "id", "metadata").write.mode("append").parquet(f"{scratch}/in")
        events = stream_folder(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema).withWatermark("timestamp", "2 seconds")
        events = events.selectExpr("id", "metadata", "unix_millis(timestamp) AS ms")
        with closing_streams.timers_enabled(spark):
            found = closing_streams.accumulated_windows(events, ["id"], "ms", "10 seconds", longest)
            closing_streams.run(found, f"{scratch}/checkpoint", f"{scratch}/out", available_now=True).awaitTermination()
        found = spark.read.schema(found.schema).parquet(f"{scratch}/out")
        return set(map(tuple, found.selectExpr("id", "unix_seconds(window_end)", "n", "longest").collect()))

    assert step([(1.0, "a", "x"), (9.999, "a", "long"), (11.999, "b", "y")]) == set()
    assert step([(2.0, "a", "longer"), (3.0, None, "z")]) == set()
    first = {("a", 10, 3, "longer"), (None, 10, 1, "z")}
    assert step([(12.0, "b", "yy")]) == first
    assert step([(4.0, "a", "late"), (50.0, "c", "w")]) == {*first, ("b", 20, 2, "yy")}


def test_state_of_many_groups_is_kept_in_few_shares(spark, scratch, monkeypatch):
    monkeypatch.setattr(accumulating, "SHARES", 3)
    count = Accumulator("n long", "n long", lambda: (0,), lambda acc, rows: (acc[0] + len(rows),), lambda a, b: (a[0] + b[0],), lambda acc: acc)
    timers = []
    for first, last in ((0, 200), (100, 300), (300, 301)):
        rows = spark.range(first, last).selectExpr("nullif(id, 7) AS id", "IF(id < 300, id % 2 * 10000, 90000) AS ms")
        rows.selectExpr("*", "timestamp_millis(ms) AS timestamp").write.mode("append").parquet(f"{scratch}/in")
        events = stream_folder(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema).withWatermark("timestamp", "20 seconds")
        with closing_streams.timers_enabled(spark):
            found = accumulating.accumulated_windows(events, ["id"], "ms", "10 seconds", count)
            query = closing_streams.run(found, f"{scratch}/checkpoint", f"{scratch}/out", available_now=True)
        query.awaitTermination()
        timers += [s["customMetrics"]["numRegisteredTimers"] for p in query.recentProgress for s in p["stateOperators"]]
    found = {r.id: r.n for r in spark.read.schema(found.schema).parquet(f"{scratch}/out").collect()}
    assert found == {None if i == 7 else i: 1 + (100 <= i < 200) for i in range(300)}
    assert 0 < max(timers) <= 6  # one for each share, and its replacement
