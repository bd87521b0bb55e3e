"""User state machines split over tasks, and sliding windows put together from panes."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eddyflow.operators.machine import StateMachine, machine_states
from eddyflow.operators.panes import sliding_top
from eddyflow.sources.tables import stream_folder
from eddyflow.streaming import silence
from eddyflow.streaming.jobs import run
from eddyflow.streaming.silence import merged_runs


def turnstile() -> StateMachine:
    """A turnstile with a fault that only some coins repair."""

    def turn(state: str, row: dict) -> str:
        if row["event"] == "kick":
            return {"locked": "open", "open": "broken", "broken": "broken"}[state]
        if row["event"] == "coin":
            return "locked" if row["n"] % 5 == 0 else state
        return state

    return StateMachine(("locked", "open", "broken"), turn)


@pytest.mark.parametrize("keys", [["door"], []])
def test_machine_states_equal_a_serial_run(spark, keys):
    rng = random.Random(4)
    doors = ["hot"] * 300 + [f"d{i}" for i in range(40)] + [None] * 20
    events = [(rng.choice(doors), i, rng.choice(["kick", "coin", "look"]), rng.randint(0, 9)) for i in range(2000)]
    table = spark.createDataFrame(rng.sample(events, len(events)), "door string, nth long, event string, n int")
    found = machine_states(table, keys, ["nth"], turnstile(), chunks=12).collect()
    state, expected = {}, []
    for door, nth, event, n in events:
        key = door if keys else None
        before = state.get(key, "locked")
        state[key] = turnstile().step(before, {"event": event, "n": n})
        expected.append((door, nth, event, n, before, state[key]))
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_machine_on_an_empty_table(spark):
    table = spark.createDataFrame([], "door string, nth long, event string, n int")
    assert machine_states(table, ["door"], ["nth"], turnstile()).collect() == []


def test_sliding_top_counts_every_window(spark):
    rng = random.Random(8)
    rows = [(rng.choice("aaabcdeé"), rng.randint(-40_000, 90_000)) for _ in range(400)]
    table = spark.createDataFrame(rows, "k string, ms long").selectExpr("k", "timestamp_millis(ms) AS t")
    found = sliding_top(table, "k", "t", "20 seconds", "4 seconds", most=3)
    expected = []
    for start in range(-60_000, 92_000, 4_000):
        counts = {}
        for k, ms in rows:
            if start <= ms < start + 20_000:
                counts[k] = counts.get(k, 0) + 1
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:3]
        expected += [(start, rank, k, n) for rank, (k, n) in enumerate(best, 1)]
    assert sorted(map(tuple, found.selectExpr("unix_millis(window_start)", "rank", "k", "count").collect())) == expected
    with pytest.raises(ValueError):
        sliding_top(table, "k", "t", "10 seconds", "4 seconds", most=3)


def test_runs_merge_in_any_order():
    rng = random.Random(2)
    times = [rng.randint(0, 3_000) for _ in range(300)]
    rows = pd.DataFrame({"since": times, "at": times, "nth": range(300), "value": [float(i) for i in range(300)]})
    whole = merged_runs(rows, 10)
    parts = merged_runs(rows[:100], 10)
    for part in (rows[100:180], rows[180:]):
        parts = merged_runs(pd.concat([parts, part]), 10)
    assert parts.values.tolist() == whole.values.tolist()
    assert (whole["since"].to_numpy()[1:] - whole["at"].to_numpy()[:-1] > 10).all()


def test_silences_of_many_keys_share_timers(spark, scratch, monkeypatch):
    monkeypatch.setattr(silence, "SHARES", 2)
    rng = random.Random(4)
    times = sorted((rng.randint(0, 100_000), rng.choice([None, *range(40)])) for _ in range(600))
    rows = [(nth, key, ms, float(nth)) for nth, (ms, key) in enumerate([*times, (200_000, 40)])]
    timers = []
    for part in (rows[:250], rows[250:]):
        made = spark.createDataFrame(part, "nth long, k int, ms long, v double").withColumn("t", F.timestamp_millis("ms"))
        made.write.mode("append").parquet(f"{scratch}/in")
        stream = stream_folder(spark, f"{scratch}/in", made.schema).withWatermark("t", "0 seconds")
        with silence.timers_enabled(spark):
            found = silence.silences(stream, "k", "t", "nth", "v", "5 seconds")
            query = run(found, f"{scratch}/checkpoint", f"{scratch}/out", available_now=True)
        query.awaitTermination()
        timers += [x["customMetrics"]["numRegisteredTimers"] for p in query.recentProgress for x in p["stateOperators"]]
    expected = set()
    for key in {row[1] for row in rows}:
        own = [row for row in rows if row[1] == key]
        expected |= {(key, ms, v) for (_, _, ms, v), after in zip(own, own[1:] + [(0, 0, 200_000)]) if after[2] - ms > 5_000}
    got = spark.read.parquet(f"{scratch}/out").selectExpr("k", "unix_millis(last_seen)", "last_v").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert 0 < max(timers) <= 2  # not one for each of 42 keys
