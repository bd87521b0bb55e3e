"""Alerts for keys that fall silent, raised by Spark's event-time timers.

The state of a key is its latest reading.  Keys are kept in a fixed number of shares, each with
one timer for the key that is due first: Python is called once for each share of a micro-batch,
not for each key.  When the feed's clock passes the timer, the alert goes out, whether the key
ever returns or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eddyflow.operators.durations import micros
from eddyflow.streaming.accumulating import SHARES

STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def timers_enabled(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def merged_runs(rows: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Runs of rows at most ``gap`` apart, from parts of runs in any order.

    Each part reaches from ``since`` to its last row ``at, nth, value``, and so does each run.
    Where there is a ``key``, each has its own runs, which follow each other in time.
    """
    group = pd.factorize(rows["key"], use_na_sentinel=False)[0] if "key" in rows else np.zeros(len(rows), np.int64)
    rows = rows.assign(group=group).sort_values(["group", "since"])
    group, reached = rows["group"].to_numpy(), rows.groupby("group")["at"].cummax().to_numpy()
    apart = (rows["since"].to_numpy()[1:] - reached[:-1] > gap) | (group[1:] != group[:-1])
    run = np.cumsum(np.append(0, apart))
    last = rows.assign(run=run, since=rows["since"].groupby(run).transform("min")).sort_values(["run", "at", "nth"])
    return last.drop_duplicates("run", keep="last").drop(columns=["run", "group"])


class SilenceProcessor(StatefulProcessor):
    """Rows ``key, at, nth, value`` of a share in; ``key, at, value`` of each last one before a silence out.

    Rows of a micro-batch may come in any order and in several frames.  Only the runs without a
    silence are held.
    """

    def __init__(self, after: int):
        self.after = after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getListState("latest", "key string, at long, nth long, value double")
        self.timer = handle.getValueState("timer", "due long")

    def _latest(self) -> list[pd.DataFrame]:
        rows = pd.DataFrame(list(self.latest.get()), columns=["key", "at", "nth", "value"])
        return [rows.assign(since=rows["at"])] if len(rows) else []

    def _alerts(self, runs: pd.DataFrame, now: int) -> pd.DataFrame:
        """Those that are due; the latest readings of all other keys become the state."""
        due = (runs["at"] + self.after) // 1000 + 1
        waits = ~runs["key"].duplicated(keep="last") & (due > now)
        before = self.timer.get()[0] if self.timer.exists() else None
        first = int(due[waits].min()) if waits.any() else None
        if first != before:
            if before is not None and before > now:
                self.handle.deleteTimer(before)
            if first is not None:
                self.handle.registerTimer(first)
        if first is None:
            self.latest.clear()
            self.timer.clear()
        else:
            held = runs[waits]
            self.latest.put(list(zip(*(held[x].tolist() for x in ("key", "at", "nth", "value")))))
            self.timer.update((first,))
        return runs.loc[~waits, ["key", "at", "value"]]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        parts, merged, added = self._latest(), 0, 0
        for frame in rows:
            parts.append(frame[["key", "at", "nth", "value"]].assign(since=frame["at"]))
            added += len(frame)
            if added > merged:  # so that each run is merged again few times
                parts = [merged_runs(pd.concat(parts), self.after)]
                merged, added = len(parts[0]), 0
        yield self._alerts(merged_runs(pd.concat(parts), self.after), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        for latest in self._latest():
            yield self._alerts(latest, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def silences(readings: DataFrame, key: str, time: str, order: str, value: str, after: str) -> DataFrame:
    """``key, last_seen, last_<value>, alert_ts`` for each time that a key is silent for longer than ``after``.

    ``readings`` is a stream in order of ``time`` and then ``order``, with a watermark on
    ``time``.  An alert is sent once the watermark is past ``alert_ts``, to the millisecond,
    or at the latest with the key's next reading.  ``value`` becomes a double.  Start the
    query inside ``timers_enabled``.
    """
    wait = micros(after)
    rows = readings.select(
        F.col(key).cast("string").alias("key"),  # pandas would turn whole numbers beside a null into fractions
        F.col(time),  # carries the watermark
        F.unix_micros(time).alias("at"),
        F.col(order).cast("long").alias("nth"),
        F.col(value).cast("double").alias("value"),
    )
    share = F.pmod(F.xxhash64("key"), F.lit(SHARES))
    found = rows.withColumn("share", share).groupBy("share").transformWithStateInPandas(
        SilenceProcessor(wait), "key string, at long, value double", "Append", "EventTime"
    )
    return found.select(
        F.col("key").cast(readings.schema[key].dataType).alias(key),
        F.timestamp_micros("at").alias("last_seen"),
        F.col("value").alias(f"last_{value}"),
        F.timestamp_micros(F.col("at") + wait).alias("alert_ts"),
    )
