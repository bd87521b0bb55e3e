"""Event time taken from the records, a no-slack watermark and late rows.

A feed's watermark after some readings is the largest event time seen so far,
with no slack.  A reading is *late* for a window when that window's end is at
or before the watermark of the readings that arrived before it: the window
has already been closed and emitted, so the reading is left out.

In batch this is computed exactly: the watermark of every reading is an
exclusive running maximum over the whole feed in arrival order (a parallel
ordered scan), and each (reading, window) pair is kept or dropped on its own.
On a stream, Spark's ``withWatermark(time, "0 seconds")`` plays the same role
at micro-batch granularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyflow.operators.durations import micros
from eddyflow.operators.scan import Agg, running


def event_time(df: DataFrame, ms: str = "event_ms", out: str = "event_ts") -> DataFrame:
    """Add a timestamp column from an epoch-milliseconds column."""
    return df.withColumn(out, F.timestamp_millis(F.col(ms)))


def feed_watermark(
    df: DataFrame,
    ms: str,
    order: list[str],
    keys: list[str] | None = None,
    out: str = "watermark_ms",
    chunks: int | None = None,
) -> DataFrame:
    """Add the watermark each reading meets: the largest ``ms`` among all
    earlier readings (null for the first).  ``keys`` empty means one
    watermark for the whole feed."""
    return running(df, list(keys or []), order, [Agg(out, "max", F.col(ms))], exclusive=True, chunks=chunks)


def event_windows(df: DataFrame, ms: str, size, slide=None) -> DataFrame:
    """Add ``window_start_ms``/``window_end_ms`` once per event-time window of
    the reading (epoch-aligned, half-open; one or more with a short slide)."""
    size_ms = micros(size) // 1000
    slide_ms = micros(slide) // 1000 if slide is not None else size_ms
    t = F.col(ms)
    if slide_ms == size_ms:
        # Tumbling: exactly one window per reading, no array needed.
        start = t - F.pmod(t, F.lit(size_ms))
        return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))
    last_k = F.floor(t / F.lit(slide_ms))
    first_k = F.floor((t - F.lit(size_ms)) / F.lit(slide_ms)) + 1
    ks = F.when(first_k <= last_k, F.sequence(first_k, last_k)).otherwise(F.array().cast("array<bigint>"))
    return (
        df.withColumn("_k", F.explode(ks))
        .withColumn("window_start_ms", F.col("_k") * F.lit(slide_ms))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
        .drop("_k")
    )


def on_time(watermark: str = "watermark_ms") -> Column:
    """True for a (reading, window) pair that its window still accepts."""
    return F.col(watermark).isNull() | (F.col("window_end_ms") > F.col(watermark))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the millisecond window bounds with timestamps."""
    return df.withColumn("window_start", F.timestamp_millis("window_start_ms")).withColumn(
        "window_end", F.timestamp_millis("window_end_ms")
    )


def stamp_arrival(df: DataFrame, out: str = "arrival_ts", source: str | None = None) -> DataFrame:
    """Stamp each record with its arrival (processing) time.

    ``source`` names a column that already holds it (a feed's arrival column,
    or Kafka's ``timestamp``); without one, ``current_timestamp()`` stamps all
    records of a micro-batch (or of a batch query) with the same instant.
    Stamping once makes processing-time windows repeatable: every later
    operator reads the column instead of the wall clock.
    """
    stamp = F.col(source).cast("timestamp") if source else F.current_timestamp()
    return df.withColumn(out, stamp)
