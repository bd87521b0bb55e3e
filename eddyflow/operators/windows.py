"""Time, session and carried-field windows.

Time windows are half-open, aligned to the epoch, and hold at least one row.
They are plain ``groupBy(window(...))`` aggregations, so the same call runs
on a batch or (after ``withWatermark``) on a stream in append mode, and
partial aggregation happens before the shuffle.  Unkeyed windows are spread
by window, never gathered into one task.

Sessions use the ordered scan of ``operators.scan`` instead of Spark's
``session_window``: a session window groups by key only, so an unkeyed (or
very hot) session stream would be merged on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyflow.operators.durations import interval, micros
from eddyflow.operators.scan import CHUNK, Agg, in_chunks, running_in_chunks


def last_by(value: Column | str, *order: str) -> Column:
    """The value of the last row in ``order`` (what a reduce carries along)."""
    return F.max_by(value, F.struct(*order))


def first_by(value: Column | str, *order: str) -> Column:
    """The value of the first row in ``order`` (what a positional sum keeps)."""
    return F.min_by(value, F.struct(*order))


def _spark_window(time: str, size, slide=None) -> Column:
    if slide is None or micros(slide) == micros(size):
        return F.window(time, interval(size))
    return F.window(time, interval(size), interval(slide))


def assign_windows(df: DataFrame, time: str, size, slide=None) -> DataFrame:
    """Add ``window`` (a start/end struct) for every window holding the row.

    ``slide`` defaults to ``size`` (tumbling); a shorter slide gives
    overlapping windows and a row appears once per window.  A slide longer
    than the size leaves gaps between windows, and rows in a gap get no
    window.  Spark's ``window`` rejects that case, so it is built as a
    tumbling window of length ``slide`` whose end is moved back to
    ``start + size``.  The result keeps Spark's event-time window metadata,
    so it can key a streaming aggregation or join.
    """
    size_us = micros(size)
    slide_us = micros(slide) if slide is not None else size_us
    if slide_us <= size_us:
        return df.withColumn("window", _spark_window(time, size, slide))
    offset = F.pmod(F.unix_micros(F.col(time)), F.lit(slide_us))
    return (
        df.where(offset < F.lit(size_us))
        .withColumn("window", F.window(time, interval(slide)))
        .withColumn("window_end", F.col("window.start") + F.expr(f"INTERVAL {size_us} MICROSECONDS"))
    )


def window_bounds(df: DataFrame) -> list[Column]:
    """``window_start`` and ``window_end`` of a frame from ``assign_windows``."""
    end = F.col("window_end") if "window_end" in df.columns else F.col("window.end")
    return [F.col("window.start").alias("window_start"), end.alias("window_end")]


def window_aggregate(
    df: DataFrame,
    time: str,
    size,
    aggs: list[Column],
    keys: list[str] | None = None,
    slide=None,
) -> DataFrame:
    """``(window_start, window_end, *keys, *aggs)`` per window and key."""
    keys = list(keys or [])
    size_us = micros(size)
    slide_us = micros(slide) if slide is not None else size_us
    if slide_us <= size_us:
        out = df.groupBy(_spark_window(time, size, slide).alias("window"), *keys).agg(*aggs)
        end = F.col("window.end")
    else:
        out = assign_windows(df, time, size, slide).groupBy("window", *keys).agg(*aggs)
        end = F.col("window.start") + F.expr(f"INTERVAL {size_us} MICROSECONDS")
    rest = [c for c in out.columns if c not in ("window", *keys)]
    return out.select(
        F.col("window.start").alias("window_start"), end.alias("window_end"), *keys, *rest
    )


def session_ids(
    df: DataFrame,
    keys: list[str],
    time: str,
    order: list[str],
    gap,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``session_start``: the first arrival of the row's session.

    A row opens a session when it comes more than ``gap`` after the previous
    row of its key (rows exactly ``gap`` apart share one).  Two ordered scans:
    the previous row's time (an exclusive running max, as ``order`` starts
    with ``time``), then the latest session opening at or before each row.
    """
    gap_us = micros(gap)
    t_us = F.unix_micros(F.col(time))
    base = in_chunks(df, keys, order, chunks)
    prev = running_in_chunks(base, keys, order, [Agg("_prev_us", "max", t_us)], exclusive=True)
    opens = prev.withColumn(
        "_open_us",
        F.when(F.col("_prev_us").isNull() | (t_us - F.col("_prev_us") > F.lit(gap_us)), t_us),
    ).drop("_prev_us")
    tagged = running_in_chunks(opens, keys, order, [Agg("_session_us", "max", F.col("_open_us"))])
    return tagged.withColumn("session_start", F.timestamp_micros(F.col("_session_us"))).drop(
        "_open_us", "_session_us", CHUNK
    )


def session_aggregate(
    df: DataFrame,
    keys: list[str],
    time: str,
    order: list[str],
    gap,
    aggs: list[Column],
    chunks: int | None = None,
) -> DataFrame:
    """``(*keys, session_start, session_end, *aggs)`` per session.

    ``session_end`` is the last arrival plus ``gap``.  The aggregation is an
    ordinary partial/final one, so a long session of a hot key is combined
    on the map side before its shuffle.
    """
    tagged = session_ids(df, keys, time, order, gap, chunks)
    end = F.max(time) + F.expr(f"INTERVAL {micros(gap)} MICROSECONDS")
    return tagged.groupBy(*keys, "session_start").agg(end.alias("session_end"), *aggs)
