"""Overlapping windows put together from panes.

A sliding window that copies each row into every window it belongs to costs as many rows as
windows overlap.  Here each row is counted once, in the pane of its slide.  A pane enters the
windows at one place and leaves them at another, so a running sum over those two changes
gives a key's count in every window, and no shuffle grows with the overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddyflow.operators.durations import micros


def pane_counts(events: DataFrame, key: str, time: str, slide) -> DataFrame:
    """``key, pane, count``: a pane's number counts slides since the epoch."""
    at, each = F.unix_micros(time), F.lit(micros(slide))
    pane = F.call_function("div", at - F.pmod(at, each), each).alias("pane")
    return events.groupBy(key, pane).agg(F.count("*").alias("count"))


def panes_of(size, slide) -> int:
    """How many panes a window has; windows must hold whole slides."""
    if micros(size) % micros(slide):
        raise ValueError(f"a window of {size} does not hold whole slides of {slide}")
    return micros(size) // micros(slide)


def steady_counts(panes: DataFrame, key: str, each: int) -> DataFrame:
    """``key, first, last, count``: successive windows in which a key's count stays the same.

    A window has the number of its first of ``each`` panes.  A key has at most two rows for
    each pane here, however many events it has.
    """
    places = [(F.col("pane") - (each - 1), F.col("count")), (F.col("pane") + 1, -F.col("count"))]
    changes = panes.select(key, F.inline(F.array(*[F.struct(at.alias("first"), n.alias("count")) for at, n in places])))
    changes = changes.groupBy(key, "first").agg(F.sum("count").alias("change"))
    by_window = Window.partitionBy(key).orderBy("first")
    steady = changes.select(
        key, "first", (F.lead("first").over(by_window) - 1).alias("last"), F.sum("change").over(by_window).alias("count")
    )
    return steady.where("count > 0")


def top_of_windows(steady: DataFrame, key: str, most: int, size, slide) -> DataFrame:
    """``window_start, window_end, rank, key, count`` of each window's ``most`` frequent keys.

    Equal counts rank the smaller key first.  Spark keeps only the best rows of each task for
    the shuffle by window.
    """
    best = Window.partitionBy("window").orderBy(F.desc("count"), key)
    every = steady.select(key, "count", F.explode(F.sequence("first", "last")).alias("window"))
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    start = F.col("window") * micros(slide)
    return ranked.select(
        F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + micros(size)).alias("window_end"), "rank", key, "count"
    )


def sliding_top(events: DataFrame, key: str, time: str, size, slide, most: int) -> DataFrame:
    """The ``most`` frequent keys of every sliding window of a stored table."""
    steady = steady_counts(pane_counts(events, key, time, slide), key, panes_of(size, slide))
    return top_of_windows(steady, key, most, size, slide)
