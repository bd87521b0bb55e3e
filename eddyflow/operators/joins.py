"""Equi-joins of two feeds inside shared time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.operators.durations import micros
from eddyflow.operators.windows import assign_windows


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    size,
    slide=None,
) -> DataFrame:
    """Inner join on ``key`` of rows that share a time window.

    Emits every matching pair, duplicates included, with ``window_start`` and
    ``window_end``.  ``slide`` (default ``size``) may be longer than ``size``,
    leaving gaps in which rows join nothing, or shorter, giving overlapping
    windows in which a pair can meet more than once.  The join is an
    equi-join on ``(key, window)``, so both sides shuffle on it, a hot key is
    split by window, and AQE's skew handling can split a hot window further.
    On streams (both sides watermarked on ``time``) this is Spark's
    stream-stream join on the window column, which emits in append mode.
    """
    size_us = micros(size)
    lw = assign_windows(left, time, size, slide)
    rw = assign_windows(right, time, size, slide)
    lcols = [c for c in lw.columns if c not in (key, "window", "window_end", time)]
    rcols = [c for c in rw.columns if c not in (key, "window", "window_end", time)]
    l = lw.select(key, "window", *[F.col(c).alias(f"l_{c}") for c in lcols])
    r = rw.select(key, "window", *[F.col(c).alias(f"r_{c}") for c in rcols])
    joined = l.join(r, [key, "window"], "inner")
    return joined.select(
        F.col("window.start").alias("window_start"),
        (F.col("window.start") + F.expr(f"INTERVAL {size_us} MICROSECONDS")).alias("window_end"),
        key,
        *[c for c in joined.columns if c.startswith(("l_", "r_"))],
    )
