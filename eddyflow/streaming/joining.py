"""Two feeds joined inside time windows, each window's pairs written once, when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.windows import assign_windows, window_bounds
from eddyflow.streaming.jobs import run
from eddyflow.streaming.sinks import batch_folder, write_batch_parquet
from eddyflow.streaming.state import CarriedState

BOUNDS = ["window_start", "window_end"]


def run_closing_join(
    rows: DataFrame, output: str, checkpoint: str, key: str, time: str, size, slide=None, **kw
) -> StreamingQuery:
    """Write ``window_start, window_end, key, left, right`` for all pairs of each closed window.

    ``rows`` is a stream of both feeds with ``side`` (``left`` or ``right``), ``key``, ``time``
    and ``value``.  Each feed has its own clock, its latest time so far.  A window closes when
    both clocks have reached its end, so the slower feed decides, and rows of it that come
    later are dropped.  A row without a side moves both clocks.  Until then rows are buffered;
    that buffer is the state.  The pairs are those of ``operators.joins.window_join``.
    """
    spark = rows.sparkSession
    clocks = CarriedState(spark, f"{checkpoint}/clocks", "left long, right long", (None, None))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = clocks.before(batch_id)
        at = F.unix_micros(time)
        seen = batch.agg(*[F.max(F.when(F.coalesce("side", F.lit(x)) == x, at)) for x in ("left", "right")]).first()
        now = tuple(max((x for x in pair if x is not None), default=None) for pair in zip(before, seen))
        placed = assign_windows(batch.where(F.col("side").isNotNull()), time, size, slide)
        held = placed.select("side", key, "value", *window_bounds(placed))
        end = F.unix_micros("window_end")
        if None not in before:
            held = held.where(end > min(before))
        if batch_id:
            held = held.unionByName(spark.read.schema(held.schema).parquet(batch_folder(f"{checkpoint}/open", batch_id - 1)))
        held.persist()
        try:
            closed = end <= min(now) if None not in now else F.lit(False)
            left, right = (
                held.where(closed & (F.col("side") == x)).select(key, *BOUNDS, F.col("value").alias(x)) for x in ("left", "right")
            )
            pairs = left.join(right, [key, *BOUNDS]).select(*BOUNDS, key, "left", "right")
            write_batch_parquet(pairs, output, batch_id)
            write_batch_parquet(held.where(~closed), f"{checkpoint}/open", batch_id)
        finally:
            held.unpersist()
        clocks.save(batch_id, now)

    return run(rows, checkpoint, foreach_batch=sink, **kw)
