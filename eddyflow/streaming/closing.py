"""Windows on streams that close under an exact late rule.

Spark's own watermark moves between micro-batches, so the cuts between them
decide which late rows are dropped.  Here each reading is judged by all
readings before it, those of its own micro-batch included, with the batch
jobs' ordered scan; a window's readings are kept until it closes and are then
handed over together.  The result is the same however the stream is cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.event_time import event_windows, feed_watermark, with_window_bounds
from eddyflow.streaming.jobs import run
from eddyflow.streaming.sinks import batch_folder, write_batch_parquet
from eddyflow.streaming.state import CarriedState


def run_closing_windows(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    readings: Callable[[DataFrame], DataFrame],
    ms: str,
    order: list[str],
    size: str,
    result: Callable[[DataFrame], DataFrame],
    slide: str | None = None,
    slack_ms: int = 0,
    **kw,
) -> StreamingQuery:
    """Write ``result`` of each window's readings to ``output`` once, when it closes.

    ``readings`` parses a micro-batch; ``ms`` is the readings' time in epoch
    milliseconds and ``order`` the order of the stream.  A window closes when a
    reading is at least ``slack_ms`` past its end, and later readings of it are
    dropped.  ``result`` gets the readings of all windows that close, with
    ``window_start`` and ``window_end``.

    A row whose last ``order`` column is null says that the stream has gone
    quiet: after its micro-batch every open window closes.

    Readings of open windows and the largest time so far are the job's state,
    written for each micro-batch under ``checkpoint``; a replayed micro-batch
    starts from the state before it and replaces only its own output.
    """
    spark = stream.sparkSession
    clock = CarriedState(spark, f"{checkpoint}/clock", "ms long", (None,))
    end = F.col("window_end_ms") + F.lit(slack_ms)

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = clock.before(batch_id)[0]
        met = feed_watermark(readings(batch), ms, order)
        met = met.withColumn("watermark_ms", F.greatest("watermark_ms", F.lit(before).cast("long")))
        in_time = F.col("watermark_ms").isNull() | (end > F.col("watermark_ms"))
        held = event_windows(met, ms, size, slide).where(in_time).drop("watermark_ms")
        if batch_id:
            held = held.unionByName(spark.read.schema(held.schema).parquet(batch_folder(f"{checkpoint}/open", batch_id - 1)))
        held.persist()
        try:
            times = [before, met.agg(F.max(ms)).first()[0]]
            if not batch.where(F.col(order[-1]).isNull()).isEmpty():
                times.append(held.agg(F.max(end)).first()[0])
            now = max((t for t in times if t is not None), default=None)
            closes = F.coalesce(end <= F.lit(now).cast("long"), F.lit(False))
            write_batch_parquet(result(with_window_bounds(held.where(closes))), output, batch_id)
            write_batch_parquet(held.where(~closes), f"{checkpoint}/open", batch_id)
        finally:
            held.unpersist()
        clock.save(batch_id, (now,))

    return run(stream, checkpoint, foreach_batch=sink, **kw)
