"""Feed-wide sessions on a stream whose rows come out of order.

Open sessions are kept as intervals with their sums.  A new row is an interval of its own,
and intervals that lie close enough merge, so a late row can join two sessions into one.
Merging is an ordered scan over all tasks; nothing gathers the feed in one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.durations import micros
from eddyflow.operators.event_time import feed_watermark
from eddyflow.operators.scan import Agg, in_chunks, running_in_chunks
from eddyflow.streaming.jobs import run
from eddyflow.streaming.sinks import batch_folder, write_batch_parquet
from eddyflow.streaming.state import CarriedState

INTERVALS = "first long, last long, readings long, total double"


def merged_intervals(parts: DataFrame, gap: int, chunks: int | None = None) -> DataFrame:
    """Intervals ``first, last, readings, total`` without any two at most ``gap`` apart.

    ``parts`` has the same columns, in any order and also overlapping.
    """
    sums = [F.sum(x).alias(x) for x in ("readings", "total")]
    parts = parts.groupBy("first", "last").agg(*sums)  # gives the scan a unique order
    order = ["first", "last"]
    reached = running_in_chunks(in_chunks(parts, [], order, chunks), [], order, [Agg("reach", "max", F.col("last"))], exclusive=True)
    opens = F.when(F.col("reach").isNull() | (F.col("first") - F.col("reach") > gap), F.col("first"))
    placed = running_in_chunks(reached, [], order, [Agg("session", "max", opens)])
    return placed.groupBy("session").agg(F.max("last").alias("last"), *sums).withColumnRenamed("session", "first")


def run_late_sessions(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    time: str,
    order: list[str],
    value: str,
    gap: str,
    slack: str,
    **kw,
) -> StreamingQuery:
    """Write each session once, when no reading can join it any more.

    ``readings`` is a stream in the given ``order``.  A reading more than ``slack`` before the
    largest ``time`` of all readings before it is dropped, judged row by row, so the cuts
    between micro-batches change nothing.  Others further apart than ``gap`` are in different
    sessions.  A row whose ``value`` and ``time`` are null says that the feed has gone quiet and
    closes every session.  The state holds one row for each open session.
    """
    spark, apart, wait = readings.sparkSession, micros(gap), micros(slack)
    clock = CarriedState(spark, f"{checkpoint}/clock", "newest long", (None,))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = clock.before(batch_id)[0]
        rows = batch.withColumn("first", F.unix_micros(time))
        met = feed_watermark(rows.where(F.col(time).isNotNull()).select(*order, "first", value), "first", order, out="newest")
        newest = F.greatest("newest", F.lit(before).cast("long"))
        kept = met.where(newest.isNull() | (F.col("first") >= newest - wait))
        parts = kept.select("first", F.col("first").alias("last"), F.lit(1).cast("long").alias("readings"), F.col(value).alias("total"))
        if batch_id:
            parts = parts.unionByName(spark.read.schema(INTERVALS).parquet(batch_folder(f"{checkpoint}/open", batch_id - 1)))
        sessions = merged_intervals(parts, apart).persist()
        try:
            now = max((x for x in (before, rows.agg(F.max("first")).first()[0]) if x is not None), default=None)
            quiet = not batch.where(F.col(time).isNull()).isEmpty()
            closed = F.lit(quiet) | F.coalesce(F.col("last") + apart < F.lit(now).cast("long") - wait, F.lit(False))
            done = sessions.where(closed).select(
                F.timestamp_micros("first").alias("session_start"),
                F.timestamp_micros(F.col("last") + apart).alias("session_end"),
                "readings",
                F.col("total").alias(f"{value}_sum"),
            )
            write_batch_parquet(done, output, batch_id)
            write_batch_parquet(sessions.where(~closed), f"{checkpoint}/open", batch_id)
        finally:
            sessions.unpersist()
        clock.save(batch_id, (now,))

    return run(readings, checkpoint, foreach_batch=sink, **kw)
