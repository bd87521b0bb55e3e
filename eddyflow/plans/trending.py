"""The devices that send most, over the past hour and every ten seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.operators.durations import micros
from eddyflow.operators.panes import pane_counts, panes_of, steady_counts, top_of_windows
from eddyflow.plans import sql as q
from eddyflow.plans import topics
from eddyflow.streaming.jobs import run
from eddyflow.streaming.replay import replayed
from eddyflow.streaming.sinks import batch_folder, write_batch_parquet
from eddyflow.streaming.state import CarriedState

RECORD_ORDER = ["timestamp", "partition", "offset"]
PANES = "id string, pane long, count long"


def run_trending_devices(
    records: DataFrame,
    output: str,
    checkpoint: str,
    size: str = "1 hour",
    slide: str = "10 seconds",
    most: int = 10,
    slack: str = "2 seconds",
    **kw,
) -> StreamingQuery:
    """Write each window's ``most`` active devices once, when it closes.

    A window closes when a record is at least ``slack`` past its end; records that come later
    still count in the windows that are open.  A record without an offset says that the topic
    has gone quiet and closes all windows.  The state is one count for each device and pane
    of the open windows.
    """
    spark = records.sparkSession
    done = CarriedState(spark, f"{checkpoint}/closed", "last long", (None,))
    each = panes_of(size, slide)

    def sink(batch: DataFrame, batch_id: int) -> None:
        closed = done.before(batch_id)[0]
        panes = pane_counts(topics.parse_events(batch), "id", "timestamp", slide)
        if batch_id:
            held = spark.read.schema(PANES).parquet(batch_folder(f"{checkpoint}/panes", batch_id - 1))
            panes = panes.unionByName(held).groupBy("id", "pane").agg(F.sum("count").alias("count"))
        panes.persist()
        try:
            newest, quiet = batch.agg(F.max(F.unix_micros("timestamp")), F.count_if(F.col("offset").isNull())).first()
            last = closed if newest is None else (newest - micros(slack)) // micros(slide) - each
            if quiet:
                last = panes.agg(F.max("pane")).first()[0]
            last = max((x for x in (last, closed) if x is not None), default=None)
            steady = steady_counts(panes, "id", each).withColumn("last", F.least("last", F.lit(last).cast("long")))
            if closed is not None:
                steady = steady.withColumn("first", F.greatest("first", F.lit(closed + 1)))
            steady = steady.where("first <= last" if last is not None else "false")
            write_batch_parquet(top_of_windows(steady, "id", most, size, slide), output, batch_id)
            write_batch_parquet(panes if last is None else panes.where(F.col("pane") > last), f"{checkpoint}/panes", batch_id)
        finally:
            panes.unpersist()
        done.save(batch_id, (last,))

    return run(records, checkpoint, foreach_batch=sink, **kw)


def trending_devices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ten devices for each hour that starts at a multiple of ten seconds, from the topic as a stream."""

    def start(stream: DataFrame, base: str) -> StreamingQuery:
        return run_trending_devices(stream, f"{base}/table", f"{base}/checkpoint", available_now=True)

    base = replayed(topics.records(spark, folder), RECORD_ORDER, "trending_devices", start, clock="timestamp")
    schema = "window_start timestamp, window_end timestamp, rank int, id string, count long"
    return spark.read.schema(schema).parquet(f"{base}/table").select("window_start", "window_end", "rank", "id", "count")


TRENDING_DEVICES_SQL = f"""
WITH panes AS (
    SELECT id, epoch_us(record_ts) // 10000000 AS pane, count(*) AS n FROM {topics._EVENTS} WHERE metadata IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT pane - back AS w, id, sum(n)::BIGINT AS count FROM panes, range(360) AS r(back) GROUP BY ALL
)
SELECT {q.ts_from_us('w * 10000000')} AS window_start, {q.ts_from_us('w * 10000000 + 3600000000')} AS window_end,
       row_number() OVER best::INT AS rank, id, count
FROM counts WINDOW best AS (PARTITION BY w ORDER BY count DESC, id) QUALIFY rank <= 10
"""
