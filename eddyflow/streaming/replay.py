"""Replaying a stored feed to a stream job, in order and with restarts.

A live feed reaches a job little by little, and the job is stopped and started
again in between.  ``replayed`` does the same with a stored table: it cuts the
rows into deliveries, puts one after another into a watched folder and starts
the job anew on its checkpoint for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyflow.session import run_folder
from eddyflow.sources.tables import stream_folder

#: Rows of a delivery, on average.  Each costs a start of the job and the opening and saving of
#: its whole state, however few its rows.
ROWS_PER_DELIVERY = 40_000_000
#: The same for jobs that hold all of a key's rows of a delivery in a Python function.
ROWS_PER_HELD_DELIVERY = 10_000_000
FEWEST_DELIVERIES = 3
#: Rows of a file.  A delivery comes as many files, which many tasks write and read at once.
ROWS_PER_FILE = 200_000
#: Rows of the whole feed for each partition of a job's state and shuffles.
ROWS_PER_PARTITION = 100_000


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Streams started inside cut their state and shuffles into parts that suit ``rows`` in all.

    Spark joins no small partitions on a stream, and opens and saves the state of each in every
    micro-batch, however few its rows.  There are two for each core at least, so that all are
    busy, and never more than the session asks for.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    wanted = max(2 * spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
    spark.conf.set(name, str(min(int(before), wanted)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replayed(
    rows: DataFrame,
    order: list[str],
    name: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    clock: str | None = None,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
) -> str:
    """Run a stream job over all ``rows`` and return the folder of this run.

    ``start(stream, folder)`` starts the job on what has been delivered so far
    and keeps its checkpoint and output in ``folder``.  It must stop by itself
    when nothing is left to read.

    ``clock`` names the time column of the job's windows.  A last delivery then
    says that an hour passed without a reading: one row with nothing but a
    time, which closes the windows still open.
    """
    spark = rows.sparkSession
    base = run_folder(spark, name)
    number = rows.count()
    deliveries = max(FEWEST_DELIVERIES, -(-number // rows_per_delivery))
    files = max(1, -(-number // (deliveries * ROWS_PER_FILE)))
    cut = rows.repartitionByRange(deliveries * files, *order)
    cut = cut.withColumn("delivery", F.floor(F.spark_partition_id() / files).cast("int"))
    cut.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("delivery").parquet(f"{base}/ordered")
    ordered = spark.read.schema(cut.schema).parquet(f"{base}/ordered")

    def deliver(part: DataFrame) -> None:
        part.write.mode("append").parquet(f"{base}/feed")
        with partitions_for(spark, number):
            start(stream_folder(spark, f"{base}/feed", rows.schema), base).awaitTermination()

    for i in range(deliveries):
        deliver(ordered.where(F.col("delivery") == i).select(*rows.columns))
    if clock:
        deliver(quiet_hour(ordered, clock).select(*rows.columns))
    return base


def quiet_hour(rows: DataFrame, clock: str) -> DataFrame:
    """One row an hour after the latest of ``rows``, null but for its time."""
    later = rows.agg((F.max(clock) + F.expr("INTERVAL 1 HOUR")).alias(clock)).where(F.col(clock).isNotNull())
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != clock]
    return later.select(clock, *others)
