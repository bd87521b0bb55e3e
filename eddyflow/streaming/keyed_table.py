"""Tables that a stream keeps up to date, key by key.

Every micro-batch writes the rows of the keys it changed as one part.  Each tenth
micro-batch also merges the last ten parts, each hundredth the last ten of those, and
so on.  A reader therefore needs at most nine parts of each size: reading costs about
the same after ten thousand micro-batches as after ten, and a row is written again only
once for each size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.streaming.sinks import batch_folder, latest_per_key, write_batch_parquet

#: Parts that are merged into a larger one.
FAN = 10


def _part(path: str, batches: int, last: int) -> str:
    """The folder with the changes of ``batches`` micro-batches up to ``last``."""
    return batch_folder(f"{path}/batches={batches}", last)


def _is_written(spark: SparkSession, folder: str) -> bool:
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def _merged(spark: SparkSession, path: str, parts: list[tuple[int, int]], keys: list[str], schema) -> DataFrame:
    changes = [
        spark.read.schema(schema).parquet(_part(path, batches, last)).withColumn("batch_id", F.lit(last))
        for batches, last in parts
    ]
    return latest_per_key(reduce(DataFrame.unionByName, changes), keys)


def save_changes(changed: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Put a micro-batch's rows into the table, in place of earlier rows with their ``keys``.

    ``changed`` has one row for each key.  Call it for every micro-batch from the first on; a
    micro-batch that is replayed replaces only its own parts.  Parts are sorted by key, so that
    a search for few keys skips most of them.  Merged parts stay where they are, for readers
    that still use them.
    """
    write_batch_parquet(changed.sortWithinPartitions(*keys), f"{path}/batches=1", batch_id)
    batches = 1
    while (batch_id + 1) % (batches * FAN) == 0:
        parts = [(batches, batch_id - i * batches) for i in range(FAN)]
        batches *= FAN
        merged = _merged(changed.sparkSession, path, parts, keys, changed.schema)
        write_batch_parquet(merged.sortWithinPartitions(*keys), f"{path}/batches={batches}", batch_id)


def current_parts(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """The fewest parts that hold the table, as numbers of micro-batches and their last one.

    Parts count once Spark has marked them as complete with a ``_SUCCESS`` file.
    """
    batches = 1
    while _is_written(spark, _part(path, batches * FAN, batches * FAN - 1)):
        batches *= FAN
    parts, done = [], 0
    while batches:
        while _is_written(spark, _part(path, batches, done + batches - 1)):
            done += batches
            parts.append((batches, done - 1))
        batches //= FAN
    return parts


def keyed_table(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key; no rows before the first micro-batch is written."""
    parts = current_parts(spark, path)
    empty = spark.createDataFrame([], schema)
    return _merged(spark, path, parts, keys, empty.schema).select(*empty.columns) if parts else empty
