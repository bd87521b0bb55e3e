"""Text files read one record per line, with each line's position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file, line_no, line)``.

    ``line_no`` is the 1-based line number within its file and ``line_id`` a
    dense number over all lines, files in path order.  Files are split across
    tasks; each split numbers its own lines with
    ``monotonically_increasing_id`` (consecutive within a split), and a small
    table with one row per split turns those into file positions, so no task
    ever reads more than its own split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "block").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("lines")
    )
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    overall = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split: few enough to order on one task.
    offsets = splits.select(
        "file",
        "block",
        "first_row_id",
        F.coalesce(F.sum("lines").over(in_file), F.lit(0)).alias("file_offset"),
        F.coalesce(F.sum("lines").over(overall), F.lit(0)).alias("global_offset"),
    )
    position = F.col("row_id") - F.col("first_row_id")
    return raw.join(offsets, ["file", "block"]).select(
        (F.col("global_offset") + position).alias("line_id"),
        "file",
        (F.col("file_offset") + position + 1).cast("int").alias("line_no"),
        "line",
    )


def line_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "text",
    **options: str,
) -> DataFrame:
    """An unbounded stream of lines.

    By default new text files in a watched folder; any streaming format with
    a ``value`` column fits the same call (Spark's ``socket`` format with
    ``host`` and ``port`` options, for example).  Each record is one line in a
    ``line`` column.
    """
    reader = spark.readStream.format(fmt).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return df.withColumnRenamed("value", "line")
