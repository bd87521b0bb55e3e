"""Parquet feed tables, read whole as a batch or replayed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``.

    Callers select only the columns they use, so the scan's ``ReadSchema``
    stays narrow and filters on raw columns reach the parquet reader.
    """
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replayable stream of a table stored as ``<folder>/<name>.parquet``.

    The table may be one parquet file (streamed from ``folder`` with a file
    name filter) or a directory of part files (streamed as that directory).
    A file source records which files it has consumed in the query's
    checkpoint, so a restarted query resumes where it stopped.  The schema is
    taken from the current files, as a streaming file source needs one.
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def stream_folder(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every parquet file that lands in ``folder`` (a watched folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
