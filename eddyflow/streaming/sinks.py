"""Sinks: text lines, idempotent per-batch tables and fan-out.

Spark's file sinks record committed batches in the query's checkpoint, and a
``foreachBatch`` sink can be re-run for the same ``batch_id`` after a
failure.  The per-batch writers here write a folder named after the batch id and, when
Spark replays a batch after a failure, replace that folder (written by the
same job for the same batch) instead of adding to it: together with a
replayable source and the checkpoint this gives exactly-once output.  Nothing
outside a job's own batch folders is ever replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, text: Column, path: str, mode: str = "errorifexists") -> None:
    """Batch text sink: one line per row, ``text`` rendered by the caller.

    By default an existing ``path`` is an error: a job never removes output
    it did not write in the same run.
    """
    df.select(text.alias("value")).write.mode(mode).text(path)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch_parquet(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent parquet write of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def write_batch_lines(df: DataFrame, text: Column, path: str, batch_id: int) -> None:
    """Idempotent text write of one micro-batch."""
    df.select(text.alias("value")).write.mode("overwrite").text(batch_folder(path, batch_id))


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sends each micro-batch to every sink.

    The batch is persisted while the sinks run so it is computed once, and
    released afterwards.  Each sink must be idempotent per ``batch_id``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def latest_per_key(updates: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Collapse an update log to the latest row per key (largest ``version``)."""
    value_cols = [c for c in updates.columns if c not in (*keys, version)]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(version)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])
