"""Keyed state on streams: per-key functions over micro-batches.

Each processor runs under ``groupBy(key).applyInPandasWithState``: Spark
shuffles a micro-batch by key, hands each key's new rows with its state to
the function, and commits the state with the batch in the checkpoint, so a
restarted query continues from the last committed batch.

A key's rows reach the function unordered and possibly in several Arrow
chunks, so every processor concatenates them and sorts by the order columns
before folding them into the state; across micro-batches, order is the
source's delivery order.  The rows of one key in one micro-batch are held in
memory together, which the trigger size bounds (``maxFilesPerTrigger`` /
``maxBytesPerTrigger``).  A constant key serialises the stream on one task per
micro-batch; use real keys where the semantics allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eddyflow.functions.utc import from_utc, time_columns, utc_times
from eddyflow.streaming.sinks import batch_folder, write_batch_parquet


def sorted_rows(batches: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [b for b in batches if len(b)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


def running_average_processor(key_col: str, value: str, order: list[str], out: str, emit: list[str]):
    """One output row per input row: the key's mean of ``value`` so far.

    State: ``(n, total)``.  Output columns: ``*emit, key, out``.
    """

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = sorted_rows(batches, order)
        if rows.empty:
            return
        n0, total0 = state.get if state.exists else (0, 0.0)
        values = rows[value].astype("float64").to_numpy()
        totals = total0 + np.cumsum(values)
        counts = n0 + np.arange(1, len(values) + 1)
        state.update((int(counts[-1]), float(totals[-1])))
        result = rows[emit].copy()
        result[key_col] = key[0]
        result[out] = totals / counts
        yield result[[*emit, key_col, out]]

    return fn


def count_batch_processor(key_col: str, value: str, order: list[str], size: int, key_first: bool = True):
    """Every ``size`` rows of a key: ``(key, batch_no, count, sum, avg)``, then
    count and sum reset.  State: ``(count, total, batches)`` – the open group's
    count and sum and the number of groups emitted so far."""

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = sorted_rows(batches, order)
        if rows.empty:
            return
        count, total, emitted = state.get if state.exists else (0, 0.0, 0)
        values = rows[value].astype("float64").to_numpy()
        # Exclusive ends of the groups completed in this batch: the open group
        # needs ``size - count`` more values, later groups ``size`` each.
        ends = np.arange(size - count, len(values) + 1, size)
        if len(ends) == 0:
            state.update((count + len(values), total + float(values.sum()), emitted))
            return
        starts = np.concatenate([[0], ends[:-1]])
        sums = np.add.reduceat(values[: ends[-1]], starts)
        sums[0] += total
        tail = values[ends[-1]:]
        state.update((len(tail), float(tail.sum()), emitted + len(ends)))
        yield pd.DataFrame(
            {
                key_col: np.full(len(ends), key[0]),
                "batch_no": np.arange(emitted + 1, emitted + len(ends) + 1, dtype="int64"),
                "count": np.full(len(ends), size, dtype="int64"),
                "sum": sums,
                "avg": sums / size,
            }
        )

    return fn


def count_trigger_processor(id_col: str, value: str, order: list[str], every: int):
    """On every ``every``-th row of a key: ``(reading_count, id, cumulative
    sum)``; nothing is purged.  State: ``(count, total)`` of all rows so far."""

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = sorted_rows(batches, order)
        if rows.empty:
            return
        count, total = state.get if state.exists else (0, 0.0)
        values = rows[value].astype("float64").to_numpy()
        totals = total + np.cumsum(values)
        counts = count + np.arange(1, len(values) + 1)
        state.update((int(counts[-1]), float(totals[-1])))
        hits = counts % every == 0
        if hits.any():
            yield pd.DataFrame(
                {
                    "reading_count": counts[hits].astype("int64"),
                    id_col: rows[id_col].to_numpy()[hits],
                    "sum": totals[hits],
                }
            )

    return fn


def apply_with_state(
    df: DataFrame, key: str, fn, out_schema: str, state_schema: str
) -> DataFrame:
    """``groupBy(key).applyInPandasWithState`` in append mode, without timeouts.

    ``fn`` gets and returns times in UTC."""
    times = time_columns(df.sparkSession.createDataFrame([], out_schema).schema)

    def in_utc(key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return (from_utc(frame, times) for frame in fn(key_values, batches, state))

    return utc_times(df).groupBy(key).applyInPandasWithState(
        in_utc, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


class CarriedState:
    """A few values a ``foreachBatch`` job carries from one micro-batch to
    the next, kept as one row per batch id under ``path`` (inside the query's
    checkpoint folder).

    ``before(batch_id)`` returns the values left by the batch before
    (``zero`` at the start); ``save(batch_id, values)`` records this batch's.
    A replayed batch reads the same earlier state and replaces only its own
    row, so the job stays exactly-once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, zero: tuple):
        self.spark, self.path, self.schema, self.zero = spark, path, schema, zero

    def before(self, batch_id: int) -> tuple:
        if batch_id == 0:
            return self.zero
        return tuple(self.spark.read.schema(self.schema).parquet(batch_folder(self.path, batch_id - 1)).first())

    def save(self, batch_id: int, values: tuple) -> None:
        write_batch_parquet(self.spark.createDataFrame([values], self.schema), self.path, batch_id)
