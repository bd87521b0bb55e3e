"""Distributed operators for user functions that no built-in expression covers.

* ``user_flat_map``: a per-row function with zero, one or many outputs.
* ``user_fold``: a left fold per key in order; it need not be associative.
* ``user_aggregate``: a mergeable accumulator (create, add, merge, result).
* ``user_process_window``: a function that sees all rows of one key and window.

Python runs inside tasks on Arrow batches (``mapInPandas`` and
``applyInPandas``); Spark partitions and shuffles the work.  Functions get and
return times in UTC.  Prefer a built-in expression whenever one exists: these
are the slow path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddyflow.functions.utc import from_utc, time_columns, utc_times
from eddyflow.operators.windows import assign_windows


class GroupRows:
    """The rows of one group, as column slices of a sorted Arrow batch.

    ``len(rows)`` is the number of rows, ``rows[column]`` a numpy array (a
    view, no copy) and ``rows.to_pandas()`` a pandas frame when one is needed.
    Slicing views instead of building a frame per group keeps the per-group
    cost low when groups are small.
    """

    __slots__ = ("_columns", "_start", "_stop")

    def __init__(self, columns: dict[str, np.ndarray], start: int, stop: int):
        self._columns, self._start, self._stop = columns, start, stop

    def __len__(self) -> int:
        return self._stop - self._start

    def __getitem__(self, column: str) -> np.ndarray:
        return self._columns[column][self._start:self._stop]

    @property
    def columns(self) -> list[str]:
        return list(self._columns)

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame({c: self[c] for c in self._columns})


def _cut_groups(pdf: pd.DataFrame, group_cols: list[str]) -> Iterator[tuple[tuple, GroupRows]]:
    """``(key, rows)`` for each run of equal group columns in a sorted frame."""
    if pdf.empty:
        return
    columns = {c: pdf[c].to_numpy() for c in pdf.columns}
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for c in group_cols:
        v = columns[c]
        change[1:] |= (v[1:] != v[:-1]) & ~(pd.isna(v[1:]) & pd.isna(v[:-1]))
    starts = np.flatnonzero(change).tolist() + [len(pdf)]
    key_arrays = [pdf[c].tolist() for c in group_cols]
    for a, b in zip(starts[:-1], starts[1:]):
        yield tuple(k[a] for k in key_arrays), GroupRows(columns, a, b)


def _map_in_utc(df: DataFrame, run: Callable, schema: T.StructType) -> DataFrame:
    times = time_columns(schema)

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (from_utc(frame, times) for frame in run(batches))

    return utc_times(df).mapInPandas(mapped, schema)


def stream_groups(
    df: DataFrame,
    group_cols: list[str],
    per_group: Callable[[tuple, GroupRows], Iterable[tuple]],
    schema: T.StructType,
    order: list[str] | None = None,
) -> DataFrame:
    """Apply ``per_group(key, rows)`` to every group of ``group_cols``.

    Rows are hash-partitioned by the group columns and sorted within
    partitions (by ``order`` after the group columns, when given).  Each task
    streams its Arrow batches and cuts them into whole groups; a group that
    continues into the next batch is held back until it is complete.  Memory
    is bounded by the largest group and there is no per-group task overhead,
    unlike ``applyInPandas``, which pays a round trip per group.
    """
    names = [f.name for f in schema.fields]

    def rows_of(pdf: pd.DataFrame) -> list[tuple]:
        rows: list[tuple] = []
        for key, g in _cut_groups(pdf, group_cols):
            rows.extend(tuple(r) for r in per_group(key, g))
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for pdf in batches:
            if held is not None and len(held):
                pdf = pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[group_cols].iloc[-1]
            in_last = ((pdf[group_cols] == last) | (pdf[group_cols].isna() & last.isna())).all(axis=1)
            held = pdf[in_last]
            rows = rows_of(pdf[~in_last])
            if rows:
                yield pd.DataFrame.from_records(rows, columns=names)
        if held is not None and len(held):
            rows = rows_of(held)
            if rows:
                yield pd.DataFrame.from_records(rows, columns=names)

    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, *(order or []))
    return _map_in_utc(ordered, run, schema)


def user_flat_map(
    df: DataFrame,
    fn: Callable[[Any], Iterable[tuple]],
    column: str,
    out_schema: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Call ``fn(value)`` for each row's ``column``; each tuple it yields
    becomes a row ``(*keep, *tuple)``.  Zero outputs drop the row."""
    keep = list(keep or [])
    out_fields = df.sparkSession.createDataFrame([], out_schema).schema.fields
    schema = T.StructType([df.schema[k] for k in keep] + list(out_fields))
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            kept = [pdf[k].tolist() for k in keep]
            for i, value in enumerate(pdf[column].tolist()):
                prefix = tuple(col[i] for col in kept)
                for out in fn(value):
                    rows.append(prefix + tuple(out))
            yield pd.DataFrame.from_records(rows, columns=names)

    return _map_in_utc(df.select(*keep, column), run, schema)


def user_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    seed: Callable[[dict], tuple],
    fold: Callable[[tuple, dict], tuple],
    out_schema: str,
    emit: list[str] | None = None,
) -> DataFrame:
    """Left fold per key in ``order``, emitting the accumulator after every row.

    ``seed(row)`` turns a key's first row into the accumulator and
    ``fold(acc, row)`` folds each later row in.  Rows of ``emit`` columns are
    copied in front of the accumulator.  Because the fold need not be
    associative, partial results are never merged: rows are hash-partitioned
    by key and sorted within partitions, and each task streams its sorted rows
    batch by batch, holding only the running accumulator.  A key's rows
    therefore pass through one task in order (memory stays bounded; time is
    serial per key, which is inherent to a non-associative fold).
    """
    emit = list(emit or [])
    acc_fields = df.sparkSession.createDataFrame([], out_schema).schema.fields
    schema = T.StructType([df.schema[c] for c in emit] + list(acc_fields))
    names = [f.name for f in schema.fields]
    cols = list(dict.fromkeys([*keys, *order, *emit, *[c for c in df.columns]]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key: tuple | None = None
        acc: tuple | None = None
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                k = tuple(None if pd.isna(rec[c]) else rec[c] for c in keys)
                if k != current_key:
                    current_key, acc = k, seed(rec)
                else:
                    acc = fold(acc, rec)
                rows.append(tuple(rec[c] for c in emit) + tuple(acc))
            yield pd.DataFrame.from_records(rows, columns=names)

    ordered = df.select(*cols).repartition(*keys).sortWithinPartitions(*keys, *order)
    return _map_in_utc(ordered, run, schema)


@dataclass
class Accumulator:
    """A mergeable accumulator, applied to pandas batches of one group.

    ``state_schema`` names the accumulator's columns, ``create()`` makes an
    empty one, ``add(acc, rows)`` folds a batch of the group's rows in
    (a ``GroupRows``: ``len(rows)``, ``rows[column]``), ``merge(a, b)`` combines two partial accumulators and ``result(acc)``
    gives the output tuple (described by ``result_schema``).
    """

    state_schema: str
    result_schema: str
    create: Callable[[], tuple]
    add: Callable[[tuple, "GroupRows"], tuple]
    merge: Callable[[tuple, tuple], tuple]
    result: Callable[[tuple], tuple]


def partial_accumulators(
    df: DataFrame, keys: list[str], acc: Accumulator, max_groups_in_memory: int = 100_000
) -> DataFrame:
    """``keys`` and accumulator of every group that a task met.

    Tasks hand over what they hold when ``max_groups_in_memory`` groups are
    open, so a group can have several accumulators, to be merged.
    """
    state_fields = df.sparkSession.createDataFrame([], acc.state_schema).schema.fields
    partial_schema = T.StructType([df.schema[k] for k in keys] + list(state_fields))

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_groups: dict[tuple, tuple] = {}

        def flush() -> pd.DataFrame:
            rows = [k + tuple(v) for k, v in open_groups.items()]
            open_groups.clear()
            return pd.DataFrame.from_records(rows, columns=[f.name for f in partial_schema.fields])

        for pdf in batches:
            if pdf.empty:
                continue
            ordered = pdf.sort_values(keys, kind="stable")
            for k, rows in _cut_groups(ordered, keys):
                open_groups[k] = acc.add(open_groups[k] if k in open_groups else acc.create(), rows)
            if len(open_groups) >= max_groups_in_memory:
                yield flush()
        if open_groups:
            yield flush()

    return _map_in_utc(df, partials, partial_schema)


def user_aggregate(
    df: DataFrame,
    keys: list[str],
    acc: Accumulator,
    max_groups_in_memory: int = 100_000,
) -> DataFrame:
    """Aggregate each group of ``keys`` through ``acc``.

    Map side: every task folds its rows into partial accumulators, so only
    these are shuffled.  Reduce side: the partials of a group, at most a
    few per map task, are merged and turned into the result.
    """
    partial = partial_accumulators(df, keys, acc, max_groups_in_memory)
    result_fields = df.sparkSession.createDataFrame([], acc.result_schema).schema.fields
    out_schema = T.StructType([df.schema[k] for k in keys] + list(result_fields))
    state_names = partial.columns[len(keys):]

    def merge(key: tuple, rows: GroupRows) -> list[tuple]:
        total = acc.create()
        for rec in zip(*(rows[c].tolist() for c in state_names)):
            total = acc.merge(total, rec)
        return [tuple(key) + tuple(acc.result(total))]

    return stream_groups(partial, keys, merge, out_schema)


def user_process_window(
    df: DataFrame,
    keys: list[str],
    time: str,
    size,
    fn: Callable[[tuple, GroupRows], Iterable[tuple]],
    out_schema: str,
    slide=None,
) -> DataFrame:
    """Call ``fn(key, rows)`` once per key and time window with all its rows.

    ``key`` is ``(*keys, window_start, window_end)`` and ``rows`` the
    window's rows (``GroupRows``; ``rows.to_pandas()`` gives a frame);
    ``fn`` yields any number of output tuples.

    Groups are cut from sorted partitions by ``stream_groups``.  A group
    holds one key's rows of one window, so memory is bounded by the window
    length, not by the data size.
    """
    windowed = assign_windows(df, time, size, slide)
    end = F.col("window_end") if "window_end" in windowed.columns else F.col("window.end")
    flat = windowed.withColumn("window_start", F.col("window.start")).withColumn("window_end", end).drop("window")
    group_cols = [*keys, "window_start", "window_end"]
    schema = df.sparkSession.createDataFrame([], out_schema).schema
    return stream_groups(flat, group_cols, fn, schema)
