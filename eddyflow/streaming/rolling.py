"""Rolling values on streams: one output for every input row.

State is kept by key in the query's checkpoint, so neither the cuts between
micro-batches nor a restart change a row.  Micro-batches must arrive in order;
inside one, a key's rows are sorted by the order columns.  A key's rows of one
micro-batch are held together, which the size of a delivery bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from eddyflow.streaming.state import apply_with_state, sorted_rows

#: How a value and the next one make the rolling value.
COMBINE = {"sum": np.add, "min": np.minimum, "max": np.maximum}


def _typed(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{x}` {df.schema[x].dataType.simpleString()}" for x in names)


def rolling_stream(rows: DataFrame, key: str, value: str, order: list[str], kind: str, out: str) -> DataFrame:
    """``order``, ``key`` and the rolling ``kind`` of the key's ``value`` so far.

    ``kind`` is ``sum``, ``min`` or ``max``; a rolling count is the sum of ones.
    ``out`` has the type of ``value``, which must not be null.
    """
    combine = COMBINE[kind]

    def fn(key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        part = sorted_rows(batches, order)
        if part.empty:
            return
        values = part[value].to_numpy(copy=True)
        if state.exists:
            values[0] = combine(values[0], state.get[0])
        so_far = combine.accumulate(values)
        state.update((so_far[-1].item(),))
        result = part[order].copy()
        result[key] = key_values[0]
        result[out] = so_far
        yield result

    value_type = rows.schema[value].dataType.simpleString()
    schema = f"{_typed(rows, [*order, key])}, `{out}` {value_type}"
    return apply_with_state(rows.select(*order, key, value), key, fn, schema, f"value {value_type}")


def updated_stream(
    rows: DataFrame,
    key: str,
    order: list[str],
    update: Callable[[dict, dict], tuple],
    state_schema: str,
    out_schema: str,
) -> DataFrame:
    """``order``, ``key`` and what a user's function returns for each row.

    ``update(state, row)`` gets the key's named values, maps among them, as a
    dictionary that it changes in place; it is empty at the key's first row.
    All names of ``state_schema`` must be set afterwards.
    """
    spark = rows.sparkSession
    names = spark.createDataFrame([], state_schema).columns
    returned = spark.createDataFrame([], out_schema).columns

    def fn(key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        part = sorted_rows(batches, order)
        if part.empty:
            return
        values = dict(zip(names, state.get)) if state.exists else {}
        results = [update(values, row) for row in part.to_dict("records")]
        state.update(tuple(values[x] for x in names))
        result = part[order].copy()
        result[key] = key_values[0]
        for i, name in enumerate(returned):
            result[name] = [x[i] for x in results]
        yield result

    return apply_with_state(rows, key, fn, f"{_typed(rows, [*order, key])}, {out_schema}", state_schema)


def folding(names: list[str], seed: Callable[[dict], tuple], step: Callable[[tuple, dict], tuple]) -> Callable:
    """A left fold for ``updated_stream``: its state is the accumulator.

    ``seed`` turns a key's first row into the accumulator and ``step`` folds in
    each later one.  Accumulators are never merged.
    """

    def update(state: dict, row: dict) -> tuple:
        after = step(tuple(state[x] for x in names), row) if state else seed(row)
        state.update(zip(names, after))
        return after

    return update
