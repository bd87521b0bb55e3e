"""User state machines over each key's ordered rows, with hot keys split over tasks.

Where a machine stands depends on every row before, yet its rows need not pass through one
task.  With few states, a chunk of rows can be run from each state it might start in; that
gives the chunk's effect, a table from first to last state.  Effects of successive chunks
are merged in order, which tells every chunk where it really starts, and a second run gives
each row its state.  The result equals one serial run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddyflow.operators.custom import GroupRows, _map_in_utc, stream_groups
from eddyflow.operators.scan import CHUNK, in_chunks


@dataclass(frozen=True)
class StateMachine:
    """``states`` names all states, the first one a key starts in; ``step(state, row)`` gives
    the state after a row, which comes as a dictionary of its columns."""

    states: tuple[str, ...]
    step: Callable[[str, dict], str]

    def effect(self, rows: Iterator[dict], effect: dict[str, str]) -> dict[str, str]:
        """The state that each first state ends in after ``effect`` and then ``rows``."""
        for row in rows:
            after = {state: self.step(state, row) for state in set(effect.values())}
            effect = {first: after[state] for first, state in effect.items()}
        return effect


def _keyed_runs(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Rows of a sorted frame, one key after another; missing key values are ``None``."""
    if keys:
        for key, rows in frame.groupby(keys, sort=False, dropna=False):
            yield tuple(None if pd.isna(x) else x for x in key), rows
    elif len(frame):
        yield (), frame


def machine_states(
    df: DataFrame, keys: list[str], order: list[str], machine: StateMachine, chunks: int | None = None
) -> DataFrame:
    """``df`` with ``state_before`` and ``state`` of each row's key, in ``order``.

    ``order`` must be unique within a key.  Rows with a null key form one key, and without
    ``keys`` the whole table does.  ``chunks`` is the number of tasks that share the rows.
    """
    states = list(machine.states)
    base = in_chunks(df, keys, order, chunks)
    ordered = base.sortWithinPartitions(*keys, *order)
    key_fields = [df.schema[k] for k in keys]

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, chunk, effect = None, None, None

        def done() -> pd.DataFrame:
            row = [*key, chunk, [effect[x] for x in states]]
            return pd.DataFrame([row], columns=[*keys, CHUNK, "ends"])

        for frame in batches:
            for now, rows in _keyed_runs(frame, keys):
                if now != key:
                    if effect:
                        yield done()
                    key, chunk, effect = now, rows[CHUNK].iloc[0], {x: x for x in states}
                effect = machine.effect(rows.to_dict("records"), effect)
        if effect:
            yield done()

    def starts(key: tuple, rows: GroupRows) -> Iterator[tuple]:
        state = states[0]
        for chunk, ends in zip(rows[CHUNK], rows["ends"]):
            if state != states[0]:  # chunks start in the first state unless told otherwise
                yield (*key, chunk, state)
            state = ends[states.index(state)]

    chunk_field = T.StructField(CHUNK, T.IntegerType())
    ends_schema = T.StructType([*key_fields, chunk_field, T.StructField("ends", T.ArrayType(T.StringType()))])
    found = _map_in_utc(ordered, effects, ends_schema)
    if not keys:
        found = found.withColumn("_all", F.lit(1))
    names = keys or ["_all"]
    starts_schema = T.StructType([*(found.schema[k] for k in names), chunk_field, T.StructField("_start", T.StringType())])
    carried = stream_groups(found, names, starts, starts_schema, [CHUNK])
    carried = carried.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col(CHUNK).alias("_into"), "_start")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    # A chunk has at most one key that began before it, so there are fewer starts than chunks.
    begun = base.join(F.broadcast(carried), reduce(lambda a, b: a & b, same, F.col(CHUNK) == F.col("_into")), "left")
    begun = begun.select(*df.columns, "_start").sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for frame in batches:
            before, after = [], []
            for now, rows in _keyed_runs(frame, keys):
                if now != key:
                    key, state = now, rows["_start"].iloc[0] or states[0]
                for row in rows.drop(columns="_start").to_dict("records"):
                    before.append(state)
                    state = machine.step(state, row)
                    after.append(state)
            yield frame.drop(columns="_start").assign(state_before=before, state=after)

    added = [T.StructField("state_before", T.StringType()), T.StructField("state", T.StringType())]
    return _map_in_utc(begun, run, T.StructType([*df.schema.fields, *added]))
