"""Feedback loops: apply a step until every row is finished."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame

from eddyflow.session import ensure_rdd_checkpoint_dir


class IterationLimitError(RuntimeError):
    """Raised when rows are still unfinished after ``max_rounds`` rounds."""


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[DataFrame], Column],
    max_rounds: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Feed unfinished rows back through ``step`` until none remain.

    Each round splits the current rows by ``done``: finished rows are emitted
    (once, in the round they finish) and the rest go through ``step`` again.
    The unfinished set is checkpointed each round (to the session's reliable
    checkpoint folder), so the plan and lineage stay one round deep and a lost
    executor recomputes at most one round.  The loop ends when no unfinished
    row remains.  With ``max_rounds``, rows still unfinished by then raise instead
    of being dropped.
    """
    if checkpoint:
        ensure_rdd_checkpoint_dir(df.sparkSession)
    finished: list[DataFrame] = []
    current = df
    for _ in count() if max_rounds is None else range(max_rounds + 1):
        flag = done(current)
        finished.append(current.where(flag))
        pending = current.where(~flag)
        if checkpoint:
            pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        current = step(pending)
    raise IterationLimitError(f"rows still unfinished after {max_rounds} rounds")
