"""Users' accumulators over the windows of a stream, as Spark's keyed state.

Tasks fold the rows of a micro-batch into accumulators before anything is shuffled.  The
state is kept for a fixed number of shares, each with the accumulators of many keys and open
windows: Python is called once for each share, not for each key and window, which are often
nearly as many as the rows.  A timer hands over the results when windows close.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eddyflow.operators.custom import Accumulator, partial_accumulators
from eddyflow.operators.event_time import event_windows, with_window_bounds

BOUNDS = ["window_start_ms", "window_end_ms"]
#: Parts of the state.  A checkpoint stays valid only while this number does.
SHARES = 1000


class WindowProcessor(StatefulProcessor):
    """Accumulators of many groups in, the result of each out when its window closes.

    Rows and state are ``part``: the ``by`` columns of a group, of which the last is the
    window's end in epoch milliseconds, and an accumulator.
    """

    def __init__(self, acc: Accumulator, part: T.StructType, by: int, out: list[str]):
        self.acc, self.part, self.by, self.out = acc, part, by, Row(*out)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.parts = handle.getListState("parts", self.part)
        self.held = handle.getValueState("held", "due long, merged long, added long")

    def _merged(self, parts: Iterable[tuple]) -> list[tuple]:
        totals: dict[tuple, tuple] = {}
        for part in parts:
            group = part[: self.by]
            totals[group] = self.acc.merge(totals[group] if group in totals else self.acc.create(), part[self.by :])
        return [group + tuple(total) for group, total in totals.items()]

    def _end(self, part: tuple) -> int:
        return part[self.by - 1]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        new = [part for part in (tuple(row)[: len(self.part)] for row in rows) if self._end(part) > now]
        if new:
            due, merged, added = self.held.get() if self.held.exists() else (None, 0, 0)
            first = min(map(self._end, new))
            if due is None or first < due:
                if due is not None:
                    self.handle.deleteTimer(due)
                self.handle.registerTimer(first)
                due = first
            # Merged again only when as much has come since, so that each part is rewritten few times.
            if added + len(new) > merged:
                new = self._merged([*self.parts.get(), *new])
                self.parts.put(new)
                self.held.update((due, len(new), 0))
            else:
                self.parts.appendList(new)
                self.held.update((due, merged, added + len(new)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        parts = self._merged(self.parts.get())
        still_open = [part for part in parts if self._end(part) > now]
        if still_open:
            due = min(map(self._end, still_open))
            self.parts.put(still_open)
            self.held.update((due, len(still_open), 0))
            self.handle.registerTimer(due)
        else:
            self.parts.clear()
            self.held.clear()
        for part in parts:
            if self._end(part) <= now:
                yield self.out(*part[: self.by], *self.acc.result(part[self.by :]))

    def close(self) -> None:
        pass


def accumulated_windows(events: DataFrame, keys: list[str], ms: str, size: str, acc: Accumulator, slide: str | None = None) -> DataFrame:
    """``keys, window_start, window_end`` and the result of ``acc``, once, when the window closes.

    ``events`` is a stream with its time in epoch milliseconds in ``ms`` and a watermark.  Rows
    whose window the watermark had passed before their micro-batch are dropped.  The accumulator
    holds numbers, booleans and strings.  Start the query inside ``silence.timers_enabled``.
    """
    by = [*keys, *BOUNDS]
    partial = partial_accumulators(event_windows(events, ms, size, slide), by, acc)
    results = events.sparkSession.createDataFrame([], acc.result_schema).schema.fields
    out = T.StructType([*partial.schema.fields[: len(by)], *results])
    share = F.pmod(F.xxhash64(*by), F.lit(SHARES)).alias("share")
    closed = partial.select("*", share).groupBy("share").transformWithState(
        WindowProcessor(acc, partial.schema, len(by), out.names), out, "Append", "EventTime"
    )
    return with_window_bounds(closed).select(*keys, "window_start", "window_end", *[f.name for f in results])
