"""User functions that SQL calls on any table, once per key and in a given order.

    register_keyed_function(spark, "state_times", StateTimes, "state string, ...")

    SELECT * FROM state_times(TABLE(reports), 'id', 'at, nth')

Spark brings each key's rows to one task in order and streams them through the function, so
memory holds what the function keeps, not the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn, udtf


class KeyedFunction(Protocol):
    """Made anew for each key; sees its rows one by one and then gives any number of results."""

    def row(self, row: Row) -> None: ...

    def results(self) -> Iterable[tuple]: ...


def _names(argument: AnalyzeArgument) -> list[str]:
    if not isinstance(argument.value, str):
        raise ValueError("columns are given as text that names them, separated by commas")
    return [x.strip() for x in argument.value.split(",") if x.strip()]


def register_keyed_function(
    spark: SparkSession, name: str, make: Callable[[], KeyedFunction], results: str
) -> None:
    """Let SQL call ``make`` as ``name(TABLE(rows), keys, order)``.

    ``keys`` and ``order`` name columns of the table, separated by commas.  The result has the
    key columns as they are in the table, found when Spark analyzes the query, and then
    those of the schema ``results``.
    """
    result_fields = spark.createDataFrame([], results).schema.fields

    class Keyed:
        def __init__(self) -> None:
            self.function, self.key = make(), None

        @staticmethod
        def analyze(rows: AnalyzeArgument, keys: AnalyzeArgument, order: AnalyzeArgument) -> AnalyzeResult:
            if not rows.isTable:
                raise ValueError("the first argument is a table: TABLE(...)")
            by = _names(keys)
            missing = {*by, *_names(order)} - set(rows.dataType.names)
            if missing or not by:
                raise ValueError(f"the table has no column {', '.join(sorted(missing))}" if missing else "no key is named")
            return AnalyzeResult(
                schema=T.StructType([*(rows.dataType[x] for x in by), *result_fields]),
                partitionBy=[PartitioningColumn(f"`{x}`") for x in by],
                orderBy=[OrderingColumn(f"`{x}`") for x in _names(order)],
            )

        def eval(self, row: Row, keys: str, order: str) -> None:
            if self.key is None:
                self.key = tuple(row[x.strip()] for x in keys.split(",") if x.strip())
            self.function.row(row)

        def terminate(self) -> Iterator[tuple[Any, ...]]:
            if self.key is not None:
                for result in self.function.results():
                    yield (*self.key, *result)

    spark.udtf.register(name, udtf(Keyed))
