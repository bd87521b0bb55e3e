"""Ordered running aggregates that stay parallel when one key is hot.

A running value such as "sum of this key's readings so far" is naturally a
window ``partitionBy(key).orderBy(order)``.  That puts every row of a key in
one task, and a feed where one sensor (or one word, or the single key of an
unkeyed job) carries a third of the rows would run that third on one core.

``running`` computes the same values as a parallel prefix scan, in the same
way at every size:

1. The rows are range-partitioned by key and full order, so every chunk holds
   about equally many rows: a hot key, a burst within one instant or a single
   far-off time makes no chunk larger.  The result is checkpointed, which
   fixes the chunks and spares later steps the work above.
2. A window inside each ``(key, chunk)`` gives the chunk's own running value.
3. Keys that reach over several chunks carry the totals of their earlier
   chunks into the later ones.  As chunks follow the order of the keys, each
   has at most one key that began before it, so there are fewer carried rows
   than chunks and they are broadcast.

Sum, count, min and max are associative, so the result equals the plain
window; sums of doubles may differ in their last digits, as they are added up
by chunk.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyflow.session import ensure_rdd_checkpoint_dir

CHUNK = "_chunk"

_LOCAL = {
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
}
# How chunk totals of each kind merge into a carried value.
_MERGE = {
    "sum": F.sum,
    "count": F.sum,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, ``kind`` and input column."""

    name: str
    kind: str
    column: Column

    def __post_init__(self) -> None:
        if self.kind not in _LOCAL:
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def in_chunks(df: DataFrame, keys: list[str], order: list[str], chunks: int | None = None) -> DataFrame:
    """``df`` range-partitioned by key and order, with the partition in ``_chunk``.

    Without ``chunks`` their number follows Spark's shuffle settings: at most
    ``spark.sql.shuffle.partitions``, fewer where adaptive execution joins
    small ones.
    """
    by = [*keys, *order]
    ranged = df.repartitionByRange(chunks, *by) if chunks else df.repartitionByRange(*by)
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint()


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        value = F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
        if kind == "count":
            return value.cast("long")
        # A sum over no rows stays null, as SQL's sum does.
        return F.when(carried.isNotNull() | local.isNotNull(), value)
    if kind == "min":
        return F.least(carried, local)
    return F.greatest(carried, local)


def running_in_chunks(
    base: DataFrame, keys: list[str], order: list[str], aggs: list[Agg], *, exclusive: bool = False
) -> DataFrame:
    """``running`` over a frame from ``in_chunks`` with the same keys and
    order; keeps ``_chunk``, so that another scan can follow."""
    part = [*keys, CHUNK]
    frame_end = -1 if exclusive else Window.currentRow
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = base.select("*", *[_LOCAL[a.kind](a.column).over(within).alias(f"_local_{a.name}") for a in aggs])

    totals = base.groupBy(*part).agg(*[_LOCAL[a.kind](a.column).alias(f"_total_{a.name}") for a in aggs])
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.col(CHUNK).alias("_into"),
        F.lag(CHUNK).over(by_chunk).alias("_from"),
        *[_MERGE[a.kind](f"_total_{a.name}").over(earlier).alias(f"_carry_{a.name}") for a in aggs],
    ).where(F.col("_from").isNotNull())

    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    joined = local.join(
        F.broadcast(carried),  # fewer rows than chunks
        reduce(lambda a, b: a & b, same, F.col(CHUNK) == F.col("_into")),
        "left",
    )
    return joined.select(
        *base.columns,
        *[
            _combine(a.kind, F.col(f"_carry_{a.name}"), F.col(f"_local_{a.name}")).alias(a.name)
            for a in aggs
        ],
    )


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Agg],
    *,
    exclusive: bool = False,
    chunks: int | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``order`` must be unique within a key.  With ``exclusive`` the current
    row is left out ("everything strictly before"), which gives watermarks
    and previous values.  Rows with a null key form one key.  An empty
    ``keys`` list runs one scan over the whole input.
    """
    base = in_chunks(df, keys, order, chunks)
    return running_in_chunks(base, keys, order, aggs, exclusive=exclusive).drop(CHUNK)
