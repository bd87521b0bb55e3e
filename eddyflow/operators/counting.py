"""Count-driven outputs: every n-th row, cumulative or in resetting groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyflow.operators.scan import Agg, running


def count_trigger(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | str,
    every: int,
    sum_name: str = "value_sum",
    count_name: str = "reading_count",
    chunks: int | None = None,
) -> DataFrame:
    """On every ``every``-th row of a key, that row with the running count and
    the cumulative sum of all the key's rows so far (nothing is purged).  A
    tail shorter than ``every`` gives no row."""
    value = F.col(value) if isinstance(value, str) else value
    numbered = running(
        df,
        keys,
        order,
        [Agg(count_name, "count", F.lit(1)), Agg(sum_name, "sum", value.cast("double"))],
        chunks=chunks,
    )
    return numbered.where(F.col(count_name) % F.lit(every) == 0)


def count_batches(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | str,
    size: int,
    sum_name: str = "value_sum",
    avg_name: str = "value_avg",
    chunks: int | None = None,
) -> DataFrame:
    """Cut each key's rows, in order, into consecutive groups of ``size`` and
    give ``(*keys, batch_no, count, sum, avg)`` per complete group; the state
    resets after each group and an incomplete last group gives no row.

    Only the row number needs the ordered scan; the groups are then an
    ordinary aggregation on ``(key, batch_no)``, which spreads a hot key's
    groups over all tasks.
    """
    value = F.col(value) if isinstance(value, str) else value
    numbered = running(df, keys, order, [Agg("_n", "count", F.lit(1))], chunks=chunks)
    batches = numbered.withColumn("batch_no", F.floor((F.col("_n") - 1) / F.lit(size)) + 1)
    out = batches.groupBy(*keys, "batch_no").agg(
        F.count(F.lit(1)).alias("count"), F.sum(value.cast("double")).alias(sum_name)
    )
    return out.where(F.col("count") == F.lit(size)).withColumn(avg_name, F.col(sum_name) / F.col("count"))
