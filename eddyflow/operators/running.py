"""Rolling per-key aggregates: one output row per input row.

Each input row emits its key's updated value (sum, count, minimum, average)
in the given order, so n rows in give n rows out.  The ``final_*`` forms give
the last value per key with an ordinary partial/final aggregation.  The
running forms use ``operators.scan.running`` and stay parallel when one key
carries a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyflow.operators.scan import Agg, running


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_count(df: DataFrame, keys: list[str], order: list[str], name: str = "count", **kw) -> DataFrame:
    """Number of the key's rows so far, this one included (1, 2, 3, ...)."""
    return running(df, keys, order, [Agg(name, "count", F.lit(1))], **kw)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column | str, name: str, **kw) -> DataFrame:
    return running(df, keys, order, [Agg(name, "sum", _c(value))], **kw)


def running_min(df: DataFrame, keys: list[str], order: list[str], value: Column | str, name: str, **kw) -> DataFrame:
    """Smallest value of the key so far; emitted for every row, changed or not."""
    return running(df, keys, order, [Agg(name, "min", _c(value))], **kw)


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column | str, name: str, **kw) -> DataFrame:
    return running(df, keys, order, [Agg(name, "max", _c(value))], **kw)


def running_avg(df: DataFrame, keys: list[str], order: list[str], value: Column | str, name: str, **kw) -> DataFrame:
    """Running sum divided by running count; repeated rows count each time."""
    out = running(
        df,
        keys,
        order,
        [Agg("_avg_sum", "sum", _c(value).cast("double")), Agg("_avg_n", "count", _c(value))],
        **kw,
    )
    return out.withColumn(name, F.col("_avg_sum") / F.col("_avg_n")).drop("_avg_sum", "_avg_n")


def final_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def final_min(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(value).alias(name))


def final_avg(df: DataFrame, keys: list[str], value: str, name: str, count_name: str | None = None) -> DataFrame:
    aggs = [F.avg(F.col(value).cast("double")).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


__all__ = [
    "running_count",
    "running_sum",
    "running_min",
    "running_max",
    "running_avg",
    "final_count",
    "final_min",
    "final_avg",
]
