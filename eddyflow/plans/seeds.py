"""The feedback-loop job over integer seeds (``seed_values``: start_value).

Each value is decremented, one round at a time, until it is divisible by
four; the number of rounds is its ``steps``.  Finished rows leave the loop in
the round they finish and unfinished rows are fed back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.operators.iterate import iterate_until
from eddyflow.sources.tables import read_table


def seeds(spark: SparkSession, folder: str) -> DataFrame:
    """The ``start_value`` column of the seed table."""
    return read_table(spark, folder, "seed_values").select("start_value")


def start_rows(values: DataFrame) -> DataFrame:
    """Loop input: ``(seed, value, steps)`` with ``steps`` 0."""
    return values.select(
        F.col("start_value").cast("int").alias("seed"),
        F.col("start_value").cast("int").alias("value"),
        F.lit(0).alias("steps"),
    )


def divisible_by_four(df: DataFrame) -> Column:
    """Finished: the remainder (with the dividend's sign) is zero."""
    return F.col("value") % F.lit(4) == 0


def decrement(df: DataFrame) -> DataFrame:
    """One round: value - 1, steps + 1."""
    return df.select("seed", (F.col("value") - 1).alias("value"), (F.col("steps") + 1).alias("steps"))


def iterate_to_multiple_of_four(values: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Run the decrement loop over ``start_value`` rows until all are finished."""
    return iterate_until(start_rows(values), decrement, divisible_by_four, max_rounds=max_rounds)


def iterate_to_multiple_of_four_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(seed, value, steps)`` for every seed, repeated seeds included."""
    return iterate_to_multiple_of_four(seeds(spark, folder))


# The loop's closed form: the largest multiple of 4 not above the seed.
ITERATE_TO_MULTIPLE_OF_FOUR_SQL = """
SELECT start_value AS seed, (start_value - ((start_value % 4) + 4) % 4)::INTEGER AS value,
       (((start_value % 4) + 4) % 4)::INTEGER AS steps
FROM seed_values
"""
