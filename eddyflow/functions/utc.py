"""Times for Python functions in UTC.

Spark hands timestamps to pandas as local clock times, which repeat an hour
when clocks go back.  In UTC, order and equality survive the way to Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def time_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]


def utc_times(df: DataFrame) -> DataFrame:
    """``df`` with its timestamps as UTC clock times without a zone."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return df.withColumns({c: F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch) for c in time_columns(df.schema)})


def from_utc(frame: pd.DataFrame, times: list[str]) -> pd.DataFrame:
    """``frame`` with the UTC clock times in ``times`` marked as UTC, as Spark expects them."""
    return frame.assign(**{c: pd.to_datetime(frame[c], utc=True) for c in times})
