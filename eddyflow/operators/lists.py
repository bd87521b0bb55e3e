"""Region list lines ``<region>;<member>, <member>, ...``.

The line is cut at ``;`` and its second piece at ``,``; pieces are cut the
JVM way (trailing empty pieces dropped) and trimmed of characters at or below
U+0020.  A line without a second piece has no member list: it is quarantined
by ``list_line_rejects`` and yields nothing elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.functions.text import java_split, java_trim, piece


def _parts(line: str):
    return java_split(F.col(line), ";")


def region_lists(df: DataFrame, line: str = "line") -> DataFrame:
    """``(..., region, members)``: the trimmed region and the trimmed, unsplit
    member list, one row per line that has a member list."""
    parts = _parts(line)
    return (
        df.withColumn("_parts", parts)
        .where(piece(F.col("_parts"), 1).isNotNull())
        .select(
            *df.columns,
            java_trim(piece(F.col("_parts"), 0)).alias("region"),
            java_trim(piece(F.col("_parts"), 1)).alias("members"),
        )
    )


def explode_members(df: DataFrame, line: str = "line") -> DataFrame:
    """One row per listed member: ``(..., pos, member)``.

    ``pos`` is the 0-based piece index within the list; empty members in the
    middle stay as empty strings; duplicates are kept.
    """
    raw_list = piece(_parts(line), 1)
    return df.select(
        *df.columns,
        F.posexplode(java_split(raw_list, ",")).alias("pos", "_member"),
    ).select(*df.columns, F.col("pos").cast("int"), java_trim(F.col("_member")).alias("member"))


def list_line_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines without a member list (no ``;``, or only empty pieces after it)."""
    return df.where(piece(_parts(line), 1).isNull())
