"""Output formats: tuple lines, JVM number strings and compact integer bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string(c: Column | str) -> Column:
    """Text of a value as a JVM prints it.

    Spark's cast to string already writes doubles the JVM way: the shortest
    decimal that reads back to the same double, plain with at least one
    fraction digit when 0.001 <= |x| < 10^7 and ``d.dddE<n>`` otherwise
    (``1.1539878E7``, ``812.5``).
    """
    return _col(c).cast("string")


def tuple_line(*cols: Column | str) -> Column:
    """A tuple rendered as ``(a,b,...)``, the way JVM tuples print."""
    return F.concat(F.lit("("), F.concat_ws(",", *[java_string(c) for c in cols]), F.lit(")"))


def compact_bytes(c: Column | str) -> Column:
    """A non-negative integer as its shortest big-endian two's-complement bytes.

    One extra leading zero byte appears when the top bit would be set, so the
    value never reads back negative: 0 -> 00, 127 -> 7F, 128 -> 0080,
    256 -> 0100, 32768 -> 008000.
    """
    n = _col(c).cast("bigint")
    n_bytes = F.floor(F.length(F.bin(n)) / 8) + 1
    return F.unhex(F.lpad(F.hex(n), (n_bytes * 2).cast("int"), "0"))
