"""Strict number parsing for text fields.

``cast`` alone is too lenient for feed lines (Spark accepts ``" 1"`` and other
forms the producers never write), so each parser checks the exact layout with
a regular expression first and then uses ``try_cast``, which returns null on
overflow.  A null result marks a field that does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both end with \z, as $ would also match before a final line break.
# Integer layout: optional sign, ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal layout: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int32(c: Column | str) -> Column:
    """32-bit integer, or null when the text is not one (or out of range)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def to_int64(c: Column | str) -> Column:
    """64-bit integer, or null when the text is not one (or out of range)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Double from a decimal number with optional sign, fraction and exponent."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
