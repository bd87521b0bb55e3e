"""String expressions with the semantics of the feeds' producers.

The feeds are written by JVM programs, so lines are cut, trimmed and measured
the way ``java.lang.String`` does it.  Everything here is a built-in Spark
expression: it stays inside whole-stage code generation and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a JVM ``trim()`` strips: every code point at or below U+0020.
_JVM_WHITESPACE = "".join(chr(i) for i in range(0x21))

# Regular-expression metacharacters: a delimiter outside this set is cut by
# the JVM's single-character fast path of ``String.split``.
_REGEX_META = set(".$|()[]{}^?*+\\")

# Separators of the word tokenizer: anything but ASCII letters, digits and "_".
_NON_WORD = "[^A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020 (tabs too)."""
    return F.btrim(_col(c), F.lit(_JVM_WHITESPACE))


def java_split(c: Column | str, delimiter: str) -> Column:
    """Cut a string at a literal delimiter, dropping trailing empty pieces.

    A string without the delimiter is one piece (the empty string included),
    a string made only of delimiters gives no pieces, and empty pieces in the
    middle or at the start are kept: ``"a;;b;;"`` gives ``[a, "", b]`` and
    ``";x"`` gives ``["", x]``.
    """
    c = _col(c)
    if len(delimiter) == 1:
        stripped = F.rtrim(c, F.lit(delimiter))
    else:
        stripped = F.regexp_replace(c, "(?:" + r"\Q" + delimiter + r"\E" + ")+$", "")
    pattern = delimiter if len(delimiter) == 1 and delimiter not in _REGEX_META else r"\Q" + delimiter + r"\E"
    return (
        F.when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def piece(pieces: Column, index: int) -> Column:
    """Piece ``index`` (0-based) of an array of pieces, or null when missing."""
    return F.get(pieces, index)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as a JVM counts it (astral characters count 2)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def tokens(c: Column | str) -> Column:
    """Lower-case word tokens of a line, as an array without empty tokens.

    The line is lower-cased with full Unicode case mapping and cut at every
    run of characters other than ASCII letters, ASCII digits and underscore,
    so accented and non-Latin letters act as separators.
    """
    lowered = F.lower(_col(c))
    edges = F.regexp_replace(lowered, f"^{_NON_WORD}|{_NON_WORD}$", "")
    return (
        F.when(edges == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(edges, _NON_WORD, -1))
    )
