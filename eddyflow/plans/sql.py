"""DuckDB expression builders for the reference SQL of the plans.

They spell the feed conventions (JVM-style cutting and trimming, strict
number layouts) in DuckDB's dialect so that each plan's SQL reads like the
rule it states.
"""

from __future__ import annotations


def jsplit(expr: str, delim: str) -> str:
    """Cut at a literal delimiter, dropping trailing empty pieces (a list)."""
    stripped = f"regexp_replace({expr}, '({delim})+$', '')"
    return (
        f"(CASE WHEN {expr} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{delim}') END)"
    )


def jtrim(expr: str) -> str:
    """Strip leading and trailing characters at or below U+0020."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def piece(lst: str, index: int) -> str:
    """Piece ``index`` (0-based) of a list, NULL when missing."""
    return f"({lst})[{index + 1}]"


def int32(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def int64(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def decimal(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def utf16_len(expr: str) -> str:
    astral = f"length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"
    return f"(length({expr}) + {astral})"


def ts_from_us(expr: str) -> str:
    """A TIMESTAMPTZ from epoch microseconds."""
    return f"(to_timestamp(0) + to_microseconds(({expr})::BIGINT))"


def tokens(expr: str) -> str:
    """Lower-case ASCII word tokens of a line, empty pieces dropped."""
    return f"list_filter(regexp_split_to_array(lower({expr}), '[^A-Za-z0-9_]+'), lambda x: x <> '')"
