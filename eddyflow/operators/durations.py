"""Durations given as seconds, ``timedelta`` or ``"3 seconds"``-style text."""

from __future__ import annotations

import datetime as dt
import re

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def micros(d: float | int | str | dt.timedelta) -> int:
    """A duration in whole microseconds."""
    if isinstance(d, dt.timedelta):
        return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(d, (int, float)):
        return int(round(d * 1_000_000))
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([a-z]+?)s?\s*", d.lower())
    if not m or m.group(2) not in _UNITS_US:
        raise ValueError(f"not a duration: {d!r}")
    return int(round(float(m.group(1)) * _UNITS_US[m.group(2)]))


def interval(d: float | int | str | dt.timedelta) -> str:
    """A duration as Spark interval text."""
    return f"{micros(d)} microseconds"
